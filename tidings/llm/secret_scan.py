"""Incremental secret scanning across all file versions, deduplicated by content.

Blobs are keyed by their SHA-256. The scan history records which rule versions have been applied to
each blob, along with the findings. A run scans only the missing (blob, rule version) pairs, so a new
commit scans only its new blobs and a rule change reruns only that rule. The history stores offsets,
never the secrets. All processing uses built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.llm.frames import ROW, content_hash, pack, unpack, sanitise_text
from tidings.llm.spans import match_end_offset, find_matches, apply_edits
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import create_scratch_dir, materialize, temporary_results
from tidings.sinks.tables import Table

_SCAN_RESULTS_SCHEMA = """blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>"""


@dataclass(frozen=True)
class Rule:
    """A detection rule with Java regexes for a ``secret`` and its required prefix, ``lead``.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_length`` are
    then dropped. A finding spans only the secret, or the whole match if ``spans_lead`` is set.

    Few texts contain a secret, so a rule may define cheaper prefilters. Any text with a finding must
    contain one of the ``keywords`` and match the ``hint`` regex.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    keywords: tuple[str, ...] = ()
    hint: str = ""
    spans_lead: bool = False

    def may_find(self, text: Column) -> Column:
        has_keyword = reduce(or_, map(text.contains, self.keywords or ("",)))
        return has_keyword & text.rlike(self.hint) if self.hint else has_keyword

    @property
    def pattern(self) -> str:
        return f"({self.lead})(?:{self.secret})"

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so changes need no manual version bump."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        hint=r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", keywords=("AKIA",)),
    # Java uses a lookup table for explicitly listed characters, but tests ranges sequentially.
    Rule("hex", r"[0-9a-f]{16,}", hint="[0123456789abcdef]{16,}"),
)
# Published formats: PEM private keys, JSON web tokens, prefixed service tokens, URL passwords.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{32,}+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        keywords=("PRIVATE KEY",),
    ),
    Rule(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        keywords=(".eyJ",),
    ),
    Rule(
        "service_token",
        r"(?=[gxs])(?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_)[\w-]{20,}",
        keywords=("_", "xox"),
    ),
    Rule(
        "url_password", r"[^\s/@]{3,}+(?=@)", lead=r"://[^\s/:@]*+:", keywords=("://",)
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class ScanHistory:
    """Past scan results, stored in a table at ``path`` or, by default, in per-application scratch space.

    Updates are atomic, so a failed run can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        self.rules = tuple(dict.fromkeys(rules))
        if not self.rules:
            raise ValueError("there must be a rule to scan with")
        path = path or create_scratch_dir(spark, "ledger").path
        self._table = Table(spark, path, StructType.fromDDL(_SCAN_RESULTS_SCHEMA))

    @temporary_results()
    def update(self, file_versions: DataFrame) -> int:
        """Scan each ``text`` with rules not yet applied to it; return the number of new (blob, rule) pairs."""
        blobs = file_versions.select(
            content_hash("text").alias("blob"), sanitise_text("text").alias("text")
        )
        rule_versions = F.lit([rule.version for rule in self.rules])
        scanned = self._table.read().groupBy("blob")
        scanned = scanned.agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        pending = (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select(
                "blob",
                F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
                    "due"
                ),
            )
            .where(F.size("due") > 0)
        )
        pending = materialize(pending, "due", pairs=F.sum(F.size("due")))
        if not pending.count:
            return 0
        if pending.is_small:
            blobs = lookup_join(blobs, pending.select("blob"), ["blob"], "left_semi")
        self._table.append(
            self._scan(blobs.dropDuplicates(["blob"]).join(pending.rows, "blob"))
        )
        return pending.measures["pairs"]

    def findings(self) -> DataFrame:
        """Return the current rules' findings: ``blob``, ``kind``, ``start``, ``end``, ``rule_number``."""
        rule_number = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule_version")
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        return (
            self._table.read()
            .select("blob", F.inline("findings"))
            .withColumn("rule_number", rule_number.cast("int"))
            .where("rule_number > 0")
            .withColumn("kind", F.element_at(kinds, F.col("rule_number")))
            .drop("rule_version")
        )

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Scan ``text`` with the rule versions in ``due`` and return one history row per ``blob``."""

        def apply_rule(rule: Rule) -> Column:
            text = F.col("text")
            matches = F.when(
                rule.may_find(text), find_matches(text, rule.pattern, lead=1)
            )
            return F.struct(
                F.lit(rule.version).alias("rule_version"),
                F.lit(rule.min_length).alias("min_length"),
                F.lit(rule.spans_lead).alias("spans_lead"),
                F.when(F.array_contains("due", rule.version), matches).alias("found"),
            )

        rule_results = F.filter(
            F.array(*map(apply_rule, self.rules)), lambda x: x["found"].isNotNull()
        )
        secret_length = F.length("match") - F.length("lead")
        span_length = F.when(F.col("spans_lead"), F.length("match")).otherwise(
            secret_length
        )
        finding = F.struct(
            "rule_version", (F.col("end") - span_length).alias("start"), "end"
        )
        return (
            blobs.select("blob", "due", F.inline_outer(rule_results))
            .select("*", F.posexplode_outer("found").alias("place", "piece"))
            .select(
                "blob",
                "due",
                "rule_version",
                "min_length",
                "spans_lead",
                "place",
                "piece.*",
            )
            .withColumn("end", match_end_offset(["blob", "rule_version"], "place"))
            .groupBy("blob")
            .agg(
                F.first("due").alias("rule_versions"),
                F.collect_list(
                    F.when(secret_length >= F.col("min_length"), finding)
                ).alias("findings"),
            )
        )


def scan_secrets(file_versions: DataFrame, history: ScanHistory) -> DataFrame:
    """Scan the full ``text`` of each row (e.g. a path at a commit) and add a ``findings`` column.

    Each finding has a ``kind``, ``start`` and ``end``; findings are sorted by start, then rule order.
    Null and empty texts have none. Rows with identical text are scanned once and share the findings.
    All columns are preserved, but an existing ``findings`` column is overwritten.
    """
    history.update(file_versions)
    sorted_findings = F.array_sort(
        F.collect_list(F.struct("start", "rule_number", "kind", "end"))
    )
    findings = F.transform(
        sorted_findings,
        lambda x: F.struct(*[x[name].alias(name) for name in ("kind", "start", "end")]),
    )
    findings_by_blob = (
        history.findings().groupBy("blob").agg(findings.alias("findings"))
    )
    return unpack(
        _join_findings(file_versions, findings_by_blob),
        findings=F.coalesce("findings", F.array()),
    )


def redact(
    file_versions: DataFrame, history: ScanHistory, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping or adjacent findings.

    Texts without findings, including null ones, and all other columns are unchanged.
    """
    history.update(file_versions)
    blob_window = Window.partitionBy("blob").orderBy("start", "rule_number")
    prev_max_end = F.max("end").over(
        blob_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = F.struct("start", "end", F.lit(placeholder).alias("replacement"))
    edits_by_blob = (
        history.findings()
        .withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("apart").over(blob_window))
        .groupBy("blob", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(edit)).alias("edits"))
    )
    return unpack(
        _join_findings(file_versions, edits_by_blob),
        text=apply_edits(F.col(f"{ROW}.text"), F.col("edits")),
    )


def _join_findings(file_versions: DataFrame, results_by_blob: DataFrame) -> DataFrame:
    hashed_versions = pack(file_versions, blob=content_hash("text"))
    return lookup_join(
        hashed_versions, materialize(results_by_blob, "findings"), ["blob"], "left"
    )
