"""Pseudonymise PII with synthetic values of the same kind, using built-in Spark functions.

Unlike placeholders, surrogates keep the text natural and entities distinguishable: each entity has
one surrogate across the corpus, regardless of formatting, and no two entities share one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm import surrogates
from tidings.llm.frames import ROW, content_hash, pack, unpack, sanitise_text
from tidings.llm.mentions import find_mentions, has_mentions
from tidings.llm.spans import apply_edits
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import Materialized, materialize
from tidings.scaling.sizes import Sized

MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "identity"]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list the edits in ``replacements``.

    See ``mentions.find_mentions`` for what is detected. Given names keep their gender and script,
    family names their script and suffix, and numbers and addresses their format. Surrogates are
    deterministic for a given corpus and secret ``key``. A value derived from the key appears in the
    query plan, so Spark event logs are as sensitive as the key itself.

    Each replacement records the mention's ``start`` and ``end`` in the input text, its ``kind`` and
    the ``replacement``, but never the original value. Texts without mentions, including null and
    empty ones, are unchanged. Each distinct text is scanned once, without truncation. Duplicate rows
    and all other columns are preserved, but an existing ``replacements`` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    kind, value = F.col("kind"), F.col("value")
    blobs = (
        docs.select(sanitise_text("text").alias("text"))
        .where(has_mentions(F.col("text")))
        .withColumn("blob", content_hash("text"))
        .dropDuplicates(["blob"])
    )
    mentions = find_mentions(blobs).withColumn(
        "identity", surrogates.normalize_mention(kind, value)
    )
    mentions = materialize(mentions, "mentions")
    entities = (
        mentions.rows.select(_ENTITY_KEY_COLUMNS)
        .distinct()
        .coalesce(mentions.partitions)
    )
    surrogate_lookup = choose_surrogates(materialize(entities, "entities"), key)

    replacement = surrogates.format_surrogate(kind, value, F.col("surrogate")).alias(
        "replacement"
    )
    edits = F.array_sort(F.collect_list(F.struct("start", "end", "kind", replacement)))
    edits_by_blob = (
        lookup_join(mentions.rows, surrogate_lookup, _ENTITY_KEY_COLUMNS)
        .groupBy("blob")
        .agg(edits.alias("edits"))
    )
    hashed_docs = pack(docs, blob=content_hash("text"))
    return unpack(
        lookup_join(hashed_docs, materialize(edits_by_blob, "edits"), ["blob"], "left"),
        text=apply_edits(F.col(f"{ROW}.text"), F.col("edits")),
        replacements=F.coalesce("edits", F.array()),
    )


def choose_surrogates(entities: Materialized, key: bytes) -> Sized:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    A candidate is rejected if it collides with a real identity in the corpus or an assigned surrogate.
    Among identical candidates, the smallest identity wins. Rejected entities are retried. Given names
    are exempt, as they are permuted among themselves and cannot collide.
    """
    kind = F.col("kind")
    candidate = F.col("surrogate")
    surrogate_expr = surrogates.generate_surrogate(
        key, kind, F.col("identity"), F.col("attempt")
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.col("identity").asc_nulls_first()
    )
    # A candidate that normalizes to a different identity could merge two entities.
    is_normalized = surrogates.normalize_mention(kind, candidate) == candidate
    real_identities = entities.rows.where(kind != "given_name").select(
        "kind", F.col("identity").alias("surrogate")
    )

    pending, assigned = entities.rows, []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt))
        candidates = candidates.select(
            *_ENTITY_KEY_COLUMNS, surrogate_expr.alias("surrogate")
        )
        for reserved in (
            real_identities,
            *(part.rows.select("kind", "surrogate") for part in assigned),
        ):
            candidates = candidates.unionByName(reserved, allowMissingColumns=True)
        checked = candidates.withColumn(
            "free", (F.row_number().over(collision_window) == 1) & is_normalized
        )
        checked = checked.where("identity IS NOT NULL").coalesce(entities.partitions)
        checked = materialize(checked, "proposals", refused=F.count_if(~F.col("free")))
        assigned.append(checked.where("free").select(*_ENTITY_KEY_COLUMNS, "surrogate"))
        if not checked.measures["refused"]:
            return Sized.union(assigned)
        pending = checked.rows.where("NOT free").select(_ENTITY_KEY_COLUMNS)
    raise RuntimeError(
        f"no free surrogate is left for {checked.measures['refused']} entities"
    )
