"""Jobs that run the operators with production parameters on a directory of ``NAME.parquet`` tables.

``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``embeddings`` has ``vec_id`` and ``embedding``.
"""

import math
import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, language, mixing, pii, secret_scan, sharding, simhash
from tidings.llm.frames import sanitise_text
from tidings.llm.neighbours import nearest_neighbours
from tidings.llm.token_counts import count_tokens
from tidings.scaling.scratch import materialize
from tidings.scaling.sizes import ensure_parallelism

VOCABULARY_FILE = "byte_bpe_50k.json"
# Spark redacts config values in its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tidings.surrogateSecret"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")
MIX_BLOCK_SIZE = 4
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

_PROCESS_KEY = secrets.token_hex(32)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned to use all cores even if it is small."""
    return ensure_parallelism(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order, weighting each source by the square root of its size.

    Large sources are downsampled and small ones upsampled. Returns one row each time a document is
    sampled, and one row with a null position for each unsampled document.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "source")
    sizes = mixing.source_sizes(docs)
    weights = mixing.quantise_weights(
        {name: math.sqrt(size) for name, size in sizes.items()}
    )
    return mixing.mix(docs, weights, sum(sizes.values()), MIX_BLOCK_SIZE)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule finding counts and digest, plus ``spans`` for all rules.

    A base rule's span covers the whole match, so an assignment's span starts at the variable name.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    base_rules = [replace(rule, spans_lead=True) for rule in secret_scan.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]
    scan_history = secret_scan.ScanHistory(
        spark, rules=[*base_rules, *secret_scan.FORMAT_RULES]
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(docs, scan_history).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 byte-balanced shards, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    doc_stats = materialize(doc_stats, "measured").rows
    return sharding.assign_shards(
        doc_stats, SHARD_DIMENSIONS, NUM_SHARDS, F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 1,024-token context limit."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report each replacement and its position.

    The key is read from ``spark.tidings.surrogateSecret``. If unset, a random per-process key is
    used and never exposed, so surrogates differ between runs.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or _PROCESS_KEY
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pii.replace_personal_data(docs, key.encode())
    return pseudonymised.withColumn("n_replaced", F.size("replacements").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = _table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% ``held_out`` split."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.train(docs.where("NOT held_out"))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
