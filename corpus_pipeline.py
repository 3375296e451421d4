"""Corpus preprocessing pipeline: language ID, deduplication, redaction, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Every stage accepts an empty DataFrame; see each operator
for how it handles nulls, duplicate rows and long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, language, mixing, secret_scan, simhash
from tidings.llm.frames import pack, unpack
from tidings.llm.jobs import VOCABULARY_FILE
from tidings.scaling.scratch import create_scratch_dir, temporary_results
from tidings.scaling.sizes import ensure_parallelism


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be in one of the corpus's labelled languages with probability above 0.5.

    Texts that are null or contain no letters are dropped. Unlabelled documents can still be kept.
    """
    docs = ensure_parallelism(docs)
    return language.filter_by_language_score(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.deduplicate(docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = secret_scan.redact(docs, secret_scan.ScanHistory(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each source's weight at the average source size.

    Larger sources are downsampled to the cap, and no document is repeated. Rows are sorted by mix
    position, so every output file contains the sources in their target proportions.
    """
    sizes = mixing.source_sizes(docs)
    avg_size = -(-sum(sizes.values()) // max(len(sizes), 1))
    weights, total = mixing.amounts_to_weights(
        {name: min(size, avg_size) for name, size in sizes.items()}
    )
    packed = pack(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    mixed = mixing.mix(packed, weights, total, repeat=False)
    return unpack(mixed.where(F.col("position").isNotNull()).orderBy("position"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ``ids`` and flag whether they decode back to the original text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (bpe.decode("ids", vocabulary) == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet in the shared checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.delete()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
