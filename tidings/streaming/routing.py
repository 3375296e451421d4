"""Route the raw feed into one output partition per rule tag.

Each tag has a partition ``feed=NAME``, and rejected lines go to ``feed=quarantine``. A single file
sink commits all partitions atomically. Tasks write directly to them, so a hot tag needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators import envelopes
from tidings.schemas import LONG, QUARANTINE, STRING, TIMESTAMP, struct
from tidings.sources.streams import Source
from tidings.streaming.runtime import start_writer

UNTAGGED = "untagged"

_QUARANTINE_FEED = "quarantine"
_MESSAGE_FIELDS = {
    "tag": STRING,
    "line_id": LONG,
    "text": STRING,
    "created_at": TIMESTAMP,
}
_STORAGE_SCHEMA = struct(**_MESSAGE_FIELDS, reason=STRING, payload=STRING, feed=STRING)
_MAX_SLUG_LENGTH = 40


def start_routing(
    spark: SparkSession, feed: Source, folder: str, progress: str, once: bool = False
) -> StreamingQuery:
    """Write each valid line once per distinct non-empty tag, or as ``UNTAGGED`` if it has none."""
    is_valid = F.col("reason").isNull()
    message = envelopes.message_fields()
    tags = F.array_distinct(F.filter(message["rule_tags"], lambda tag: tag != ""))
    tag = F.when(is_valid, F.coalesce("own_tag", F.lit(UNTAGGED)))
    routed_df = (
        envelopes.parse(feed.lines(spark), envelopes.MESSAGE_AND_RULES_SCHEMA)
        .withColumn("own_tag", F.explode_outer(F.when(is_valid, tags)))
        .select(
            tag.alias("tag"),
            "line_id",
            message["text"].alias("text"),
            message["created_at"].alias("created_at"),
            "reason",
            F.when(~is_valid, F.col("payload")).alias("payload"),
            F.coalesce(_build_feed_name(tag), F.lit(_QUARANTINE_FEED)).alias("feed"),
        )
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("feed")
        .option("path", folder)
    )
    return start_writer(spark, writer, progress, once)


def read_feeds(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """Read the messages for all tags, or scan only the partition for ``tag`` if given."""
    feed = F.col("feed")
    partition_filter = (
        feed != _QUARANTINE_FEED
        if tag is None
        else feed == _build_feed_name(F.lit(tag))
    )
    return (
        spark.read.schema(_STORAGE_SCHEMA)
        .parquet(folder)
        .where(partition_filter)
        .select(*_MESSAGE_FIELDS)
    )


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines that could not be routed and their rejection reasons."""
    routed_df = spark.read.schema(_STORAGE_SCHEMA).parquet(folder)
    return routed_df.where(F.col("feed") == _QUARANTINE_FEED).select(*QUARANTINE.names)


def _build_feed_name(tag: Column) -> Column:
    """Build a filesystem-safe partition value from a readable slug and a hash for uniqueness."""
    slug = F.left(F.regexp_replace(tag, "[^A-Za-z0-9]+", "_"), F.lit(_MAX_SLUG_LENGTH))
    return F.concat(slug, F.lit("-"), F.md5(tag))
