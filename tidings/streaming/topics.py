"""Apply filter rules to a stream of unfiltered posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tidings.operators import wire
from tidings.operators.rules import Topic, filter_by_topic, tag_posts
from tidings.scaling.scratch import materialize
from tidings.scaling.sizes import ensure_parallelism
from tidings.schemas import LONG, POSTS, STRING, TIMESTAMP, struct
from tidings.sinks.tables import Table
from tidings.sinks.target import LoadId, Target
from tidings.sources.streams import Source
from tidings.streaming.deduplication import with_new_key_flags
from tidings.streaming.runtime import start_batches, start_writer

DELIVERED_POSTS_SCHEMA = struct(
    post_id=LONG, text=STRING, created_at=TIMESTAMP, tags=ArrayType(STRING)
)


def start_topic_feed(
    spark: SparkSession,
    posts: Source,
    folder: str,
    progress: str,
    topic: Topic,
    once: bool = False,
) -> StreamingQuery:
    """Write posts matching ``topic`` as wire records, readable downstream via ``Source(folder)``."""
    lines_df = wire.encode(filter_by_topic(posts.rows(spark, POSTS), topic))
    writer = lines_df.writeStream.format("text").option("path", folder)
    return start_writer(spark, writer, progress, once)


def open_delivered_table(spark: SparkSession, path: str) -> Table:
    """Open the output table of ``start_delivery``."""
    return Table(spark, path, DELIVERED_POSTS_SCHEMA)


def start_delivery(
    spark: SparkSession,
    posts: Source,
    path: str,
    progress: str,
    rules: Target,
    once: bool = False,
) -> StreamingQuery:
    """Append each post that matches a stored rule exactly once, with all matching rules' tags.

    Rules are reloaded for every batch, so adding or deleting them needs no restart. A post is
    evaluated when it first arrives and later duplicates are ignored, so the table is append-only.
    """
    table = open_delivered_table(spark, path)
    table.create()

    attribute_columns = ("text", "created_at", "lang", "ref_type")

    def store_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        agg_exprs = [
            F.max(column).alias(column) for column in (*attribute_columns, "is_new")
        ]
        new_posts_df = materialize(
            batch_df.groupBy("post_id").agg(*agg_exprs).where("is_new"), "new-posts"
        ).rows
        table.append(
            tag_posts(
                ensure_parallelism(new_posts_df), rules.read(), "text", "created_at"
            ),
            load_id,
        )

    flagged_df = with_new_key_flags(
        posts.rows(spark, POSTS).select("post_id", *attribute_columns), "post_id"
    )
    return start_batches(flagged_df, store_batch, progress, once, "update", [table])
