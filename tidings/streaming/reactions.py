"""Join streaming reactions to the posts they reference, regardless of arrival order.

A stream-stream join would keep all reactions to a popular post in one task's state. Here the
state has one small row per post, and each batch emits only the posts it contains or references.
Only reactions whose post has not arrived yet are buffered until they are matched, in a table
partitioned by hour under the checkpoint directory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.times import shift_timestamp
from tidings.operators.conversations import EARLY_REACTIONS, find_early_reactions
from tidings.operators.posts import is_reaction
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize
from tidings.schemas import LONG, POSTS, STRING, TIMESTAMP, struct
from tidings.sinks.tables import KeyedTable, open_target
from tidings.sinks.target import LoadId, Target
from tidings.sources.streams import Source
from tidings.streaming.deduplication import is_first_seen_in_batch, with_batch_time
from tidings.streaming.hours import get_hour_partition, get_affected_hour_partitions
from tidings.streaming.runtime import start_batches

_POST_ATTRIBUTE_COLUMNS = ("author_id", "created_at", "ref_type", "ref_post_id")
_PENDING_REACTIONS_SCHEMA = struct(
    post_id=LONG, created_at=TIMESTAMP, ref_type=STRING, ref_post_id=LONG
)


def open_pending_reactions_table(spark: SparkSession, progress: str) -> KeyedTable:
    """Open the table that buffers reactions until their referenced post arrives."""
    path = f"{progress}/waiting_reactions"
    return KeyedTable(
        spark,
        path,
        _PENDING_REACTIONS_SCHEMA,
        ["post_id"],
        part=get_hour_partition("created_at"),
    )


def start_early_reactions(
    spark: SparkSession,
    source: Source,
    target: str | Target,
    progress: str,
    once: bool = False,
    within: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Append each repost, reply and quote created up to ``within`` after its post, exactly once."""
    table = open_target(spark, target, EARLY_REACTIONS)
    pending_table = open_pending_reactions_table(spark, progress)

    def store_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_posts = materialize(batch_df, "mentioned-posts")
        new_posts = batch_posts.where("is_new")
        pending_df = pending_table.read(
            get_affected_hour_partitions(
                new_posts.rows, "created_at", shift_timestamp("created_at", within)
            )
        )
        new_reactions_df = find_early_reactions(new_posts.rows, batch_posts, within)
        table.append(
            new_reactions_df.union(find_early_reactions(pending_df, new_posts, within)),
            load_id,
        )

        missing_post_ids = batch_posts.where("created_at IS NULL").select(
            ref_post_id="post_id"
        )
        unmatched_df = lookup_join(
            new_posts.where(is_reaction()),
            missing_post_ids,
            ["ref_post_id"],
            "left_semi",
        )
        matched_df = lookup_join(
            pending_df,
            new_posts.select(ref_post_id="post_id"),
            ["ref_post_id"],
            "left_semi",
        )
        changes_df = matched_df.withColumn("answered", F.lit(True)).unionByName(
            unmatched_df, True
        )
        pending_table.upsert(changes_df, load_id, remove_if=F.col("answered"))

    posts_df = _aggregate_post_attributes(source.rows(spark, POSTS))
    return start_batches(
        posts_df, store_batch, progress, once, "update", [table, pending_table]
    )


def _aggregate_post_attributes(posts_df: DataFrame) -> DataFrame:
    """In update mode, emit attributes and ``is_new`` for each post a batch contains or references."""
    timestamped_df = posts_df.where(F.col("created_at").isNotNull())
    referenced_ids_df = timestamped_df.where(is_reaction()).select(
        F.col("ref_post_id").alias("post_id")
    )
    return (
        with_batch_time(timestamped_df.select("post_id", *_POST_ATTRIBUTE_COLUMNS))
        .unionByName(referenced_ids_df, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            *[F.max(column).alias(column) for column in _POST_ATTRIBUTE_COLUMNS],
            is_first_seen_in_batch().alias("is_new"),
        )
    )
