"""Streaming jobs that maintain the author profile and session tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.times import shift_timestamp
from tidings.operators import authors
from tidings.operators.scoring import Scorer, default_scorer, score_all
from tidings.scaling.scratch import materialize
from tidings.schemas import AUTHOR_SIGHTINGS, POSTS
from tidings.sinks.tables import KeyedTable
from tidings.sinks.target import LoadId
from tidings.sources.streams import Source
from tidings.streaming.deduplication import with_new_key_flags
from tidings.streaming.hours import (
    get_interval_partition,
    get_overlapping_interval_partitions,
    get_affected_hour_partitions,
)
from tidings.streaming.runtime import start_batches


def open_profiles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``start_profiles``."""
    return KeyedTable(spark, path, authors.PROFILES, ["author_id"])


def start_profiles(
    spark: SparkSession, source: Source, path: str, progress: str, once: bool = False
) -> StreamingQuery:
    """Upsert the latest profile of every author in each batch, regardless of arrival order."""
    table = open_profiles_table(spark, path)
    table.create()
    profiles_df = authors.get_latest_profiles(source.rows(spark, AUTHOR_SIGHTINGS))
    return start_batches(profiles_df, table.upsert, progress, once, "update", [table])


def open_sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``start_sessions``."""
    bounds = ("first_at", "last_at")
    return KeyedTable(
        spark,
        path,
        authors.SESSIONS,
        ["author_id", *bounds],
        part=get_interval_partition(*bounds),
    )


def start_sessions(
    spark: SparkSession,
    source: Source,
    path: str,
    progress: str,
    scorer: Scorer | None = None,
    once: bool = False,
    gap: timedelta = authors.SESSION_GAP,
) -> StreamingQuery:
    """Incrementally sessionize a stream of posts by author, including sessions that are still open.

    Late posts are never dropped: they may extend a session or merge two, replacing the stored rows.
    Each batch reads only the sessions near its event-time hours and writes only those it changes.
    """
    scorer = scorer or default_scorer(spark)
    table = open_sessions_table(spark, path)
    table.create()

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> bool:
        if table.has(load_id):
            return False
        new_posts_df = _get_new_posts(score_all(batch_df, scorer))
        partial_sessions = materialize(
            authors.build_partial_sessions(new_posts_df, gap), "session-pieces"
        )
        hours = get_affected_hour_partitions(
            partial_sessions.rows,
            shift_timestamp("first_at", -gap),
            shift_timestamp("last_at", gap),
        )
        existing_df = table.read(
            get_overlapping_interval_partitions(hours),
            among=partial_sessions.select("author_id"),
        )
        changes_df = authors.merge_sessions(existing_df, partial_sessions.rows, gap)
        return table.upsert(changes_df, load_id, remove_if=F.col("absorbed"))

    posts_df = source.rows(spark, POSTS).select(
        "post_id", "author_id", "created_at", "text"
    )
    flagged_df = with_new_key_flags(posts_df, "post_id")
    return start_batches(flagged_df, upsert_batch, progress, once, "update", [table])


def _get_new_posts(scored_df: DataFrame) -> DataFrame:
    """Return one row per post not seen in an earlier batch.

    Using ``max`` is safe: duplicates have the same values, and flag rows contribute only ``is_new``.
    """
    columns = {name: F.col(name) for name in ("author_id", "created_at", "is_new")}
    agg_exprs = [
        F.max(expr).alias(name)
        for name, expr in (columns | authors.session_count_columns()).items()
    ]
    return scored_df.groupBy("post_id").agg(*agg_exprs).where("is_new")
