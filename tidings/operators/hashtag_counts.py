"""Aggregate messages into the hashtag table: one row per ``hashtag`` and minute (``window``)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.text import hashtags
from tidings.functions.times import DAY, HOUR, period_start, window_label, window_time
from tidings.operators.posts import deduplicate_posts
from tidings.scaling.scratch import materialize, temporary_results
from tidings.sinks.tables import KeyedTable
from tidings.sinks.target import LoadId, Target

KEY_COLUMNS = ("hashtag", "window")
ROLLUP_SCHEMA = schemas.struct(
    hashtag=schemas.STRING,
    period_start=schemas.TIMESTAMP,
    count=schemas.LONG,
    active_minutes=schemas.LONG,
    peak_count=schemas.LONG,
    peak_minute=schemas.TIMESTAMP,
)


def explode_hashtags(messages: DataFrame) -> DataFrame:
    """Return one row per ``hashtag`` occurrence, with its 1-based ``position`` in the message."""
    exploded = messages.select(
        "*", F.posexplode(hashtags("text")).alias("position", "hashtag")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def count_by_minute(messages: DataFrame, **measures: Column) -> DataFrame:
    """Count hashtags per minute in batch or streaming messages, ignoring those with no timestamp.

    ``measures`` are additional aggregates over each group's occurrences, computed in the same pass.
    """
    return _aggregate_by_minute(explode_hashtags(messages), **measures)


def count_posts_by_minute(posts: DataFrame) -> DataFrame:
    """Deduplicate stored posts and count their hashtags per minute."""
    tagged_posts = posts.where(F.col("text").contains("#"))
    deduplicated = deduplicate_posts(
        tagged_posts, "created_at", hashtags("text").alias("hashtags")
    )
    return _aggregate_by_minute(
        deduplicated.withColumn("hashtag", F.explode("hashtags"))
    )


def _aggregate_by_minute(occurrences: DataFrame, **measures: Column) -> DataFrame:
    counts = occurrences.groupBy("hashtag", F.window("created_at", "1 minute")).agg(
        F.count("*").alias("count"),
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return counts.select(
        "hashtag", window_label("window.start").alias("window"), "count", *measures
    )


def normalize_archive(archive: DataFrame) -> DataFrame:
    """Rename a multi-run archive's columns to match the hashtag table, keeping duplicate keys.

    Leaving duplicates unmerged saves a shuffle for callers that aggregate the counts anyway.
    """
    return archive.selectExpr(
        "hashtag", "window_start AS `window`", "tag_count AS `count`"
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum counts with duplicate keys into one row per hashtag and minute."""
    return counts.groupBy(*KEY_COLUMNS).agg(F.sum("count").alias("count"))


def get_top_hashtags(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` hashtags by total count, breaking ties by hashtag in byte order."""
    totals = counts.groupBy("hashtag").agg(F.sum("count").alias("total"))
    return totals.orderBy(F.desc("total"), "hashtag").limit(limit).select("hashtag")


@temporary_results()
def merge_counts(table: KeyedTable, new_counts: DataFrame, load: LoadId) -> None:
    """Add counts to a stored hashtag table, upserting only the affected keys. Idempotent per load."""
    if table.has(load):
        return
    updates = materialize(new_counts, "counts")
    table.upsert(
        sum_counts(
            table.read(among=updates.select(*KEY_COLUMNS)).unionByName(updates.rows)
        ),
        load,
    )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each row's previous count as ``count_before``, null for new rows."""
    return after.join(
        before.withColumnRenamed("count", "count_before"), list(KEY_COLUMNS), "left"
    )


def write_rollups(counts: DataFrame, hourly: Target, daily: Target) -> None:
    """Write hourly and daily rollups of a hashtag table, deriving days from the stored hourly rows."""
    minute_counts = counts.select(
        "hashtag",
        window_time("window").alias("period_start"),
        "count",
        F.lit(1).alias("active_minutes"),
        F.col("count").alias("peak_count"),
        window_time("window").alias("peak_minute"),
    )
    hourly.replace(_roll_up(minute_counts, HOUR))
    daily.replace(_roll_up(hourly.read(), DAY))


def _roll_up(counts: DataFrame, period: timedelta) -> DataFrame:
    peak_sort_key = F.struct(-F.col("peak_count"), "peak_minute")
    return counts.groupBy(
        "hashtag", period_start("period_start", period).alias("period_start")
    ).agg(
        F.sum("count").alias("count"),
        F.sum("active_minutes").alias("active_minutes"),
        F.max("peak_count").alias("peak_count"),
        F.min_by("peak_minute", peak_sort_key).alias("peak_minute"),
    )


def merge_case_variants(counts: DataFrame) -> DataFrame:
    """Aggregate hashtags case-insensitively and report the most frequent spelling of each."""
    return (
        counts.groupBy("hashtag")
        .agg(F.sum("count").alias("total"))
        .groupBy(F.lower("hashtag").alias("folded"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("total").alias("count"),
            F.min_by("hashtag", F.struct(-F.col("total"), "hashtag")).alias("usual"),
            F.max("total").alias("usual_count"),
        )
    )
