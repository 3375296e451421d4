"""Batch jobs for hashtag counts, trends, audiences and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import (
    hashtag_audience,
    hashtag_counts,
    hashtag_network,
    hashtag_trends,
)
from tidings.plans.inputs import archived_counts, hashtag_table
from tidings.scaling.scratch import create_scratch_dir
from tidings.sinks.tables import Table
from tidings.sources.dataset import Dataset


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per hashtag occurrence, with its position and post timestamp.

    Repeated hashtags and duplicate posts are retained. Positions are 1-based.
    """
    occurrences_df = hashtag_counts.explode_hashtags(
        Dataset(spark, data_dir).table("posts")
    )
    return occurrences_df.select("post_id", "position", "hashtag", "created_at")


def hashtag_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hashtag table from stored posts in one batch. Duplicate posts count once."""
    return hashtag_counts.count_posts_by_minute(Dataset(spark, data_dir).table("posts"))


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the case variants of each hashtag and report its most common spelling.

    Returns one row per lowercased hashtag, keyed by ``folded``.
    """
    return hashtag_counts.merge_case_variants(archived_counts(Dataset(spark, data_dir)))


def top_hashtag_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute counts, moving averages and running totals for the top five hashtags.

    Covers the day ending at the latest stored minute. Missing minutes are filled with 0, and the
    moving average uses a 15-minute window.
    """
    return hashtag_trends.build_trend_lines(archived_counts(Dataset(spark, data_dir)))


def hashtag_hourly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 hashtags per hour and include their rank in the previous hour.

    ``previous_rank`` can exceed 20 and is null if the hashtag was not used in the previous hour.
    """
    return hashtag_trends.get_top_hashtags_by_hour(
        archived_counts(Dataset(spark, data_dir))
    )


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a hashtag reaches ten times its baseline from the preceding hour.

    Requires at least ten occurrences in the minute. ``lift`` is null if the baseline is zero.
    """
    return hashtag_trends.detect_bursts(hashtag_table(Dataset(spark, data_dir)))


def hashtag_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollups of the per-minute counts, with peaks, for long-range charts.

    Returns the union of both tables, distinguished by ``grain``.
    """
    base_dir = create_scratch_dir(spark, "rollup").path
    hourly_table = Table(spark, f"{base_dir}/hourly", hashtag_counts.ROLLUP_SCHEMA)
    daily_table = Table(spark, f"{base_dir}/daily", hashtag_counts.ROLLUP_SCHEMA)
    hashtag_counts.write_rollups(
        hashtag_table(Dataset(spark, data_dir)), hourly_table, daily_table
    )
    hourly_df = hourly_table.read().select(F.lit("hour").alias("grain"), "*")
    return hourly_df.union(daily_table.read().select(F.lit("day").alias("grain"), "*"))


def hashtag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author concentration to separate broad trends from hashtags driven by one account.

    Returns one row per hashtag with at least five posts. A ``top_share`` near 1 means that a single
    author wrote most of them.
    """
    return hashtag_audience.compute_author_concentration(
        Dataset(spark, data_dir).table("posts")
    )


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily distinct-author sketches per hashtag and use them to estimate reach.

    ``authors`` is typically accurate to about 1%. The row with a null day covers all days.
    """
    sketch_table = Table(
        spark, create_scratch_dir(spark, "reach").path, hashtag_audience.REACH_SKETCHES
    )
    sketch_table.replace(
        hashtag_audience.build_reach_sketches(Dataset(spark, data_dir).table("posts"))
    )
    return hashtag_audience.estimate_reach(sketch_table.read())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift.

    Returns one row per pair that appears in at least two posts. A ``lift`` of 1 means independence.
    """
    return hashtag_network.find_cooccurring_pairs(
        Dataset(spark, data_dir).texts("posts")
    )


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into topics using connected components over strong co-occurrence edges.

    Returns one row per hashtag. A hashtag with no strong edge forms a singleton cluster.
    """
    return hashtag_network.cluster_hashtags(Dataset(spark, data_dir).texts("posts"))
