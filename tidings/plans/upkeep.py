"""Table maintenance jobs. Each job runs on its own copy of an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.times import MINUTE, period_start, window_time
from tidings.operators import hashtag_counts, upkeep, wire
from tidings.operators.account_removal import get_most_active_authors, remove_accounts
from tidings.operators.posts import deduplicate_posts
from tidings.plans.inputs import hashtag_table, lexicon_scorer, scored_posts
from tidings.scaling.scratch import create_scratch_dir
from tidings.schemas import QUARANTINE, SCORED_ARCHIVE, SCORED_POSTS, SCORES
from tidings.sinks.tables import DailyTable, Table
from tidings.sinks.target import LoadId
from tidings.sources.dataset import Dataset
from tidings.streaming.hashtags import open_counts_table

WIRE_BACKLOG = LoadId("wire_lines")


def hashtag_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hashtag counts from new wire lines into the stored table and report the changes.

    Returns the full table with a ``status`` column: inserted, updated or unchanged.
    """
    data = Dataset(spark, data_dir)
    table = open_counts_table(spark, create_scratch_dir(spark, "hashtags").path)
    table.replace(hashtag_table(data))
    before_df = table.read()
    new_counts_df = hashtag_counts.count_by_minute(
        wire.decode(data.texts("wire_lines"))
    )
    hashtag_counts.merge_counts(table, new_counts_df, WIRE_BACKLOG)
    status = (
        F.when(F.col("count_before").isNull(), "inserted")
        .when(F.col("count_before") == F.col("count"), "unchanged")
        .otherwise("updated")
    )
    diff_df = hashtag_counts.diff_counts(before_df, table.read())
    return diff_df.withColumn("status", status).drop("count_before")


def scored_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a backlog of wire lines and append it to the scored table, continuing its ID sequence.

    IDs are consecutive and assigned in arrival order. Lines without text are quarantined. Returns
    the full table.
    """
    data = Dataset(spark, data_dir)
    table = _create_scored_table(data)
    quarantine_table = Table(
        spark, create_scratch_dir(spark, "quarantine").path, QUARANTINE
    )
    lines_df = data.texts("wire_lines")
    upkeep.append_backlog(
        table, lines_df, lexicon_scorer(data), quarantine_table, WIRE_BACKLOG
    )
    return table.read()


def archive_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by replayed batches from the scored table.

    Keeps the first row of each group that differs only by ID. ``copies`` holds the group's size.
    """
    deduplicated_df = upkeep.deduplicate_table(
        _create_scored_table(Dataset(spark, data_dir))
    )
    return deduplicated_df.select(
        "row_id", "text", "created_at", "sentiment", "compound", "copies"
    )


def archive_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored messages with the current lexicon and update the table.

    Returns every row with its old and new label. Rows without text are left unchanged.
    """
    data = Dataset(spark, data_dir)
    table = Table(spark, _create_scored_table(data).path, upkeep.RESCORED_ARCHIVE)
    upkeep.rescore(table, lexicon_scorer(data))
    sentiment_changed = (F.col("sentiment") != F.col("old_sentiment")).alias("changed")
    return table.read().select(
        "row_id", "old_sentiment", "sentiment", *SCORES, sentiment_changed
    )


def archive_retention(
    spark: SparkSession, data_dir: str, keep_from: date = date(2022, 12, 23)
) -> DataFrame:
    """Partition the scored table by day and roll up expired partitions into daily sentiment totals.

    The report reconciles with the original table. Messages without a timestamp never expire.
    """
    scratch_dir = create_scratch_dir(spark, "retention").path
    table = DailyTable(
        spark, f"{scratch_dir}/messages", SCORED_ARCHIVE, kept_versions=0
    )
    totals_table = upkeep.expired_totals_table(spark, f"{scratch_dir}/expired")
    table.append(Dataset(spark, data_dir).table("scored_archive"))
    upkeep.expire_partitions(table, totals_table, keep_from)
    return upkeep.build_retention_report(table, totals_table)


def account_removal(
    spark: SparkSession, data_dir: str, accounts: int = 10
) -> DataFrame:
    """Remove the most active accounts (ten by default) from the stored messages and hashtag counts.

    Returns one row per ``label`` (a sentiment or hashtag) and minute in the original tables, with
    its count before and after the removal. ``count_after`` is null where nothing remains.
    """
    scratch_dir = create_scratch_dir(spark, "removal").path
    messages_table = Table(spark, f"{scratch_dir}/messages", SCORED_POSTS)
    counts_table = open_counts_table(spark, f"{scratch_dir}/hashtags")
    messages_table.append(
        deduplicate_posts(
            scored_posts(Dataset(spark, data_dir)), *SCORED_POSTS.names[1:]
        )
    )
    counts_table.replace(hashtag_counts.count_by_minute(messages_table.read()))

    def union_counts(
        count_col: str, sentiments_df: DataFrame, hashtags_df: DataFrame
    ) -> DataFrame:
        sentiments_df = sentiments_df.select(
            F.lit("messages"), "sentiment", "minute", "count"
        )
        hashtags_df = hashtags_df.select(
            F.lit("hashtags"), "hashtag", window_time("window"), "count"
        )
        return sentiments_df.union(hashtags_df).toDF(
            "source", "label", "minute_start", count_col
        )

    hashtags_before_df = counts_table.read()
    initial_state = counts_table.state()
    sentiments_before_df = remove_accounts(
        messages_table,
        counts_table,
        get_most_active_authors(messages_table.read(), accounts),
    )
    minute = period_start("created_at", MINUTE)
    sentiments_after_df = messages_table.read().withColumns(
        {"minute": minute, "count": F.lit(1)}
    )
    upserts_df = counts_table.upserts_since(initial_state).withColumn(
        "count", F.expr("if(_removed, 0, `count`)")
    )
    # Hashtag rows that were not upserted keep their previous count.
    unchanged_count = F.when(F.col("source") == "hashtags", F.col("count_before"))
    return (
        union_counts("count_before", sentiments_before_df, hashtags_before_df)
        .unionByName(
            union_counts("count_after", sentiments_after_df, upserts_df),
            allowMissingColumns=True,
        )
        .groupBy("source", "label", "minute_start")
        .agg(*[F.sum(name).alias(name) for name in ("count_before", "count_after")])
        .withColumn(
            "count_after", F.nullifzero(F.coalesce("count_after", unchanged_count))
        )
    )


def _create_scored_table(data: Dataset) -> Table:
    table = Table(
        data.spark, create_scratch_dir(data.spark, "messages").path, SCORED_ARCHIVE
    )
    table.append(data.table("scored_archive"))
    return table
