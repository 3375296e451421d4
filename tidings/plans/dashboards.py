"""Jobs that serve dashboard panels from the archived tables of an earlier deployment."""

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import panels
from tidings.operators.panels import Panel
from tidings.plans.inputs import archived_counts, hashtag_table
from tidings.sources.dataset import Dataset


def top_hashtags(
    spark: SparkSession, data_dir: str, panel: Panel | None = None
) -> DataFrame:
    """Return the top 20 hashtags by total count, or run a custom SQL panel.

    Hashtags are case-sensitive and sorted by descending total, with ties broken by byte order.
    """
    return (panel or panels.top_hashtags()).serve(
        archived_counts(Dataset(spark, data_dir))
    )


def top_hashtag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts for the top five hashtags.

    Rows are ordered by hashtag and minute. Minutes with no activity are omitted;
    ``top_hashtag_trend_lines`` fills those gaps.
    """
    return panels.top_hashtags_timeline().serve(
        archived_counts(Dataset(spark, data_dir))
    )


def hashtag_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hashtag table, ordered by hashtag and minute.

    Counts from multiple runs for the same hashtag and minute are summed.
    """
    return panels.HASHTAG_SNAPSHOT.serve(hashtag_table(Dataset(spark, data_dir)))


def sentiment_shares(
    spark: SparkSession, data_dir: str, panel: Panel | None = None
) -> DataFrame:
    """Return the message count and percentage per sentiment, or run a custom SQL panel.

    All stored rows are counted. Percentages are rounded half up to two decimal places.
    """
    messages = Dataset(spark, data_dir).table("scored_archive")
    return (panel or panels.SENTIMENT_SHARES).serve(messages)


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per minute and sentiment in chronological order.

    Messages with a null timestamp are grouped under a null minute, which sorts last.
    """
    return _sentiment_panel(spark, data_dir, "timeline")


def recent_messages_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages for each of the three sentiments, newest first, numbered for pagination.

    Null timestamps sort first within each sentiment, and ties are broken by descending ``row_id``.
    """
    return panels.paginate_messages(Dataset(spark, data_dir).table("scored_archive"))


def recent_negative_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the negative messages, newest first."""
    return _sentiment_panel(spark, data_dir, "negative")


def recent_neutral_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the neutral messages, newest first."""
    return _sentiment_panel(spark, data_dir, "neutral")


def recent_positive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the positive messages, newest first."""
    return _sentiment_panel(spark, data_dir, "positive")


def _sentiment_panel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return panels.sentiment_panels("row_id")[name].serve(
        Dataset(spark, data_dir).table("scored_archive")
    )
