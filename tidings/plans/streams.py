"""Sentiment and hashtag streaming jobs, each making a single pass over the stored lines."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.panels import union_panels
from tidings.plans.inputs import lexicon_scorer, create_stream_paths
from tidings.scaling.scratch import create_scratch_dir, materialize
from tidings.sinks.tables import Table
from tidings.sources.dataset import Dataset
from tidings.sources.replay import Replay
from tidings.streaming import hashtags, sentiment
from tidings.streaming.application import Application
from tidings.streaming.runtime import StreamGroup, without_pauses

DAILY_CUTOFFS = tuple(datetime(2022, 12, day, tzinfo=UTC) for day in (23, 24, 25))


def sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire lines into the scored messages table.

    Each line with text is appended exactly once, however late it arrives. The rest are quarantined.
    """
    data = Dataset(spark, data_dir)
    application = Application(
        spark, create_scratch_dir(spark, "sentiment").path, lexicon_scorer(data)
    )
    application.start_sentiment(data.source("wire_lines"), once=True).awaitTermination()
    return application.messages.read()


def hashtag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire lines into per-minute hashtag counts and return them sorted by descending count.

    Every occurrence is counted in its event-time window, however late it arrives.
    """
    application = Application(spark, create_scratch_dir(spark, "hashtags").path)
    line_source = Dataset(spark, data_dir).source("wire_lines")
    application.start_hashtags(line_source, once=True).awaitTermination()
    # Most counts are 1, so extra sort keys are needed to spread ties across tasks and avoid skew.
    return application.hashtag_counts.read().orderBy(
        F.desc("count"), "hashtag", "window"
    )


def both_streams_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment and hashtag streams concurrently and compare their output per minute.

    ``hashtags`` is the distinct hashtag count and ``occurrences`` is the total count. Messages
    without a timestamp are grouped under a null minute.
    """
    data = Dataset(spark, data_dir)
    application = Application(
        spark, create_scratch_dir(spark, "streams").path, lexicon_scorer(data)
    )
    application.start_analyses(data.source("wire_lines"), once=True).await_termination()
    return application.minute_overview()


def sentiment_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay and score the raw feed to build the shares and timeline dashboard panels.

    All five panels read the same table snapshot. Returns the union of the two charts, distinguished
    by ``panel``.
    """
    data = Dataset(spark, data_dir)
    base_dir = create_scratch_dir(spark, "sentiment-application").path
    application = Application(
        spark, base_dir, lexicon_scorer(data), count_hashtags=False
    )
    application.start(data.source("feed_envelopes"), once=True).await_termination()
    panels = application.sentiment_dashboard.refresh()
    charts_df = union_panels({name: panels[name] for name in ("shares", "timeline")})
    return charts_df.select(
        "panel", "sentiment", "truncated_created_at", "n", "percentage"
    )


def hashtag_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw feed and count hashtags to build the three hashtag dashboard panels.

    The panels read the same table snapshot for consistency and are distinguished by ``panel``.
    """
    base_dir = create_scratch_dir(spark, "hashtag-application").path
    application = Application(spark, base_dir, score_messages=False)
    feed_source = Dataset(spark, data_dir).source("feed_envelopes")
    application.start(feed_source, once=True).await_termination()
    panels = application.hashtag_dashboard.refresh()
    return union_panels(panels).select("panel", "hashtag", "window", "count")


def dashboard_live_refresh(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DAILY_CUTOFFS
) -> DataFrame:
    """Replay wire lines in chunks through both running streams, refreshing the charts after each.

    Each ``refresh`` contains four cumulative charts, distinguished by ``panel``. ``label`` is the
    sentiment or hashtag. Late lines update earlier windows in subsequent refreshes only.
    """
    data = Dataset(spark, data_dir)
    application = Application(
        spark, create_scratch_dir(spark, "live").path, lexicon_scorer(data)
    )
    replay = Replay.split_at(data.table("wire_lines"), *cuts)
    snapshots = []
    with without_pauses(), application.start_analyses(replay.source) as streams:
        for refresh_number, _ in enumerate(replay, start=1):
            streams.catch_up()
            charts_df = application.charts().select(
                F.lit(refresh_number).alias("refresh"), "*"
            )
            snapshots.append(materialize(charts_df, "refresh").rows)
    return reduce(DataFrame.union, snapshots)


def sentiment_timeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire lines into a timeline of message counts and mean polarity per minute.

    Dashboards can read this pre-aggregated table instead of counting all messages on every refresh.
    """
    data = Dataset(spark, data_dir)
    output_path, checkpoint_path = create_stream_paths(spark, "timeline")
    line_source = data.source("wire_lines")
    scorer = lexicon_scorer(data)
    sentiment.start_timeline(
        spark, line_source, output_path, checkpoint_path, scorer, once=True
    ).awaitTermination()
    return sentiment.read_timeline(spark, output_path)


def hashtag_stream_bounded_state(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Replay wire lines in arrival order and count hashtags with a ten-minute watermark.

    State for older windows is evicted so the stream can run indefinitely. The trade-off is that
    lines arriving behind the watermark may be dropped.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "bounded-hashtags")
    replay = Replay.in_arrival_order(
        Dataset(spark, data_dir).table("wire_lines"), min_batches
    )
    with without_pauses():
        query = hashtags.start_bounded_counting(
            spark, replay.source, output_path, checkpoint_path
        )
    StreamGroup([query]).follow(replay)
    return hashtags.open_counts_table(spark, output_path).read()


def hashtag_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire lines into the top five hashtags per ten-minute sliding window.

    The slide interval is one minute. A late line updates the rankings of all ten windows it is in.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "sliding-leaders")
    line_source = Dataset(spark, data_dir).source("wire_lines")
    hashtags.start_sliding_leaders(
        spark, line_source, output_path, checkpoint_path, once=True
    ).awaitTermination()
    return hashtags.open_top_hashtags_table(spark, output_path).read()


def heavy_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire lines through a fixed-size sketch to find heavy-hitter hashtags.

    Returns hashtags estimated at 0.2% or more of all occurrences. ``total`` is exact, and the error
    in each ``estimate`` is at most 0.05% of ``total``.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "heavy-hashtags")
    table = Table(spark, output_path, hashtags.HEAVY_HITTERS_SCHEMA)
    line_source = Dataset(spark, data_dir).source("wire_lines")
    hashtags.start_heavy_hashtags(
        spark, line_source, table, checkpoint_path, once=True
    ).awaitTermination()
    return table.read()
