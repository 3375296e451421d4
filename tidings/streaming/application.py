"""The full pipeline in one folder: relay, sentiment and hashtag streams, tables and dashboards."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.times import MINUTE, period_start, window_time
from tidings.operators.panels import (
    Dashboard,
    hashtag_panels,
    sentiment_panels,
    union_panels,
)
from tidings.operators.scoring import Scorer
from tidings.schemas import (
    HASHTAG_COUNTS,
    NUMBERED_MESSAGES,
    QUARANTINE,
    SCORED_MESSAGES,
    SENTIMENTS,
)
from tidings.sinks.tables import Table
from tidings.sinks.target import Target
from tidings.sources.streams import Source
from tidings.streaming.hashtags import start_counting
from tidings.streaming.relay import create_relay_source, start_relay
from tidings.streaming.runtime import StreamGroup
from tidings.streaming.sentiment import start_scoring


class Application:
    """Wires the stages together. Each has its own checkpoint and can be restarted independently.

    Messages are scored by ``scorer``, which defaults to the built-in English word lists, and
    hashtags are counted; either stage can be disabled. With ``serial_ids``, each stored message gets
    a sequential ``id`` starting at 1 instead of ``line_id``, which relayed lines lack. Tables are
    stored under ``folder`` unless other targets, such as database tables, are given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer | None = None,
        count_hashtags: bool = True,
        messages: Target | None = None,
        hashtag_counts: Target | None = None,
        score_messages: bool = True,
        serial_ids: bool = False,
    ):
        schema, id_column = (
            (NUMBERED_MESSAGES, "id") if serial_ids else (SCORED_MESSAGES, None)
        )
        self._spark = spark
        self._scorer = scorer
        self._score_messages = score_messages
        self._count_hashtags = count_hashtags
        self._progress = f"{folder}/progress"
        self.relay_folder = f"{folder}/relayed"
        self.messages = messages or Table(
            spark, f"{folder}/messages", schema, serial=id_column
        )
        self.hashtag_counts = hashtag_counts or Table(
            spark, f"{folder}/hashtags", HASHTAG_COUNTS
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE)
        self.sentiment_dashboard = Dashboard(
            self.messages, sentiment_panels(id_column or "line_id")
        )
        self.hashtag_dashboard = Dashboard(self.hashtag_counts, hashtag_panels())

    def start(self, feed: Source, once: bool = False) -> StreamGroup:
        """Start all stages on a feed of raw envelopes. With ``once``, the relay finishes first."""

        def start_stages() -> Iterator[StreamingQuery]:
            relay_query = self.start_relay(feed, once)
            yield relay_query
            if once:
                relay_query.awaitTermination()
            yield from self._analyses(create_relay_source(self.relay_folder), once)

        return StreamGroup(start_stages())

    def start_analyses(self, source: Source, once: bool = False) -> StreamGroup:
        """Start the sentiment and hashtag streams concurrently on the same source of wire lines."""
        return StreamGroup(self._analyses(source, once))

    def start_relay(self, feed: Source, once: bool = False) -> StreamingQuery:
        tables = (self.messages, self.hashtag_counts)
        checkpoint_dir = f"{self._progress}/relay"
        return start_relay(
            self._spark, feed, self.relay_folder, checkpoint_dir, once, tables
        )

    def start_sentiment(self, source: Source, once: bool = False) -> StreamingQuery:
        checkpoint_dir = f"{self._progress}/sentiment"
        return start_scoring(
            self._spark,
            source,
            self.messages,
            checkpoint_dir,
            self._scorer,
            self.quarantine,
            once,
        )

    def start_hashtags(self, source: Source, once: bool = False) -> StreamingQuery:
        checkpoint_dir = f"{self._progress}/hashtags"
        return start_counting(
            self._spark, source, self.hashtag_counts, checkpoint_dir, once
        )

    def clean_up(self) -> None:
        """Delete old table snapshots. Call this after the streams have stopped."""
        for table in (self.messages, self.hashtag_counts, self.quarantine):
            table.clean_up()

    def charts(self) -> DataFrame:
        """Return the chart data for both dashboards.

        The columns are ``panel``, ``label``, ``minute_start``, ``n`` and ``percentage``.
        """
        sentiment_dfs = self.sentiment_dashboard.refresh("shares", "timeline")
        hashtag_dfs = self.hashtag_dashboard.refresh("top", "timeline")
        hashtag_timeline_df = hashtag_dfs["timeline"].withColumn(
            "window", window_time("window")
        )
        charts = {
            "sentiment_shares": sentiment_dfs["shares"].toDF(
                "label", "n", "percentage"
            ),
            "sentiment_timeline": sentiment_dfs["timeline"].toDF(
                "label", "n", "minute_start"
            ),
            "top_hashtags": hashtag_dfs["top"].toDF("label", "n"),
            "top_hashtag_timeline": hashtag_timeline_df.toDF(
                "label", "minute_start", "n"
            ),
        }
        return union_panels(charts).select(
            "panel", "label", "minute_start", "n", "percentage"
        )

    def minute_overview(self) -> DataFrame:
        """Return per-minute message counts by sentiment, joined with hashtag counts."""
        sentiment_df = (
            self.messages.read()
            .groupBy(period_start("created_at", MINUTE).alias("minute_start"))
            .agg(
                *[
                    F.count_if(F.col("sentiment") == label).alias(label)
                    for label in SENTIMENTS
                ]
            )
        )
        hashtags_df = (
            self.hashtag_counts.read()
            .groupBy(window_time("window").alias("minute_start"))
            .agg(F.count("*").alias("hashtags"), F.sum("count").alias("occurrences"))
        )
        return sentiment_df.join(hashtags_df, "minute_start", "left").fillna(
            0, ["hashtags", "occurrences"]
        )

    def _analyses(self, source: Source, once: bool) -> Iterator[StreamingQuery]:
        if self._score_messages:
            yield self.start_sentiment(source, once)
        if self._count_hashtags:
            yield self.start_hashtags(source, once)
