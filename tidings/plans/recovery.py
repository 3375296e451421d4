"""Recovery drills that interrupt a stream and report its output before and after a restart."""

from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import hashtag_counts
from tidings.plans.inputs import lexicon_scorer
from tidings.scaling.scratch import create_scratch_dir
from tidings.schemas import SCORED_MESSAGES
from tidings.sinks.tables import Table
from tidings.sinks.target import LoadId
from tidings.sources.dataset import Dataset
from tidings.sources.replay import Replay
from tidings.sources.streams import Source
from tidings.streaming.application import Application


class _FailingTable(Table):
    """A table that injects a failure after a batch is written but before its checkpoint commit."""

    def __init__(self, spark: SparkSession, path: str, fatal_batch: int):
        super().__init__(spark, path, SCORED_MESSAGES)
        self._fatal_batch = fatal_batch
        self.has_failed = False

    def append(self, rows: DataFrame, load: LoadId | None = None) -> bool:
        applied = super().append(rows, load)
        if load and load.number == self._fatal_batch:
            self.has_failed = True
            raise RuntimeError(
                "recovery drill: failing on purpose after storing the batch"
            )
        return applied


def sentiment_stream_resume(
    spark: SparkSession,
    data_dir: str,
    fail_at: datetime = datetime(2022, 12, 24, tzinfo=UTC),
) -> DataFrame:
    """Fail the sentiment stream after a batch write to show that a restart adds no duplicates.

    The first run reads lines received before ``fail_at``; the second has all lines available. The
    drill passes if ``n_final`` equals ``distinct_lines``.
    """
    data = Dataset(spark, data_dir)
    base_dir = create_scratch_dir(spark, "sentiment-drill").path
    scorer = lexicon_scorer(data)
    application = Application(spark, base_dir, scorer)
    replay = Replay.split_at(data.table("wire_lines"), fail_at)
    replay_iter = iter(replay)

    initial_source = next(replay_iter)
    failing_table = _FailingTable(
        spark, application.messages.path, fatal_batch=replay.batches - 1
    )
    failing_application = Application(spark, base_dir, scorer, messages=failing_table)
    try:
        failing_application.start_sentiment(
            initial_source, once=True
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_table.has_failed:
            raise
    counts_at_stop_df = (
        application.messages.read()
        .groupBy("sentiment")
        .agg(F.count("*").alias("n_at_stop"))
    )

    application.start_sentiment(next(replay_iter), once=True).awaitTermination()
    return (
        application.messages.read()
        .groupBy("sentiment")
        .agg(
            F.count("*").alias("n_final"),
            F.count_distinct("line_id").alias("distinct_lines"),
        )
        .join(counts_at_stop_df, "sentiment", "left")
        .fillna(0, "n_at_stop")
        .select("sentiment", "n_at_stop", "n_final", "distinct_lines")
    )


def hashtag_stream_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2022, 12, 25, 0, 2, tzinfo=UTC),
) -> DataFrame:
    """Stop and restart the hashtag stream to show that its counts are preserved.

    The first run reads lines received before ``stop_at``. Late lines still update earlier windows
    after the restart.
    """
    application = Application(spark, create_scratch_dir(spark, "hashtag-drill").path)

    def run_and_read_counts(line_source: Source) -> DataFrame:
        application.start_hashtags(line_source, once=True).awaitTermination()
        return application.hashtag_counts.read()

    replay = Replay.split_at(Dataset(spark, data_dir).texts("wire_lines"), stop_at)
    counts_at_stop_df, final_counts_df = map(run_and_read_counts, replay)
    return hashtag_counts.diff_counts(counts_at_stop_df, final_counts_df).select(
        "hashtag",
        "window",
        F.coalesce("count_before", F.lit(0)).alias("count_at_stop"),
        "count",
    )


def message_table_serial_ids(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2022, 12, 24, tzinfo=UTC),
) -> DataFrame:
    """Relay and score the feed into a table to show that its serial ids persist across a restart.

    The first run reads lines received before ``stop_at``. Returns the full table, with contiguous
    ids starting at 1. ``before_stop`` flags the ids assigned by the first run.
    """
    data = Dataset(spark, data_dir)
    base_dir = create_scratch_dir(spark, "numbered-messages").path
    scorer = lexicon_scorer(data)

    def run_and_read_messages(feed_source: Source) -> DataFrame:
        application = Application(
            spark, base_dir, scorer, count_hashtags=False, serial_ids=True
        )
        application.start(feed_source, once=True).await_termination()
        return application.messages.read()

    run_results = map(
        run_and_read_messages, Replay.split_at(data.table("feed_envelopes"), stop_at)
    )
    max_id_at_stop = next(run_results).agg(F.max("id")).first()[0] or 0
    return next(run_results).withColumn("before_stop", F.col("id") <= max_id_at_stop)
