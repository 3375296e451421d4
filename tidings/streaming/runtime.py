"""Start streaming queries and manage them as a group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidings.scaling.scratch import temporary_results
from tidings.session import SHUFFLE_PARTITIONS_CONF, is_local
from tidings.sinks.target import LoadId, Target

TRIGGER_INTERVAL = "10 seconds"

# State that never expires outgrows the heap, so use RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 0.2
_settings_lock = Lock()
_trigger_interval: ContextVar[str] = ContextVar("interval")

StoreBatch = Callable[[DataFrame, LoadId], bool | None]
"""Callback that writes a micro-batch. Returns False if it skips a replay without reading it."""


def start_batches(
    stream_df: DataFrame,
    store_batch: StoreBatch,
    progress: str,
    once: bool,
    output_mode: str = "append",
    compact: Sequence[Target] = (),
) -> StreamingQuery:
    """Call ``store_batch`` on each micro-batch, with a load ID that is stable across replays.

    An aggregation's batch should be read only once, since every read updates the state again.
    Tables in ``compact`` are compacted after each batch to avoid accumulating a directory per batch.
    """

    @temporary_results()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if store_batch(batch_df, LoadId(query_id, batch_id)) is False:
            # Force evaluation, because aggregation state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        for table in compact:
            table.compact()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_writer(stream_df.sparkSession, writer, progress, once)


@contextmanager
def without_pauses() -> Iterator[None]:
    """Use a near-zero trigger interval for queries that this thread starts within the block."""
    token = _trigger_interval.set("50 milliseconds")
    try:
        yield
    finally:
        _trigger_interval.reset(token)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, progress: str, once: bool
) -> StreamingQuery:
    """Start a query triggered every ``TRIGGER_INTERVAL``, or with ``availableNow`` if ``once``."""
    interval = _trigger_interval.get(TRIGGER_INTERVAL)
    trigger = {"availableNow": True} if once else {"processingTime": interval}
    with _apply_stream_defaults(spark):
        return writer.trigger(**trigger).option("checkpointLocation", progress).start()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a starting query copies the session config.

    A stream's shuffle partition count is fixed and every state partition is saved in every batch,
    so the default is one per core. On a cluster, executors may not have registered yet, so the
    session's shuffle partition count is used as a lower bound.
    """
    with _settings_lock:
        num_partitions = spark.sparkContext.defaultParallelism
        if not is_local(spark):
            num_partitions = max(
                num_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
            )
        defaults = STATE_SETTINGS | {SHUFFLE_PARTITIONS_CONF: str(num_partitions)}
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamGroup:
    """Queries that are started, awaited and stopped together. If one fails, all stop."""

    def __init__(self, queries: Iterable[StreamingQuery]):
        """``queries`` may be a lazy iterable that starts each query on iteration."""
        self.queries: list[StreamingQuery] = []
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until each query, in order, has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def follow(self, input_batches: Iterable[object]) -> None:
        """Process all available data after each input batch, such as a replay chunk, then stop."""
        with self:
            for _ in input_batches:
                self.catch_up()

    def await_termination(self) -> None:
        """Block until all queries terminate, raising the exception of the first that fails."""
        with self:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
