"""Relay raw envelopes as two-field wire records and quarantine invalid lines.

The output has two partitions, ``outcome=forwarded`` and the quarantine ``outcome=rejected``. A
single file sink commits both atomically, so together they always account for all processed input.
"""

import json
import logging
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from tidings.folders import Folder
from tidings.functions.json_lines import format_object
from tidings.operators import envelopes
from tidings.schemas import QUARANTINE, WIRE_RECORD
from tidings.sinks.target import Target
from tidings.sources.streams import FORWARDED, REJECTED, RELAY_OUTPUT_SCHEMA, Source
from tidings.streaming.runtime import start_writer

log = logging.getLogger(__name__)


def log_counts(forwarded: int, rejected: int) -> None:
    log.info("%d records forwarded and %d rejected in all", forwarded, rejected)


def start_relay(
    spark: SparkSession,
    feed: Source,
    folder: str,
    progress: str,
    once: bool = False,
    tables: Iterable[Target] = (),
    report: Callable[[int, int], object] = log_counts,
) -> StreamingQuery:
    """Forward each valid envelope's ``text`` and ``created_at`` to ``folder`` unchanged.

    The downstream ``tables`` are created first if they do not exist, so dashboards can open
    before any message arrives. After each batch, ``report`` is called with the cumulative
    forwarded and rejected counts for ``folder``, which persist across restarts.
    """
    for table in tables:
        table.create()
    is_valid = F.col("reason").isNull()
    record = format_object("envelope.data.text", "envelope.data.created_at")
    listener = _RunningCounts(spark, folder, progress, report)
    metrics = F.count_if(is_valid).alias(FORWARDED), F.count("reason").alias(REJECTED)
    lines_df = (
        envelopes.parse(feed.lines(spark))
        .observe(listener.name, *metrics)
        .select(
            F.when(is_valid, record)
            .otherwise(format_object(*QUARANTINE.names))
            .alias("value"),
            F.when(is_valid, FORWARDED).otherwise(REJECTED).alias("outcome"),
        )
    )
    writer = (
        lines_df.writeStream.queryName(listener.name)
        .format("text")
        .partitionBy("outcome")
    )
    spark.streams.addListener(listener)
    try:
        return start_writer(spark, writer.option("path", folder), progress, once)
    except BaseException:
        spark.streams.removeListener(listener)
        raise


def create_relay_source(folder: str) -> Source:
    """Return a streaming source that reads a relay's forwarded lines."""
    return Source(folder, "relay")


def read_forwarded(spark: SparkSession, folder: str) -> DataFrame:
    """Read a relay's forwarded records, with both fields unchanged from the input."""
    return _read_by_outcome(spark, folder, FORWARDED, WIRE_RECORD)


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read a relay's quarantined lines and their rejection reasons."""
    return _read_by_outcome(spark, folder, REJECTED, QUARANTINE)


def _read_by_outcome(
    spark: SparkSession, folder: str, outcome: str, schema: StructType
) -> DataFrame:
    records_df = spark.read.schema(
        StructType([*schema, RELAY_OUTPUT_SCHEMA["outcome"]])
    ).json(folder)
    return records_df.where(F.col("outcome") == outcome).drop("outcome")


class _RunningCounts(StreamingQueryListener):
    """Accumulates the observed metrics of the query called ``name`` until it terminates.

    Totals are saved in the checkpoint directory, keyed by batch ID. If a failure occurs after the
    sink commits but before the totals are saved, the next run recomputes them from the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        progress: str,
        report: Callable[[int, int], object],
    ):
        self.name = f"relay_{uuid4().hex}"
        self._streams = spark.streams
        self._report = report
        self._run_id = None
        self._saved = Folder(spark, f"{progress}/counts")
        self._delete_previous: Callable[[], object] = lambda: None
        commit_files = Folder(spark, f"{folder}/_spark_metadata").names()
        self._batch = max(
            (int(name.partition(".")[0]) for name in commit_files), default=-1
        )
        self._totals = {FORWARDED: 0, REJECTED: 0}
        if str(self._batch) in self._saved.names():
            self._totals = json.loads(self._saved.read_text(str(self._batch)))
        elif commit_files:
            lines_df = spark.read.schema(RELAY_OUTPUT_SCHEMA).text(folder)
            self._totals.update(
                lines_df.groupBy("outcome").count().take(len(self._totals))
            )

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        batch_id = event.progress.batchId
        counts = event.progress.observedMetrics.get(self.name)
        if counts and batch_id > self._batch:
            self._batch = batch_id
            self._totals = {
                name: total + counts[name] for name, total in self._totals.items()
            }
            delete_snapshot = self._saved.publish(
                str(batch_id), json.dumps(self._totals).encode()
            )
            self._delete_previous()
            self._delete_previous = delete_snapshot
            self._report(self._totals[FORWARDED], self._totals[REJECTED])

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)
