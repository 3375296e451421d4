"""Ingestion jobs that decode and relay raw lines and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import envelopes, feed_health, wire
from tidings.plans.inputs import create_stream_paths
from tidings.scaling.scratch import create_scratch_dir
from tidings.schemas import QUARANTINE
from tidings.sinks.tables import Table
from tidings.sources.dataset import Dataset
from tidings.sources.replay import Replay
from tidings.streaming import deduplication, relay, routing
from tidings.streaming.application import Application
from tidings.streaming.runtime import StreamGroup, without_pauses


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode wire lines into text and timestamp, flagging any that are not a single JSON object.

    Returns one row per line, so nothing is silently dropped. Unparseable fields are null.
    """
    lines_df = Dataset(spark, data_dir).texts("wire_lines")
    return wire.decode(lines_df).select("line_id", "well_formed", "text", "created_at")


def wire_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts as wire lines that the streams can replay, and read them back.

    The round trip preserves text and microsecond timestamps, including duplicates and nulls.
    """
    output_path = create_scratch_dir(spark, "export").path
    wire.write_lines(Dataset(spark, data_dir).texts("posts"), output_path)
    return wire.read_lines(spark, output_path)


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid feed envelopes into typed messages.

    Returns one row per valid line, so duplicate deliveries are retained.
    """
    return envelopes.decode(Dataset(spark, data_dir).texts("feed_envelopes")).drop(
        "received_at"
    )


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write envelopes that cannot be forwarded to a quarantine table, with a rejection reason.

    Reasons are checked in this order: blank, malformed, no_data, no_text, no_created_at.
    """
    quarantine_table = Table(
        spark, create_scratch_dir(spark, "quarantine").path, QUARANTINE
    )
    quarantine_table.append(
        envelopes.filter_rejected(Dataset(spark, data_dir).texts("feed_envelopes"))
    )
    return quarantine_table.read()


def envelope_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's author and place from its own envelope.

    Returns one row per valid line. Fields missing from that line are null.
    """
    return envelopes.extract_author_and_place(
        Dataset(spark, data_dir).texts("feed_envelopes")
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, forwarded and rejected envelopes per minute, with a running total.

    Counts are grouped by arrival time. Minutes with no lines are omitted.
    """
    return feed_health.count_envelopes_by_minute(
        Dataset(spark, data_dir).texts("feed_envelopes")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed gaps longer than two minutes and count the late-arriving messages from each.

    Any line ends a gap, even a malformed one. A low ``recovered`` count indicates data loss.
    """
    return feed_health.detect_outages(Dataset(spark, data_dir).texts("feed_envelopes"))


def arrival_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message arrival lag per hour to help choose a watermark delay for the streams.

    Lags are in seconds and may be negative. ``late`` is the exact count of lags over ten minutes.
    """
    return feed_health.compute_arrival_lag(
        wire.decode(Dataset(spark, data_dir).texts("wire_lines"))
    )


def ingest_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the relay and return the forwarded records.

    Both fields keep their original string values. The job also quarantines invalid lines, logs
    running counts and creates the downstream tables.
    """
    application = Application(spark, create_scratch_dir(spark, "relay").path)
    feed_source = Dataset(spark, data_dir).source("feed_envelopes")
    application.start_relay(feed_source, once=True).awaitTermination()
    return relay.read_forwarded(spark, application.relay_folder)


def rule_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into one directory per rule tag and return all routed records.

    Each line yields one row per tag, or a single 'untagged' row. Rejected lines are quarantined.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "routing")
    feed_source = Dataset(spark, data_dir).source("feed_envelopes")
    routing.start_routing(
        spark, feed_source, output_path, checkpoint_path, once=True
    ).awaitTermination()
    return routing.read_feeds(spark, output_path)


def envelope_dedup_stream(
    spark: SparkSession, data_dir: str, min_batches: int = 2
) -> DataFrame:
    """Replay the feed in arrival order and deduplicate messages, keeping the first delivery.

    Messages are deduplicated by id alone, regardless of how many batches separate the deliveries.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "unique-messages")
    table = Table(spark, output_path, deduplication.UNIQUE_MESSAGES_SCHEMA)
    replay = Replay.in_arrival_order(
        Dataset(spark, data_dir).table("feed_envelopes"), min_batches
    )
    with without_pauses():
        query = deduplication.start_unique_messages(
            spark, replay.source, table, checkpoint_path
        )
    StreamGroup([query]).follow(replay)
    return table.read()
