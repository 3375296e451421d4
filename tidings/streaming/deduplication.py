"""Deduplicate a stream by key, no matter how late the duplicates arrive.

On its own, Spark's ``dropDuplicates`` shuffles all rows for a key to one task and keeps an arbitrary
one. Here each task first pre-aggregates its rows, and a job-specific rule selects the row for each
key within a batch. Only the keys are held in state.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.json_lines import format_object
from tidings.operators import envelopes
from tidings.schemas import LONG, STRING, TIMESTAMP, struct
from tidings.session import SHUFFLE_PARTITIONS_CONF
from tidings.sinks.tables import open_target
from tidings.sinks.target import Target
from tidings.sources.streams import Source
from tidings.streaming.runtime import start_batches

UNIQUE_MESSAGES_SCHEMA = struct(
    line_id=LONG, message_id=STRING, text=STRING, created_at=TIMESTAMP
)

_GROUPS_PER_PARTITION = 16


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add ``batch_time``. In a stream, the current timestamp is fixed per batch, even on replay."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_first_seen_in_batch() -> Column:
    """Return an aggregate that is true if the group did not appear in any earlier batch.

    Requires ``with_batch_time``. Both the min and max are checked because the clock may be behind
    after a restart on another machine.
    """
    now = F.current_timestamp()
    return (F.min("batch_time") == now) & (F.max("batch_time") == now)


def with_new_key_flags(stream_df: DataFrame, key: str) -> DataFrame:
    """Union the stream with one ``is_new`` flag row per non-null key in each batch.

    Requires update output mode. ``is_new`` is null in the original rows, and flag rows populate only
    the key and ``is_new``, so grouping a batch by key combines the two.
    """
    keyed_df = with_batch_time(stream_df.where(F.col(key).isNotNull()))
    flags_df = keyed_df.groupBy(key).agg(is_first_seen_in_batch().alias("is_new"))
    return stream_df.unionByName(flags_df, allowMissingColumns=True)


def start_unique_messages(
    spark: SparkSession,
    feed: Source,
    target: str | Target,
    progress: str,
    once: bool = False,
) -> StreamingQuery:
    """Append the first accepted envelope for each message id, keeping all those without an id.

    Each line is read and parsed once.
    """
    table = open_target(spark, target, UNIQUE_MESSAGES_SCHEMA)
    # Identical rows without an id share a key only within a batch; the final explode restores them.
    fallback_key = F.sha2(
        format_object("line_id", "text", "created_at", "batch_time"), 256
    )
    dedup_key = F.coalesce(F.concat(F.lit("id:"), "message_id"), fallback_key)
    messages_df = with_batch_time(envelopes.decode_minimal(feed.lines(spark)))
    keyed_df = messages_df.withColumns(
        {"key": dedup_key, "copies": F.lit(1).cast("long")}
    )
    copies_to_keep = F.when(F.col("message_id").isNull(), F.col("copies")).otherwise(1)
    deduplicated_df = _deduplicate_batch(keyed_df).dropDuplicates(["key"])
    output_df = deduplicated_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies_to_keep))
    )
    return start_batches(output_df, table.append, progress, once, compact=[table])


def _deduplicate_batch(messages_df: DataFrame) -> DataFrame:
    """Keep the earliest row per ``key`` in a batch and sum its ``copies``, reducing map-side first.

    Uses Arrow because streams cannot be sorted and an aggregation would keep message text in state.
    """
    # Timestamps arrive in the session time zone but must be returned in UTC.
    utc_schema = to_arrow_schema(messages_df.schema)

    def keep_earliest(table: pa.Table) -> pa.Table:
        table = table.sort_by([("received_at", "ascending"), ("line_id", "ascending")])
        counts = table.group_by("key", use_threads=False).aggregate([("copies", "sum")])
        earliest = table.take(pc.index_in(counts["key"], table["key"]))
        copies_index = table.schema.get_field_index("copies")
        return earliest.set_column(
            copies_index, table.field(copies_index), counts["copies_sum"]
        ).cast(utc_schema)

    def deduplicate_map_side(batches):
        for batch in batches:
            yield from keep_earliest(pa.table(batch)).to_batches()

    num_buckets = _GROUPS_PER_PARTITION * int(
        messages_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    return (
        messages_df.mapInArrow(deduplicate_map_side, messages_df.schema)
        .groupBy(F.pmod(F.xxhash64("key"), num_buckets))
        .applyInArrow(keep_earliest, messages_df.schema)
    )
