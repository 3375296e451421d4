"""Streaming jobs that count hashtags in wire lines."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.times import MINUTE, to_micros, shift_timestamp, window_time
from tidings.operators import hashtag_counts, hashtag_trends, wire
from tidings.scaling.scratch import cached, materialize
from tidings.scaling.sizes import ensure_parallelism
from tidings.schemas import HASHTAG_COUNTS, INT, LONG, STRING, TIMESTAMP, struct
from tidings.sinks.tables import KeyedTable, Table, open_target
from tidings.sinks.target import LoadId, Target
from tidings.sources.streams import Source
from tidings.streaming.hours import get_hour_partition, get_affected_hour_partitions
from tidings.streaming.runtime import start_batches

SLIDING_TOP_HASHTAGS_SCHEMA = struct(
    window_start=TIMESTAMP, rank=INT, hashtag=STRING, count=LONG
)
HEAVY_HITTERS_SCHEMA = struct(hashtag=STRING, estimate=LONG, total=LONG)

# The error of a frequent-items sketch with m slots is at most this factor times total / m.
_SKETCH_ERROR_FACTOR = 3.5


def start_counting(
    spark: SparkSession,
    source: Source,
    target: str | Target,
    progress: str,
    once: bool = False,
) -> StreamingQuery:
    """Overwrite the hashtag table after each batch with the counts for all lines seen so far.

    There is no watermark, so late lines are always counted, but state and write size grow with the
    table. For an unbounded feed, use ``start_bounded_counting``.
    """
    table = open_target(spark, target, HASHTAG_COUNTS)
    counts_df = hashtag_counts.count_by_minute(wire.decode(source.lines(spark)))
    return start_batches(counts_df, table.replace, progress, once, "complete")


def open_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a hashtag counts table maintained by upserts."""
    return KeyedTable(spark, path, HASHTAG_COUNTS, hashtag_counts.KEY_COLUMNS)


def start_bounded_counting(
    spark: SparkSession,
    source: Source,
    path: str,
    progress: str,
    once: bool = False,
    lateness: timedelta | None = timedelta(minutes=10),
) -> StreamingQuery:
    """Upsert changed per-minute counts (see ``open_counts_table``) and evict expired window state.

    A window expires once event time passes its end by ``lateness``, and any further lines for it are
    dropped. Lines must therefore be read in roughly arrival order. If ``lateness`` is None, no
    watermark is applied: writes stay small, but state grows without bound.
    """
    table = open_counts_table(spark, path)
    table.create()
    messages_df = wire.decode(source.lines(spark)).select("text", "created_at")
    if lateness is not None:
        messages_df = messages_df.withWatermark(
            "created_at", f"{to_micros(lateness)} microseconds"
        )
    counts_df = hashtag_counts.count_by_minute(messages_df)
    return start_batches(counts_df, table.upsert, progress, once, "update", [table])


def open_top_hashtags_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``start_sliding_leaders``."""
    return KeyedTable(
        spark, path, SLIDING_TOP_HASHTAGS_SCHEMA, ["window_start", "rank"]
    )


def start_sliding_leaders(
    spark: SparkSession,
    source: Source,
    path: str,
    progress: str,
    once: bool = False,
    minutes: int = 10,
    limit: int = 5,
) -> StreamingQuery:
    """Maintain the top hashtags for windows of length ``minutes`` that slide by one minute.

    Counts are stored in the checkpoint folder per minute rather than per window. Each batch, however
    late, re-ranks only the affected windows and reads only their hourly partitions.
    """
    table = open_top_hashtags_table(spark, path)
    table.create()
    hour_partition = get_hour_partition(window_time("window"))
    history = Table(
        spark, f"{progress}/minute_counts", HASHTAG_COUNTS, part=hour_partition
    )

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.has(load_id):
            return
        counts_df = hashtag_counts.count_by_minute(
            wire.decode(ensure_parallelism(batch_df))
        )
        with cached(counts_df):
            history.append(counts_df, load_id)
            windows = materialize(
                hashtag_trends.get_sliding_windows(counts_df, minutes), "windows"
            )
        last_minute = shift_timestamp("window_start", MINUTE, minutes - 1)
        history_df = history.read(
            get_affected_hour_partitions(windows.rows, "window_start", last_minute)
        )
        table.upsert(
            hashtag_trends.get_top_hashtags_by_window(
                history_df, windows, minutes, limit
            ),
            load_id,
        )

    return start_batches(
        source.lines(spark), upsert_batch, progress, once, compact=[table, history]
    )


def start_heavy_hashtags(
    spark: SparkSession,
    source: Source,
    target: str | Target,
    progress: str,
    once: bool = False,
    share: float = 0.002,
    error: float = 0.0005,
) -> StreamingQuery:
    """Track heavy hitters: hashtags estimated to make up at least ``share`` of all occurrences.

    The state is a single frequent-items sketch whose size depends only on ``error``. Every estimate
    is accurate to within ``error`` times the exact ``total``, regardless of input order.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be above 0 and below half the share")
    table = open_target(spark, target, HEAVY_HITTERS_SCHEMA)
    top_k = math.ceil(1 / (share - error))
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / error)
    sketch = F.call_function(
        "approx_top_k", F.col("hashtag"), F.lit(top_k), F.lit(sketch_size)
    )
    hashtags_df = hashtag_counts.explode_hashtags(wire.decode(source.lines(spark)))
    heavy_hitters_df = (
        hashtags_df.agg(sketch.alias("frequent"), F.count("*").alias("total"))
        .select(F.inline("frequent").alias("hashtag", "estimate"), "total")
        .where(F.col("estimate") >= share * F.col("total"))
    )
    return start_batches(heavy_hitters_df, table.replace, progress, once, "complete")
