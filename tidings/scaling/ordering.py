"""Order-dependent operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize

SortOrder = Sequence[Column | str]

_SPANS_PER_BUCKET = 24


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their position in ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups are cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def number_rows(
    df: DataFrame, output_col: str, order_by: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group consecutively from 1. ``order_by`` should have few ties.

    Rows are numbered within sorted partitions, then offset by a running total of partition sizes.
    """
    sorted_df = _range_partition(df, [*group_cols, *order_by])
    sizes_df = sorted_df.groupBy("_block", *group_cols).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets_df = sizes_df.select(
        _block_group_key(group_cols),
        (running_count - F.col("last_serial")).alias("_shift"),
    )
    joined_df = lookup_join(
        sorted_df.select("*", _block_group_key(group_cols)), offsets_df, ["_run"]
    )
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def assign_sequential_ids(
    df: DataFrame, id_col: str, start_after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs after ``start_after`` without shuffling ``df``; also return the last ID."""
    position_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized = materialize(df.withColumns(position_cols), "numbered")
    sizes_df = materialized.rows.groupBy("_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_block")) - F.col("last") + start_after
    offsets_df = sizes_df.select("_block", offset.alias("_shift"))
    numbered_df = materialized.rows.join(F.broadcast(offsets_df), "_block").withColumn(
        id_col, F.expr("_serial + _shift")
    )
    return numbered_df.drop(*position_cols, "_shift"), start_after + materialized.count


def fill_forward(
    df: DataFrame, column: str, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the preceding non-null value in each group.

    Values are filled within sorted partitions, then carried into partitions that continue a group.
    A partition continues at most one group, so at most one row per partition is broadcast.
    """
    sorted_df = _range_partition(df, [*group_cols, *order_by])
    last_value = F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_serial")))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sorted_df.groupBy("_block", *group_cols)
        .agg(last_value.alias("last_value"))
        .select(
            _block_group_key(group_cols),
            F.last("last_value", True).over(preceding_window).alias("_inherited"),
        )
        .where(F.col("_inherited").isNotNull())
    )
    fill_window = (
        Window.partitionBy("_run")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.select("*", _block_group_key(group_cols))
        .withColumn(column, F.last(column, True).over(fill_window))
        .join(F.broadcast(carryover_df), "_run", "left")
        .withColumn(column, F.coalesce(column, "_inherited"))
        .select(*df.columns)
    )


def sum_preceding(
    df: DataFrame,
    time_step: Column,
    span: int,
    group_cols: Sequence[str] = (),
    **sum_cols: str
) -> DataFrame:
    """Add a rolling sum over the preceding ``span`` time steps for each ``name=column`` pair.

    ``df`` must have one row per group and time step. Time is split into buckets that are summed
    independently; rows near the end of a bucket are replicated into the next one.
    """
    bucket_size = span * _SPANS_PER_BUCKET
    row_bucket = F.floor(F.col("_tick") / bucket_size)
    last_bucket = F.floor((F.col("_tick") + span) / bucket_size)
    bucket_window = Window.partitionBy(*group_cols, "_stretch").orderBy("_tick")

    def sum_up_to(offset: int, column: str) -> Column:
        running_sum = F.sum(column).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(running_sum, F.lit(0))

    # Subtract running sums: Spark updates them incrementally but recomputes a sliding frame per row.
    rolling_sums = {
        name: sum_up_to(-1, column) - sum_up_to(-span - 1, column)
        for name, column in sum_cols.items()
    }
    return (
        df.withColumn("_tick", time_step)
        .withColumn("_stretch", F.explode(F.sequence(row_bucket, last_bucket)))
        .withColumns(rolling_sums)
        .where(F.col("_stretch") == row_bucket)
        .drop("_tick", "_stretch")
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows into evenly sized range partitions; ``_serial`` is consecutive within each one.

    Range boundaries are sampled, so the result is materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "sorted").rows


def _block_group_key(group_cols: Sequence[str]) -> Column:
    """Build the join key for one group in one partition. Using a struct makes the join null-safe."""
    return F.struct("_block", *group_cols).alias("_run")
