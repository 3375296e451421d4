"""Distributed row numbering and prefix sums over a global sort order."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.workers import Batches, map_batches
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize


def with_offsets(
    df: DataFrame,
    order_cols: Sequence[str],
    size_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``rank`` and an ``offset`` (exclusive prefix sum of ``size_col``) per group.

    Rows are range-partitioned evenly, regardless of group size. Prefix sums are computed within each
    partition and materialized; only their totals are then combined across partitions. Sizes must be
    non-null, non-negative integers. Rows that tie on ``order_cols`` get consecutive ranks.
    """
    ordered = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )

    def add_local_offsets(batches: Batches) -> Batches:
        rank = offset = 0
        for batch in batches:
            sizes = batch[size_col].to_numpy().astype(np.int64)
            ranks = rank + np.arange(len(sizes))
            offsets = offset + np.cumsum(sizes) - sizes
            yield batch.append_column("rank", pa.array(ranks)).append_column(
                "offset", pa.array(offsets)
            )
            rank = rank + len(sizes)
            offset = offset + sizes.sum()

    ranked = map_batches(
        ordered, add_local_offsets, f"{df.schema.toDDL()}, rank long, offset long"
    )
    run_key = F.struct(F.spark_partition_id().alias("block"), *group_cols)
    local_offsets = materialize(ranked.withColumn("run", run_key), "sorted").rows

    run_totals = local_offsets.groupBy("run").agg(
        F.count("*").alias("rows"),
        F.sum(size_col).alias("total"),
        F.min("rank").alias("rank"),
        F.min("offset").alias("offset"),
    )
    running_window = Window.partitionBy(
        *[f"run.{name}" for name in group_cols]
    ).orderBy("run.block")
    shifts = run_totals.select(
        "run",
        (F.sum("rows").over(running_window) - F.col("rows") - F.col("rank")).alias(
            "rank_shift"
        ),
        (F.sum("total").over(running_window) - F.col("total") - F.col("offset")).alias(
            "offset_shift"
        ),
    )
    return lookup_join(local_offsets, materialize(shifts, "shifts"), ["run"]).select(
        *df.columns,
        (F.col("rank") + F.col("rank_shift")).alias("rank"),
        (F.col("offset") + F.col("offset_shift")).alias("offset"),
    )
