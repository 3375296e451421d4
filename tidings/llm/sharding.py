"""Hilbert curve sharding, which lets filters on any of several columns skip most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.frames import ROW, pack, unpack
from tidings.llm.offsets import with_offsets
from tidings.llm.workers import apply_batch_udf
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import Materialized, materialize


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column,
    bits: int = 10,
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (position within the shard) columns.

    Each dimension, a column of any orderable type, is split into ``2 ** bits`` quantile buckets
    weighted by ``size``. Rows are sorted along the Hilbert curve through the resulting grid, then by
    ``doc_id``, and split into contiguous shards. Shard sizes differ from the mean by at most the
    largest row size; with a size of 1, row counts differ by at most one. A dense cell may span shards.

    Nulls sort first in each dimension. Sizes that are null or below 1 count as 1. Duplicate rows get
    consecutive slots, and some shards are empty if there are fewer rows than shards. The three output
    columns overwrite any with the same names. All columns are shuffled, so select only those you need.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, and dimensions whose bits fit into a curve index of 63"
        )
    axes = {f"axis{i}": F.struct(name) for i, name in enumerate(dimensions)}
    rows = pack(
        docs, id=F.col("doc_id"), size=F.greatest(size, F.lit(1)).cast("long"), **axes
    )
    points = rows.groupBy(*axes).agg(F.sum("size").alias("size"))
    points = materialize(points, "points", total=F.sum("size"))
    total_size = points.measures["total"] or 1
    for axis in axes:
        rows = lookup_join(
            rows, _compute_quantile_buckets(points, axis, 1 << bits, total_size), [axis]
        )

    def compute_curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([axis.to_numpy() for axis in cells]), bits)
        )

    index = apply_batch_udf(
        compute_curve_index, "long", *[F.col(f"{axis}_cell") for axis in axes]
    )
    indexed = rows.select(ROW, "id", "size", index.alias("curve_index"))
    sharded = with_offsets(indexed, ["curve_index", "id"], "size")
    sharded = sharded.withColumn("shard", _part(num_shards, total_size).cast("int"))
    shard_starts = materialize(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank")), "firsts"
    )
    slot = F.col("rank") - F.col("first_rank")
    return unpack(
        lookup_join(sharded, shard_starts, ["shard"]), "curve_index", "shard", slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Rows are already range-partitioned along the curve, so they are not shuffled again.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and per-dimension ``min`` and ``max`` for pruning."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in ``cells[dimension, point]`` (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros((2, axes.shape[1]), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = index << 1 | parity
    return index


def _compute_quantile_buckets(
    points: Materialized, axis: str, num_buckets: int, total_size: int
) -> Materialized:
    """Map each value of a dimension to a bucket by its exact size-weighted quantile."""
    values = points.rows.groupBy(axis).agg(F.sum("size").alias("size"))
    cell = _part(num_buckets, total_size).alias(f"{axis}_cell")
    return materialize(with_offsets(values, [axis], "size").select(axis, cell), "cells")


def _part(num_buckets: int, total_size: int) -> Column:
    """Split ``total_size`` into equal buckets and return the one containing each row's midpoint."""
    return F.expr(
        f"CAST(2 * offset + size AS DECIMAL(19)) * {num_buckets} DIV {2 * total_size}"
    )
