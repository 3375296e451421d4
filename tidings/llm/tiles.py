"""Pairwise comparison of probes and members within each bucket, tiled to bound task size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.workers import Batches, map_batches
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table], Batches],
    schema: str,
    row_weight: Column,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each probe-member pair in a bucket exactly once.

    ``df`` has ``bucket``, ``id`` and a ``probe`` flag; non-probe rows are members. ``row_weight`` is
    the fraction of a block that a row fills. A bucket is a single tile unless its probes or members
    span several blocks. In that case each pair of blocks is a tile, which spreads skewed buckets
    across the cluster. ``compare`` receives one or more complete tiles, sorted by ``tile`` and ``id``,
    with probes first on ties.
    """
    is_probe = F.col("probe")

    def count_blocks(side: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(side, row_weight))), F.lit(1))

    skewed_buckets = (
        df.groupBy("bucket")
        .agg(
            count_blocks(is_probe).alias("probe_blocks"),
            count_blocks(~is_probe).alias("member_blocks"),
        )
        .where("probe_blocks > 1 OR member_blocks > 1")
    )

    def assign_blocks(side: Column, num_blocks: str) -> Column:
        num_blocks = F.coalesce(num_blocks, F.lit(1))
        hashed_block = F.array(F.pmod(F.xxhash64("id"), num_blocks))
        return F.explode(
            F.when(side, hashed_block).otherwise(F.sequence(F.lit(0), num_blocks - 1))
        )

    tiled = (
        lookup_join(df, materialize(skewed_buckets, "crowded"), ["bucket"], "left")
        .withColumn("probe_block", assign_blocks(is_probe, "probe_blocks"))
        .withColumn("member_block", assign_blocks(~is_probe, "member_blocks"))
        .select(
            F.xxhash64("bucket", "probe_block", "member_block").alias("tile"),
            *df.columns
        )
        .drop("bucket")
        .repartition("tile")
        .sortWithinPartitions("tile", "id", ~is_probe)
    )

    def compare_partition(batches: Batches) -> Batches:
        for tiles in _iter_complete_tiles(batches):
            yield from compare(tiles)

    return map_batches(tiled, compare_partition, schema)


def tile_offsets(tiles: pa.Table) -> np.ndarray:
    """Return the index of the first row of each tile."""
    tile_ids = tiles["tile"].to_numpy()
    return np.flatnonzero(np.r_[True, tile_ids[1:] != tile_ids[:-1]])


def iter_tiles(tiles: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield ``(probes, members)`` for each tile that contains both."""
    starts = tile_offsets(tiles)
    is_probe = tiles["probe"].to_numpy()
    for start, end in zip(starts, [*starts[1:], len(tiles)]):
        tile = tiles.slice(start, end - start)
        probe_mask = is_probe[start:end]
        if probe_mask.any() and not probe_mask.all():
            yield tile.filter(probe_mask), tile.filter(~probe_mask)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _iter_complete_tiles(batches: Batches) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            buffer and buffer[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
