"""Replay captured lines as a stream in their original arrival order.

A table's files are unordered, so jobs that depend on arrival order cannot stream them in place.
"""

import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.scaling.scratch import create_scratch_dir
from tidings.scaling.sizes import split_count
from tidings.sources.streams import TASKS_PER_CORE_AND_BATCH, Source


class Replay:
    """A capture staged once in numbered partitions that are released to ``source`` one at a time.

    Each iteration releases the next partition. A stream that runs between iterations sees only the
    partitions released so far; ``batches`` is the total number of micro-batches needed to read them.
    """

    def __init__(self, capture_df: DataFrame, part: Column, num_partitions: int):
        self._parts = num_partitions
        self._files_per_batch = _files_per_batch(capture_df)
        self._folder = create_scratch_dir(capture_df.sparkSession, "replay")
        capture_df.withColumn("part", part).write.partitionBy("part").parquet(
            self._folder.path
        )
        self._released = self._folder.child("released")
        self._released.create()
        options = {
            "maxFilesPerTrigger": str(self._files_per_batch),
            "recursiveFileLookup": "true",
        }
        self.source = Source(self._released.path, "parquet", options)
        self.batches = 0

    @classmethod
    def in_arrival_order(cls, capture_df: DataFrame, min_parts: int) -> "Replay":
        """Split by arrival order into evenly sized partitions that each fit in one micro-batch."""
        num_cores = capture_df.sparkSession.sparkContext.defaultParallelism
        num_splits = split_count(capture_df)
        num_partitions = max(
            min_parts, math.ceil(num_splits / _files_per_batch(capture_df))
        )
        files_per_partition = max(num_cores, math.ceil(num_splits / num_partitions))
        partitioned_df = capture_df.repartitionByRange(
            num_partitions * files_per_partition, "received_at", "line_id"
        )
        return cls(
            partitioned_df,
            F.floor(F.spark_partition_id() / files_per_partition),
            num_partitions,
        )

    @classmethod
    def split_at(cls, capture_df: DataFrame, *cutoffs: datetime) -> "Replay":
        """Split at the given arrival times. A line exactly at a cutoff goes to the later partition."""
        cutoff_flags = [
            (F.col("received_at") >= F.lit(cutoff)).cast("int") for cutoff in cutoffs
        ]
        return cls(capture_df, sum(cutoff_flags, F.lit(0)), len(cutoffs) + 1)

    def __iter__(self) -> Iterator[Source]:
        staged_partitions = set(self._folder.names())
        for index in range(self._parts):
            if f"part={index}" in staged_partitions:
                partition_dir = self._released.child(str(index))
                self._folder.move(f"part={index}", partition_dir)
                self.batches += math.ceil(
                    len(partition_dir.names()) / self._files_per_batch
                )
            yield self.source


def _files_per_batch(capture_df: DataFrame) -> int:
    return (
        capture_df.sparkSession.sparkContext.defaultParallelism
        * TASKS_PER_CORE_AND_BATCH
    )
