"""DataFrame size estimation for broadcast and partitioning decisions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_BYTES_CONF = "spark.tidings.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

_BYTES_PER_FIELD = 8
_SMALLEST_PART = 1024 * 1024
_LARGEST_PART = 64 * 1024 * 1024
_TASKS_PER_SPLIT = 8


@dataclass(frozen=True)
class Sized:
    """A DataFrame with a measured upper bound on its bytes, inherited by filters and projections."""

    rows: DataFrame
    size: int

    @classmethod
    def measure(cls, df: DataFrame) -> "Sized":
        """Scan the DataFrame once to measure its size."""
        return cls(df, df.agg(total_bytes(df)).first()[0])

    @classmethod
    def union(cls, parts: Sequence["Sized"]) -> "Sized":
        union_df = reduce(DataFrame.unionByName, [part.rows for part in parts])
        return cls(union_df, sum(part.size for part in parts))

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the ``BROADCAST_BYTES_CONF`` threshold and can be broadcast."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size <= int(threshold)

    @property
    def partitions(self) -> int:
        """The target partition count: one per core, unless partitions would be too small or too large."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        min_count, max_count = (
            self.size // num_bytes + 1 for num_bytes in (_LARGEST_PART, _SMALLEST_PART)
        )
        return max(min_count, min(num_cores, max_count))

    def where(self, condition: Column | str) -> "Sized":
        return Sized(self.rows.where(condition), self.size)

    def select(self, *columns: str, **aliases: str) -> "Sized":
        """Select columns, renaming those passed as ``alias=column``."""
        return Sized(
            self.rows.select(*columns, *aliases.values()).toDF(*columns, *aliases),
            self.size,
        )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``df`` in bytes."""
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def split_count(df: DataFrame) -> int:
    """Return the number of input splits in a scan or micro-batch without reading any rows."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that would leave at least half the cores idle.

    Use this before expensive per-row work. Large inputs have enough splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = split_count(df)
    if 0 < 2 * num_splits <= num_cores:
        return df.repartition(min(num_cores, num_splits * _TASKS_PER_SPLIT))
    return df
