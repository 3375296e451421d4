"""Joins between a large, possibly skewed DataFrame and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.scaling.sizes import Sized
from tidings.session import SHUFFLE_PARTITIONS_CONF

_SALT_COLUMN = "_salt"
# The most counters that approx_top_k accepts, enough for 500,000 partitions.
_MAX_COUNTERS = 1_000_000
_COUNTERS_PER_HOT_KEY = 16


def lookup_join(
    source: DataFrame | Sized,
    lookup: DataFrame | Sized,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    ``lookup`` must have few rows per key. It is broadcast if its measured size allows. If instead
    ``source`` is known to be small, its keys are broadcast to filter ``lookup`` during the scan.
    Otherwise both sides are shuffled, with the hot keys of ``source`` salted. Measuring scans
    ``lookup`` once, unless it is ``Sized``, and detecting hot keys scans the keys of ``source`` once.
    """
    join_keys = list(on)
    source_df = source.rows if isinstance(source, Sized) else source
    sized_lookup = lookup if isinstance(lookup, Sized) else Sized.measure(lookup)
    if sized_lookup.is_small:
        return source_df.join(F.broadcast(sized_lookup.rows), join_keys, how)
    if isinstance(source, Sized) and source.is_small:
        matched_df = sized_lookup.rows.join(
            F.broadcast(source_df.select(join_keys)), join_keys, "left_semi"
        )
        return source_df.join(matched_df, join_keys, how)
    salting = Salting.of(source_df, join_keys)
    return (
        salting.split(source_df)
        .join(salting.copy(sized_lookup.rows), salting.keys, how)
        .drop(_SALT_COLUMN)
    )


@dataclass(frozen=True)
class Salting:
    """Salts hot keys to spread their rows over all shuffle partitions; other keys are not split.

    Apply ``split`` to the skewed side and ``copy`` to the lookup table, then join on ``keys``.
    """

    keys: list[str]
    ways: Column

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> "Salting":
        """Detect keys that would fill half a shuffle partition, using a fixed-size frequency sketch.

        There are at most two such keys per partition, and the sketch can track all of them.
        """
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
        key_hash = F.xxhash64(*on)
        max_hot_keys = 2 * num_partitions
        num_counters = min(_COUNTERS_PER_HOT_KEY * max_hot_keys, _MAX_COUNTERS)
        top_keys = F.call_function(
            "approx_top_k", key_hash, F.lit(max_hot_keys), F.lit(num_counters)
        )
        candidates, total_rows = df.agg(top_keys, F.count("*")).first()
        hot_key_hashes = [
            key for key, count in candidates if 2 * count * num_partitions >= total_rows
        ]
        return cls(
            [*on, _SALT_COLUMN],
            F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1),
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Salt each row by hashing its values and partition ID, which are stable across retries."""
        # Spark cannot hash map or variant columns.
        hashable_cols = [
            (
                F.col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else name
            )
            for name, dtype in df.dtypes
        ]
        row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
        return df.withColumn(_SALT_COLUMN, F.pmod(row_hash, self.ways))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        return lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.ways - 1))
        )
