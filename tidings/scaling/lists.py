"""Parallel processing of very large arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import SHUFFLE_PARTITIONS_CONF

_ELEMENTS_PER_SLICE = 32


def explode_and_repartition(
    df: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode a non-empty array into one row per element, adding ``output_col`` and ``index``.

    Use this before operations that fan out each element. Each row is first replicated, up to the
    number of shuffle partitions, and only after the shuffle does each copy extract its own slice.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    num_slices = F.least(
        F.ceil(F.size(array_col) / _ELEMENTS_PER_SLICE), F.lit(num_partitions)
    ).cast("int")
    return (
        df.withColumn("_lane", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .repartition(num_partitions, array_col, "_lane")
        .withColumn(
            "index", F.explode(F.sequence("_lane", F.size(array_col) - 1, num_slices))
        )
        .withColumn(output_col, F.get(array_col, F.col("index")))
        .drop("_lane")
    )
