"""Helpers to evaluate an expensive expression once per row, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    repeat JSON parsing or text scoring for every reference. It never inlines generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
