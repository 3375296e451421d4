"""The sink interface that jobs write their results to."""

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LoadId(NamedTuple):
    """An idempotency key that ensures a write is applied only once, even if it is retried.

    A one-off load needs only a name. A stream uses its own id, with the batch id as ``number``.
    """

    name: str
    number: int = 0


class Target(Protocol):
    """A table with atomic writes.

    If a load was already committed, the write returns False without evaluating its DataFrame.
    """

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""

    def read(self) -> DataFrame:
        """Read the table's rows."""

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Append rows to the table."""

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Overwrite the table with new rows."""

    def compact(self) -> None:
        """Run a bounded amount of compaction to keep reads fast after many small writes."""

    def clean_up(self) -> None:
        """Delete the data this writer retains for readers of earlier snapshots."""


def get_schema_columns(schema: StructType) -> list[Column]:
    """Return the columns of ``schema`` in order, each cast to its declared type."""
    return [F.col(field.name).cast(field.dataType) for field in schema]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
