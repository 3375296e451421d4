"""Input DataFrame helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def sanitise_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 of the sanitised text, used as the key for deduplicating identical texts."""
    return F.unhex(F.sha2(sanitise_text(text), 256))


def pack(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the ``ROW`` struct to avoid name collisions with working columns."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return rows.select(F.struct("*").alias(ROW), *aliased)


def unpack(
    packed: DataFrame, *result_names: str, **computed_columns: Column
) -> DataFrame:
    """Restore the input columns and add the result columns, replacing any with the same name."""
    results = {name: F.col(name) for name in result_names} | computed_columns
    columns = {
        name.lower() if name.lower() in results else name: F.col(ROW)[name]
        for name in packed.schema[ROW].dataType.names
    }
    return packed.select(
        *[column.alias(name) for name, column in (columns | results).items()]
    )
