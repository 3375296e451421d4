"""Reader for word list files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TEXT_SUFFIXES = (".txt", ".tsv")


def read_word_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a word list from Parquet or from the tab-separated format used by published lexicons.

    Text files have no header or quoting. Columns beyond those in ``schema`` are ignored, and lines
    with missing values are dropped.
    """
    reader = spark.read.schema(schema)
    if path.endswith(_TEXT_SUFFIXES):
        return reader.csv(path, sep="\t", quote="").dropna()
    return reader.parquet(path)
