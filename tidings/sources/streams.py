"""Streaming sources for raw lines and typed rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings import schemas

# The relay writes forwarded and rejected lines to two partitions of a single file sink.
RELAY_OUTPUT_SCHEMA = schemas.struct(value=schemas.STRING, outcome=schemas.STRING)
FORWARDED, REJECTED = "forwarded", "rejected"

TASKS_PER_CORE_AND_BATCH = 4

_BYTES_PER_TASK = 128 * 1024 * 1024
_BATCH_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}
_OFFSET_BITS = 48


@dataclass(frozen=True)
class Source:
    """Configuration for a streaming source. ``options`` are passed to Spark's reader unchanged.

    Raw lines can come from ``text`` files, a ``relay`` output folder, ``kafka``, a ``socket``, or a
    capture matching ``schemas.LINES`` in a file format such as ``parquet``. Typed rows can come
    from any file format. Every source except a socket can be replayed after a failure.
    """

    path: str | None = None
    format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read a file stream with the given schema."""
        return self._files(spark, self.format, schema)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read a stream of ``line_id``, ``received_at`` and ``payload``; plain text has null ids."""
        if self.format in ("kafka", "socket"):
            raw_df = spark.readStream.format(self.format).options(**self.options).load()
            return (
                convert_kafka_to_lines(raw_df)
                if self.format == "kafka"
                else convert_text_to_lines(raw_df)
            )
        if self.format == "text":
            return convert_text_to_lines(
                self._files(spark, "text", schemas.struct(value=schemas.STRING))
            )
        if self.format == "relay":
            relay_df = self._files(spark, "text", RELAY_OUTPUT_SCHEMA)
            return convert_text_to_lines(relay_df.where(F.col("outcome") == FORWARDED))
        return self.rows(spark, schemas.LINES)

    def _files(
        self, spark: SparkSession, file_format: str, schema: StructType
    ) -> DataFrame:
        """Read a file stream, by default limiting each micro-batch to a few tasks per core."""
        reader = (
            spark.readStream.format(file_format).schema(schema).options(**self.options)
        )
        if not _BATCH_LIMIT_OPTIONS & {option.lower() for option in self.options}:
            num_tasks = spark.sparkContext.defaultParallelism * TASKS_PER_CORE_AND_BATCH
            reader = reader.option("maxBytesPerTrigger", num_tasks * _BYTES_PER_TASK)
        return reader.load(self.path)


def convert_text_to_lines(df: DataFrame) -> DataFrame:
    """Convert ``value``-only records to lines, using processing time as ``received_at``."""
    return df.select(
        F.lit(None).cast("long").alias("line_id"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("payload"),
    )


def convert_kafka_to_lines(df: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic to lines, deriving ids from partition and offset."""
    partition_prefix = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return df.select(
        (partition_prefix + F.col("offset")).alias("line_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )
