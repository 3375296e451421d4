"""The wire format between the relay and streams: JSON Lines with ``text`` and ``created_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.evaluation import with_column_no_pushdown
from tidings.functions.json_lines import (
    format_object,
    is_blank,
    parse_object,
    restore_number_literals,
)
from tidings.functions.times import parse_instant
from tidings.schemas import WIRE_RECORD


def decode(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` and add ``well_formed``, ``text`` and ``created_at``.

    Invalid input never fails the job. A line is well formed only if it is a single JSON object. Missing
    keys, JSON nulls and unparseable timestamps become null. Accepts batch or streaming input.
    """
    record = F.col("_record")
    parsed = with_column_no_pushdown(
        lines, "_record", parse_object(F.col("payload"), WIRE_RECORD)
    )
    text = restore_number_literals(record["text"], F.col("payload"), "text")
    with_text = with_column_no_pushdown(
        parsed.withColumn("well_formed", record.isNotNull()), "text", text
    )
    return with_column_no_pushdown(
        with_text, "created_at", parse_instant(record["created_at"])
    ).drop("_record")


def decode_and_validate(lines: DataFrame) -> DataFrame:
    """Decode and validate lines for scoring.

    Only lines with null text get a rejection ``reason`` and keep their ``payload``.
    """
    reason = (
        F.when(F.col("text").isNotNull(), None)
        .when(F.col("well_formed"), "no_text")
        .when(is_blank(F.col("payload")), "blank")
        .otherwise("malformed")
    )
    payload = F.when(F.col("text").isNull(), F.col("payload"))
    return (
        decode(lines)
        .withColumns({"reason": reason, "payload": payload})
        .drop("well_formed")
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid messages from the output of ``decode_and_validate``."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "payload")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of ``decode_and_validate``."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "line_id", "reason", "payload"
    )


def encode(messages: DataFrame) -> DataFrame:
    """Serialize each message to a JSON line (``value``) that round-trips through ``decode``."""
    return messages.select(format_object("text", "created_at").alias("value"))


def write_lines(messages: DataFrame, path: str) -> None:
    """Write messages in wire format to a new directory that a stream can replay."""
    encode(messages).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``text`` and ``created_at`` from each wire-format line in a directory."""
    return decode(spark.read.text(path).toDF("payload")).select("text", "created_at")
