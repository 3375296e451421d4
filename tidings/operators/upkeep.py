"""Maintenance jobs for a table of scored messages with serial IDs. Every job is safe to rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings import schemas
from tidings.functions.times import utc_date
from tidings.operators import wire
from tidings.operators.scoring import Scorer, score, score_all
from tidings.scaling.ordering import number_rows
from tidings.scaling.scratch import materialize, temporary_results
from tidings.scaling.sizes import ensure_parallelism
from tidings.sinks.tables import DailyTable, KeyedTable, Table
from tidings.sinks.target import LoadId, Target

RESCORED_ARCHIVE = StructType(schemas.SCORED_ARCHIVE.fields.copy()).add(
    "old_sentiment", "string"
)
EXPIRED_TOTALS = schemas.struct(
    added_in=schemas.LONG,
    day=schemas.DATE,
    sentiment=schemas.STRING,
    expired=schemas.LONG,
)


@temporary_results()
def append_backlog(
    table: Table, lines: DataFrame, scorer: Scorer, quarantine: Target, load: LoadId
) -> None:
    """Score wire-format lines and append them in arrival order, continuing the ``row_id`` sequence."""
    table.create()
    if table.has(load):
        return
    decoded = materialize(wire.decode_and_validate(lines), "decoded")
    quarantine.append(wire.filter_rejected(decoded.rows), load)
    max_row_id = table.read().agg(F.max("row_id")).first()[0] or 0
    numbered = number_rows(
        wire.filter_accepted(decoded.rows), "number", ["received_at", "line_id"]
    )
    scored = score(ensure_parallelism(numbered), scorer)
    table.append(scored.withColumn("row_id", F.col("number") + max_row_id), load)


def deduplicate_table(table: Target) -> DataFrame:
    """Deduplicate the table on all columns except ``row_id``, keeping the lowest ``row_id``.

    Returns the deduplicated rows, each with its original row count in ``copies``.
    """
    df = table.read()
    messages = df.groupBy(*[name for name in df.columns if name != "row_id"]).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    deduplicated = materialize(messages.select(*df.columns, "copies"), "kept").rows
    table.replace(deduplicated)
    return deduplicated


def rescore(table: Target, scorer: Scorer) -> None:
    """Recompute scores and sentiment. Rows with null text and all other columns are unchanged.

    If the schema has ``old_sentiment``, as ``RESCORED_ARCHIVE`` does, it stores the previous label.
    """
    output_columns = ("sentiment", *schemas.SCORES)
    df = ensure_parallelism(table.read()).withColumn(
        "stored", F.struct(*output_columns)
    )
    text_is_null = F.col("text").isNull()
    updates = {
        name: F.when(text_is_null, F.col("stored")[name]).otherwise(F.col(name))
        for name in output_columns
    }
    old_label = {"old_sentiment": F.col("stored.sentiment")}
    table.replace(score_all(df, scorer).withColumns(updates | old_label))


def expired_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table where ``expire_partitions`` records the counts of dropped messages."""
    return KeyedTable(spark, path, EXPIRED_TOTALS, ["added_in", "day", "sentiment"])


def expire_partitions(table: DailyTable, totals: KeyedTable, cutoff_date: date) -> None:
    """Drop daily partitions before ``cutoff_date``, recording their counts by sentiment.

    Totals are keyed by the table version that added the rows, so retrying an interrupted run does not
    double-count, and late-arriving rows for an expired day add to its total.
    """
    expiring = table.read_before(cutoff_date).groupBy(
        F.col("_version").alias("added_in"),
        utc_date("created_at").alias("day"),
        "sentiment",
    )
    totals.upsert(expiring.agg(F.count("*").alias("expired")))
    table.drop_before(cutoff_date)


def build_retention_report(table: DailyTable, totals: KeyedTable) -> DataFrame:
    """Return the ``kept`` and ``expired`` message counts per day and sentiment."""
    day = utc_date("created_at").alias("day")
    retained = table.read().select(day, "sentiment", F.lit(1).alias("kept"))
    return (
        retained.unionByName(totals.read(), allowMissingColumns=True)
        .fillna(0, ["kept", "expired"])
        .groupBy("day", "sentiment")
        .agg(F.sum("kept").alias("kept"), F.sum("expired").alias("expired"))
    )
