"""Compute sentiment scores for a stream of wire records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.polarity import COMPOUND_SCALE, compound_to_fixed_point
from tidings.functions.times import MINUTE, period_start
from tidings.operators import wire
from tidings.operators.scoring import Scorer, default_scorer, score
from tidings.scaling.scratch import cached, materialize
from tidings.scaling.sizes import ensure_parallelism
from tidings.schemas import LONG, QUARANTINE, SCORED_MESSAGES, STRING, TIMESTAMP, struct
from tidings.sinks.tables import KeyedTable, open_target
from tidings.sinks.target import LoadId, Target
from tidings.sources.streams import Source
from tidings.streaming.runtime import start_batches

_TIMELINE_SCHEMA = struct(
    sentiment=STRING, truncated_created_at=TIMESTAMP, n=LONG, compound_units=LONG
)
_TIMELINE_KEY = ("sentiment", "truncated_created_at")


def start_scoring(
    spark: SparkSession,
    source: Source,
    target: str | Target,
    progress: str,
    scorer: Scorer | None = None,
    quarantine: str | Target | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Clean, score, label and append every record that has text, and quarantine the rest.

    Defaults to the built-in English lexicons and a quarantine table under ``progress``.
    """
    scorer = scorer or default_scorer(spark)
    messages_table = open_target(spark, target, SCORED_MESSAGES)
    quarantine_table = open_target(
        spark, quarantine or f"{progress}/quarantine", QUARANTINE
    )

    def store_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            wire.decode_and_validate(ensure_parallelism(batch_df))
        ) as decoded_df:
            quarantine_table.append(
                wire.filter_rejected(decoded_df).hint("rebalance"), load_id
            )
            messages_table.append(
                score(wire.filter_accepted(decoded_df), scorer), load_id
            )

    tables = [messages_table, quarantine_table]
    return start_batches(
        source.lines(spark), store_batch, progress, once, compact=tables
    )


def start_timeline(
    spark: SparkSession,
    source: Source,
    path: str,
    progress: str,
    scorer: Scorer | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Maintain pre-aggregated message counts per minute and sentiment for dashboards.

    The stored totals are the only state: each batch increments the totals of the affected minutes.
    """
    scorer = scorer or default_scorer(spark)
    table = KeyedTable(spark, path, _TIMELINE_SCHEMA, _TIMELINE_KEY)
    table.create()

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_TIMELINE_KEY)
            .sum("n", "compound_units")
            .toDF(*_TIMELINE_SCHEMA.names)
        )

    def store_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.has(load_id):
            return
        scored_df = score(wire.decode(ensure_parallelism(batch_df)), scorer).select(
            "sentiment",
            period_start("created_at", MINUTE).alias("truncated_created_at"),
            F.lit(1).alias("n"),
            compound_to_fixed_point(F.col("compound")).alias("compound_units"),
        )
        batch_totals = materialize(aggregate_totals(scored_df), "minutes")
        existing_df = table.read(among=batch_totals.select(*_TIMELINE_KEY))
        table.upsert(aggregate_totals(batch_totals.rows.union(existing_df)), load_id)

    return start_batches(
        source.lines(spark), store_batch, progress, once, compact=[table]
    )


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Read the timeline, returning ``n`` and ``mean_compound`` per sentiment and minute."""
    mean = F.col("compound_units") / (F.col("n") * COMPOUND_SCALE)
    totals_df = KeyedTable(spark, path, _TIMELINE_SCHEMA, _TIMELINE_KEY).read()
    return totals_df.select(*_TIMELINE_KEY, "n", mean.alias("mean_compound"))
