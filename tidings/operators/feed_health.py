"""Feed health metrics: throughput, outages and arrival lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_instant,
    period_index,
    period_start,
    seconds_between,
)
from tidings.operators import envelopes
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
LAG_RELATIVE_ERROR = 0.0002


def count_envelopes_by_minute(lines: DataFrame) -> DataFrame:
    """Count received, forwarded and rejected envelopes per minute, with a running forwarded total.

    The running total is partitioned by day and offset by the sum of all previous days.
    """
    minute_counts = materialize(
        envelopes.parse(lines)
        .groupBy(period_start("received_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("received"),
            F.count_if(F.col("reason").isNull()).alias("forwarded"),
            F.count("reason").alias("rejected"),
        ),
        "minutes",
    ).rows
    with_day = minute_counts.withColumn("day", period_index("minute_start", DAY))
    cumulative_total = F.sum("forwarded").over(Window.orderBy("day"))
    daily_offsets = (
        with_day.groupBy("day")
        .agg(F.sum("forwarded").alias("forwarded"))
        .select("day", (cumulative_total - F.col("forwarded")).alias("earlier"))
    )
    intraday_total = F.sum("forwarded").over(
        Window.partitionBy("day").orderBy("minute_start")
    )
    return with_day.join(daily_offsets, "day").select(
        *minute_counts.columns,
        (F.col("earlier") + intraday_total).alias("forwarded_total"),
    )


def detect_outages(
    lines: DataFrame, gap_threshold: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find feed outages and count the messages created during each one that arrived after it.

    Messages are matched to outages with an equi-join on their creation hour.
    """
    outages = materialize(find_arrival_gaps(lines, gap_threshold), "silences").rows
    outage_hours = F.sequence(
        period_index("silent_from", HOUR), period_index("silent_until", HOUR)
    )
    messages = (
        envelopes.filter_accepted(lines, envelopes.TEXT_AND_TIME_SCHEMA)
        .select(
            "received_at",
            parse_instant(F.col("envelope.data.created_at")).alias("created_at"),
        )
        .withColumn("hour", period_index("created_at", HOUR))
    )
    recovered_counts = (
        lookup_join(
            messages, outages.withColumn("hour", F.explode(outage_hours)), ["hour"]
        )
        .where("silent_from < created_at AND created_at < silent_until")
        .where("received_at >= silent_until")
        .groupBy("silent_from")
        .count()
    )
    return outages.join(recovered_counts, "silent_from", "left").select(
        "silent_from",
        "silent_until",
        seconds_between("silent_from", "silent_until").alias("seconds"),
        F.coalesce("count", F.lit(0)).alias("recovered"),
    )


def find_arrival_gaps(lines: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return pairs of consecutive arrival times that are more than ``gap_threshold`` apart.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    arrival are shuffled. Gaps are found between buckets within a day, and then between days.
    """

    def get_bucket_bounds(df: DataFrame, period: timedelta) -> DataFrame:
        by_period = df.groupBy(period_index("first", period))
        bounds = by_period.agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        return bounds.select("first", "last")

    def get_gaps(df: DataFrame, *partition_cols: str) -> DataFrame:
        previous_arrival = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return df.select(
            previous_arrival.alias("silent_from"), F.col("first").alias("silent_until")
        )

    buckets = get_bucket_bounds(
        lines.selectExpr("received_at AS first", "received_at AS last"), gap_threshold
    )
    intraday_gaps = get_gaps(
        buckets.withColumn("day", period_index("first", DAY)), "day"
    )
    exceeds_threshold = (
        seconds_between("silent_from", "silent_until") > gap_threshold.total_seconds()
    )
    return intraday_gaps.union(get_gaps(get_bucket_bounds(buckets, DAY))).where(
        exceeds_threshold
    )


def compute_arrival_lag(
    messages: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarise the lag in seconds between event time and arrival time, per hour of arrival.

    Counts and the maximum are exact. Quantiles are approximated with a mergeable, bounded-size
    sketch, with a rank error of at most about ``LAG_RELATIVE_ERROR`` times the hour's message count.
    """
    quantiles = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), round(1 / LAG_RELATIVE_ERROR)
    )
    return (
        messages.where(F.col("created_at").isNotNull())
        .withColumn("lag", seconds_between("created_at", "received_at"))
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("lag") > late_threshold.total_seconds()).alias("late"),
            F.max("lag").alias("max_lag"),
            *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
        )
    )
