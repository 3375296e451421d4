"""Hashtag trends: time series for charts, hourly and sliding-window rankings, and burst detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    shift_timestamp,
    window_label,
    window_time,
)
from tidings.operators.hashtag_counts import sum_counts, get_top_hashtags
from tidings.scaling.joins import lookup_join
from tidings.scaling.ordering import sum_preceding, top_per_group
from tidings.scaling.scratch import materialize
from tidings.scaling.sizes import Sized


def build_trend_lines(
    counts: DataFrame, limit: int = 5, minutes: int = 1440, smoothing: int = 15
) -> DataFrame:
    """Build gap-filled time series over the table's last ``minutes`` for that period's top hashtags.

    Missing minutes are filled with 0. ``moving_mean`` spans ``smoothing`` minutes, so it includes data
    from before the period; ``running_total`` does not. ``counts`` may contain duplicate keys.
    """
    latest = window_time(F.lit(counts.agg(F.max("window")).first()[0]).cast("string"))
    in_period = F.col("window") >= window_label(
        shift_timestamp(latest, MINUTE, 1 - minutes)
    )
    start_offset = 2 - minutes - smoothing
    recent = counts.where(
        F.col("window") >= window_label(shift_timestamp(latest, MINUTE, start_offset))
    )
    top_hashtags = materialize(
        get_top_hashtags(recent.where(in_period), limit), "leaders"
    ).rows

    offsets = F.explode(F.sequence(F.lit(start_offset), F.lit(0))).alias("offset")
    zeros = top_hashtags.select("hashtag", offsets).select(
        "hashtag",
        window_label(shift_timestamp(latest, MINUTE, F.col("offset"))).alias("window"),
        F.lit(0).alias("count"),
    )
    series = sum_counts(
        recent.join(F.broadcast(top_hashtags), "hashtag", "left_semi").unionByName(
            zeros
        )
    )
    window_spec = Window.partitionBy("hashtag").orderBy("window")
    moving_sum = F.sum("count").over(window_spec.rowsBetween(1 - smoothing, 0))
    return (
        series.withColumn("moving_mean", moving_sum / smoothing)
        .where(in_period)
        .withColumn("running_total", F.sum("count").over(window_spec))
    )


def compute_hourly_totals(counts: DataFrame) -> DataFrame:
    """Sum each hashtag's ``count`` for every UTC hour (``hour_start``) in which it occurs."""
    hour = period_start(window_time("window"), HOUR).alias("hour_start")
    return counts.groupBy(hour, "hashtag").agg(F.sum("count").alias("count"))


def get_top_hashtags_by_hour(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top hashtags per hour, each with its rank and count in the previous hour.

    Avoids a full sort of each hour: the previous rank is one plus the number of hashtags that ranked
    higher in that hour, which can be computed with partial aggregation.
    """
    hourly = materialize(compute_hourly_totals(counts), "hourly").rows
    top_hashtags = top_per_group(
        hourly, ["hour_start"], [F.desc("count"), "hashtag"], limit
    )
    previous_hour = hourly.withColumn("hour_start", shift_timestamp("hour_start", HOUR))
    previous_counts = previous_hour.withColumnRenamed("count", "previous_count")
    rankings = materialize(
        top_hashtags.join(previous_counts, ["hour_start", "hashtag"], "left"), "leaders"
    )

    comparison_counts = previous_hour.withColumnsRenamed(
        {"hashtag": "rival", "count": "rival_count"}
    )
    previous_ranks = (
        lookup_join(comparison_counts, rankings, ["hour_start"])
        .where("rival_count >= previous_count")
        .where("rival_count > previous_count OR rival <= hashtag")
        .groupBy("hour_start", "hashtag")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return (
        rankings.rows.join(previous_ranks, ["hour_start", "hashtag"], "left")
        .fillna(0, "previous_count")
        .select(
            "hour_start", "rank", "hashtag", "count", "previous_rank", "previous_count"
        )
    )


def get_sliding_windows(counts: DataFrame, minutes: int) -> DataFrame:
    """Return the ``window_start`` of every non-empty sliding window of length ``minutes``."""
    distinct_minutes = counts.select("window").distinct()
    return _explode_windows(distinct_minutes, minutes).select("window_start").distinct()


def get_top_hashtags_by_window(
    counts: DataFrame, windows: Sized, minutes: int, limit: int
) -> DataFrame:
    """Return the top hashtags, with ``count`` and ``rank``, for windows from ``get_sliding_windows``."""
    minute = window_label(shift_timestamp("window_start", MINUTE, F.col("step"))).alias(
        "window"
    )
    covered_minutes = _explode_steps(windows.rows, minutes).select(minute).distinct()
    covered_counts = lookup_join(counts, covered_minutes, ["window"], "left_semi")
    totals = (
        lookup_join(
            _explode_windows(covered_counts, minutes),
            windows,
            ["window_start"],
            "left_semi",
        )
        .groupBy("window_start", "hashtag")
        .agg(F.sum("count").alias("count"))
    )
    return top_per_group(totals, ["window_start"], [F.desc("count"), "hashtag"], limit)


def _explode_windows(counts: DataFrame, minutes: int) -> DataFrame:
    exploded = _explode_steps(
        counts.withColumn("minute", window_time("window")), minutes
    )
    return exploded.withColumn(
        "window_start", shift_timestamp("minute", -MINUTE, F.col("step"))
    )


def _explode_steps(df: DataFrame, num_steps: int) -> DataFrame:
    return df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1))))


def detect_bursts(
    counts: DataFrame,
    min_count: int = 10,
    min_lift: int = 10,
    lookback_minutes: int = 60,
) -> DataFrame:
    """Return the minutes in which a hashtag's count is at least ``min_lift`` times its trailing mean.

    ``lift`` is that ratio, or null if the hashtag does not occur in the lookback window.
    """
    minute = period_index(window_time("window"), MINUTE)
    count = F.col("count")
    prior_count = F.col("prior_count")
    return (
        sum_preceding(
            counts, minute, lookback_minutes, ["hashtag"], prior_count="count"
        )
        .where(
            (count >= min_count) & (count * lookback_minutes >= prior_count * min_lift)
        )
        .withColumn("lift", F.try_divide(count * lookback_minutes, prior_count))
    )
