"""Forecast one day of hourly hashtag counts.

Counts are transformed to ln(1 + count). A hashtag's daily profile is the weighted median of each
hour over all earlier days, which is robust to one-off spikes. The mean of all profiles is the feed's
daily seasonality. The forecast regresses each hashtag's profile on that seasonality, replacing 24
noisy estimates with two parameters per hashtag: an intercept and a slope.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    shift_timestamp,
)
from tidings.operators.hashtag_counts import get_top_hashtags
from tidings.operators.hashtag_trends import compute_hourly_totals
from tidings.scaling.scratch import materialize

_WEIGHT_SCALE = 1_000_000


def forecast_day(
    counts: DataFrame, day: date, limit: int = 20, half_life_days: float = 7.0
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts on ``day`` for the top hashtags before it.

    Forecasts use only data from before ``day``.
    """
    hourly = materialize(compute_hourly_totals(counts), "hourly").rows
    history = hourly.where(F.col("hour_start") < F.lit(_midnight(day)))
    top_hashtags = [
        hashtag for (hashtag,) in get_top_hashtags(history, limit).take(limit)
    ]
    top_hourly = hourly.where(F.col("hashtag").isin(top_hashtags))

    day_weights = _compute_day_weights(
        history.where(F.col("hashtag").isin(top_hashtags)), half_life_days
    )
    median = F.percentile(F.log1p("count"), 0.5, F.col("weight")).alias("typical")
    profiles = (
        _fill_missing_hours(top_hashtags, top_hourly, day_weights)
        .groupBy("hashtag", "hour")
        .agg(median)
    )
    profiles = materialize(profiles, "typical-days").rows
    seasonality = profiles.groupBy("hour").agg(F.avg("typical").alias("rhythm"))
    slope = F.when(
        F.var_pop("rhythm") > 1e-12, F.regr_slope("typical", "rhythm")
    ).otherwise(0.0)
    coefficients = (
        profiles.join(seasonality, "hour")
        .groupBy("hashtag")
        .agg(
            slope.alias("slope"),
            (F.avg("typical") - slope * F.avg("rhythm")).alias("level"),
        )
    )
    forecast = F.expm1(
        F.greatest(F.col("level") + F.col("slope") * F.col("rhythm"), F.lit(0.0))
    )
    target_day = counts.sparkSession.range(1).select(
        F.lit(_midnight(day)).alias("midnight")
    )
    return (
        _fill_missing_hours(top_hashtags, top_hourly, target_day)
        .join(seasonality, "hour")
        .join(coefficients, "hashtag")
        .select(
            "hashtag",
            "hour_start",
            forecast.alias("forecast"),
            F.col("count").alias("actual"),
        )
    )


def _compute_day_weights(history: DataFrame, half_life_days: float) -> DataFrame:
    """Return each day's ``midnight`` and an integer ``weight`` based on activity and recency.

    A day with only a few late-arriving messages, covering few of its hours, gets a low weight.
    """
    recency = period_index("midnight", DAY) / half_life_days
    days = history.groupBy(period_start("hour_start", DAY).alias("midnight")).agg(
        F.log2(F.sum(F.log1p("count")) * F.count_distinct("hour_start")).alias(
            "activity"
        )
    )
    log_weight = F.col("activity") + recency
    relative_weight = F.pow(
        2, log_weight - F.max(log_weight).over(Window.partitionBy())
    )
    return days.select(
        "midnight", F.ceil(_WEIGHT_SCALE * relative_weight).alias("weight")
    )


def _fill_missing_hours(
    hashtags: list[str], hourly: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each hashtag's ``count`` for every ``hour`` of the given days, filling gaps with 0."""
    return (
        days.withColumn("hashtag", F.explode(F.lit(hashtags).cast("array<string>")))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(DAY // HOUR - 1))))
        .withColumn("hour_start", shift_timestamp("midnight", HOUR, F.col("hour")))
        .join(hourly, ["hashtag", "hour_start"], "left")
        .fillna(0, "count")
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
