"""Partition a stream's history by event time so that each batch reads only the affected hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.times import HOUR, period_index

# Intervals are bucketed into periods of 1, 8, 64, ... hours. The largest exceeds the timestamp range.
_PERIOD_HOURS = [8**level for level in range(12)]


def get_hour_partition(timestamp: Column | str) -> Column:
    """Return the hourly partition value for a timestamp."""
    return period_index(timestamp, HOUR)


def get_affected_hour_partitions(
    df: DataFrame, start: Column | str, end: Column | str
) -> set[str]:
    """Collect the distinct ``get_hour_partition`` values from ``start`` to ``end`` of every row."""
    hours_df = df.select(
        F.explode(F.sequence(get_hour_partition(start), get_hour_partition(end))).alias(
            "hour"
        )
    )
    return set(map(str, hours_df.distinct().toArrow()["hour"].to_pylist()))


def get_interval_partition(start: Column | str, end: Column | str) -> Column:
    """Return an interval's partition: the period containing its start, sized to fit its duration.

    Short intervals are partitioned hourly and the few long ones separately, without duplicating rows.
    """
    start_hour = get_hour_partition(start)
    end_hour = get_hour_partition(end)
    period_hours = F.coalesce(
        *[F.when(end_hour - start_hour <= hours, hours) for hours in _PERIOD_HOURS]
    )
    return F.concat_ws("h", period_hours, F.floor(start_hour / period_hours))


def get_overlapping_interval_partitions(hours: set[str]) -> set[str]:
    """Return every ``get_interval_partition`` value whose intervals may overlap the given hours."""
    return {
        f"{period_hours}h{int(hour) // period_hours - lookback}"
        for hour in hours
        for period_hours in _PERIOD_HOURS
        for lookback in (0, 1)
    }
