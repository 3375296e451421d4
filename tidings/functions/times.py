"""UTC date and timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)
# The date and time parts must each include either all of their separators or none.
_ISO_8601 = (
    r"(?i)^(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](?!\d\d:\d{4}|\d{4}:)(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(?:Z|([+-]\d\d)(?::?(\d\d))?)?)?\z"
)
# Default for each capture group above, used when the input omits that component.
_ISO_8601_DEFAULTS = ("", "", "", "00", "00", "00", "0", "+00", "00")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to microsecond precision; null if malformed or out of range.

    A missing offset defaults to UTC and a missing time to midnight. A plain cast would use the
    session time zone instead, and would also accept year-only or time-only strings.
    """
    parts = [
        F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_8601, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate(_ISO_8601_DEFAULTS, start=1)
    ]
    with_defaults = F.format_string("%s-%s-%sT%s:%s:%s.%s%s:%s", *parts)
    normalised = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_8601), with_defaults
    )
    return normalised.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return a timestamp's period index since the Unix epoch; adjacent periods differ by one."""
    start_micros = F.unix_micros(period_start(time, period))
    return F.call_function("div", start_micros, F.lit(to_micros(period)))


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour, day or other period."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def shift_timestamp(
    time: Column | str, duration: timedelta, n: Column | int = 1
) -> Column:
    """Shift a timestamp by ``n`` times a fixed duration, regardless of daylight saving changes."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(to_micros(duration)).cast("long") * n
    )


def seconds_between(start_time: Column | str, end_time: Column | str) -> Column:
    """Return ``end_time`` minus ``start_time`` in seconds, with microsecond precision."""
    return (F.unix_micros(end_time) - F.unix_micros(start_time)) / 1e6


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def window_label(start: Column | str) -> Column:
    """Format a minute window's start as in the hashtag tables: 'YYYY-MM-DD HH:MM:SS' in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(start), epoch).cast("string")


def window_time(label: Column | str) -> Column:
    """Parse a ``window_label`` back into a timestamp."""
    return F.concat(label, F.lit("Z")).cast("timestamp")
