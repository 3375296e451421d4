from datetime import UTC, date, datetime

import pytest

from tests.support import evaluate_expression, settings
from tidings.functions import times


@pytest.fixture(autouse=True, params=["UTC", "Asia/Kathmandu", "America/New_York"])
def session_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def utc(*args):
    return datetime(*args, tzinfo=UTC)


def test_parses_iso_timestamps_with_microsecond_precision(spark):
    cases = {
        "2022-12-24T15:42:06.000Z": utc(2022, 12, 24, 15, 42, 6),
        "2022-12-24T15:42:06.123456789Z": utc(2022, 12, 24, 15, 42, 6, 123456),
        "2022-12-24T15:42:06+02:00": utc(2022, 12, 24, 13, 42, 6),
        "2022-12-24T15:42:06.5-0330": utc(2022, 12, 24, 19, 12, 6, 500000),
        "2022-12-24T15:42:06": utc(2022, 12, 24, 15, 42, 6),
        "2022-12-24T15:42Z": utc(2022, 12, 24, 15, 42),
        "20221224T154206Z": utc(2022, 12, 24, 15, 42, 6),
        "2022-12-24": utc(2022, 12, 24),
    }
    assert evaluate_expression(spark, times.parse_instant, cases) == list(
        cases.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        "now",
        "2022",
        "15:42",
        "1671896526",
        "2022-02-30",
        "2022-12-24T25:00:00Z",
    ]
    invalid_inputs += [
        "2022-1224",
        "202212-24",
        "2022-12-24T15:4206",
        "2022-12-24T15:42:06+01:",
    ]
    assert evaluate_expression(spark, times.parse_instant, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_period_boundaries_use_utc(spark):
    def truncate_to_hour(timestamp):
        return times.period_start(timestamp, times.HOUR)

    timestamps = [
        utc(2022, 12, 24, 23, 59, 59, 999999),
        utc(1969, 12, 31, 23, 30),
        None,
    ]
    expected_hours = [utc(2022, 12, 24, 23), utc(1969, 12, 31, 23), None]
    expected_dates = [date(2022, 12, 24), date(1969, 12, 31), None]
    assert (
        evaluate_expression(spark, truncate_to_hour, timestamps, "timestamp")
        == expected_hours
    )
    assert (
        evaluate_expression(spark, times.utc_date, timestamps, "timestamp")
        == expected_dates
    )


def test_window_labels_round_trip_across_dst_transitions(spark):
    cases = {
        "2022-03-13 02:30:00": utc(2022, 3, 13, 2, 30),
        "2022-11-06 05:30:00": utc(2022, 11, 6, 5, 30),
        "2022-11-06 06:30:00": utc(2022, 11, 6, 6, 30),
    }
    assert evaluate_expression(spark, times.window_time, cases) == list(cases.values())
    assert evaluate_expression(
        spark, times.window_label, cases.values(), "timestamp"
    ) == list(cases)
