from tests.support import at, envelope, create_df, collect_sorted_rows
from tidings import schemas
from tidings.operators import feed_health

MINUTES_PER_DAY = 24 * 60


def create_feed_df(spark, arrivals):
    return create_df(
        spark,
        schemas.LINES,
        [(line_number, *row) for line_number, row in enumerate(arrivals)],
    )


def test_forwarded_total_accumulates_across_days(spark):
    valid = envelope("hello")
    arrivals = [
        (at(0), valid),
        (at(0, 59), None),
        (at(1), "{"),
        (at(2), valid),
        (at(3 * MINUTES_PER_DAY), valid),
    ]
    assert collect_sorted_rows(
        feed_health.count_envelopes_by_minute(create_feed_df(spark, arrivals))
    ) == [
        (at(0), 2, 1, 1, 1),
        (at(1), 1, 0, 1, 1),
        (at(2), 1, 1, 0, 2),
        (at(3 * MINUTES_PER_DAY), 1, 1, 0, 3),
    ]


def test_detects_gaps_over_two_minutes_as_outages(spark):
    timestamps = [at(0), at(0), at(2), at(4, 0.5), at(5), at(2 * MINUTES_PER_DAY)]
    outages_df = feed_health.detect_outages(
        create_feed_df(spark, [(timestamp, None) for timestamp in timestamps])
    )
    assert collect_sorted_rows(outages_df) == [
        (at(2), at(4, 0.5), 120.5, 0),
        (at(5), at(2 * MINUTES_PER_DAY), (2 * MINUTES_PER_DAY - 5) * 60, 0),
    ]


def test_counts_messages_created_during_and_received_after_outage_as_recovered(spark):
    arrivals = [
        (at(0), envelope("stamped ahead of its arrival", 30)),
        (at(200), envelope("on the first edge", 0)),
        (at(200), envelope("on the last edge", 200)),
        (at(200), envelope("inside", 1)),
        (at(201), envelope("delivered twice", 199)),
        (at(202), envelope("delivered twice", 199)),
    ]
    assert collect_sorted_rows(
        feed_health.detect_outages(create_feed_df(spark, arrivals))
    ) == [(at(0), at(200), 12000, 3)]
