from datetime import timedelta

import pytest

from tests.support import at, create_df, collect_rows, minute_label, collect_sorted_rows
from tidings import schemas
from tidings.operators import panels
from tidings.sinks.tables import Table

COUNTS = [
    ("#b", minute_label(1), 2),
    ("#b", minute_label(0), 1),
    ("#a", minute_label(0), 3),
    ("#B", minute_label(0), 3),
    ("#top", minute_label(2), 9),
]


@pytest.fixture
def counts(spark):
    return create_df(spark, schemas.HASHTAG_COUNTS, COUNTS)


@pytest.fixture
def messages(spark):
    rows = [
        (1, "older", at(0, 59), "negative"),
        (2, "tied, stored first", at(1), "negative"),
        (3, "tied, stored last", at(1), "negative"),
        (4, None, None, "negative"),
        (5, "alone", at(0), "positive"),
    ]
    return create_df(spark, schemas.SCORED_ARCHIVE, rows)


def test_top_hashtags_breaks_ties_by_byte_order(counts):
    assert collect_rows(panels.top_hashtags(3).serve(counts)) == [
        ("#top", 9),
        ("#B", 3),
        ("#a", 3),
    ]


def test_timeline_returns_minute_counts_for_top_hashtags(counts):
    timeline_df = panels.top_hashtags_timeline(2).serve(counts)
    assert collect_rows(timeline_df) == [
        ("#B", minute_label(0), 3),
        ("#top", minute_label(2), 9),
    ]


def test_snapshot_returns_all_rows_sorted(counts):
    assert collect_rows(panels.HASHTAG_SNAPSHOT.serve(counts)) == sorted(COUNTS)


@pytest.mark.parametrize(
    ("n", "total", "percentage"), [(1, 32, 3.13), (23, 160, 14.38)]
)
def test_percentages_round_half_up(spark, n, total, percentage):
    messages_df = create_df(
        spark, "sentiment string", [("negative",)] * n + [("neutral",)] * (total - n)
    )
    shares = collect_sorted_rows(panels.SENTIMENT_SHARES.serve(messages_df))
    assert shares[0] == ("negative", n, pytest.approx(percentage))


def test_sentiment_timeline_sorts_null_timestamps_last(messages):
    assert collect_rows(panels.SENTIMENT_TIMELINE.serve(messages)) == [
        ("negative", 1, at(0)),
        ("positive", 1, at(0)),
        ("negative", 2, at(1)),
        ("negative", 1, None),
    ]


def test_message_lists_sort_by_timestamp_descending_nulls_first(messages):
    newest_first = [None, "tied, stored last", "tied, stored first", "older"]
    recent_df = panels.recent_messages("negative", serial="row_id").serve(messages)
    assert [text for (text,) in collect_rows(recent_df, "text")] == newest_first
    assert collect_sorted_rows(
        panels.paginate_messages(messages), "sentiment", "position", "text"
    ) == [
        *[("negative", *entry) for entry in enumerate(newest_first, 1)],
        ("positive", 1, "alone"),
    ]


def test_panel_supports_custom_sql_and_column_names(counts):
    sql = "SELECT count(*), max(`count`) FROM {table} WHERE hashtag = :tag"
    result_df = panels.Panel(sql, ["minutes", "peak"], {"tag": "#b"}).serve(counts)
    assert result_df.first().asDict() == {"minutes": 2, "peak": 2}


def test_each_dashboard_refresh_reads_a_new_isolated_snapshot(spark, counts, tmp_path):
    table = Table(spark, str(tmp_path), schemas.HASHTAG_COUNTS)
    table.replace(counts)
    refreshes = panels.Dashboard(table, panels.hashtag_panels()).follow(timedelta(0))
    first_refresh = next(refreshes)
    table.replace(counts.where("hashtag = '#a'"))

    assert [panel_df.count() for panel_df in first_refresh.values()] == [4, 5, 5]
    assert [panel_df.count() for panel_df in next(refreshes).values()] == [1, 1, 1]
