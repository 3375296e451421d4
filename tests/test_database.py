from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import (
    StreamInputDir,
    at,
    execute,
    uncommit_last_batch,
    create_df,
    minute_label,
    collect_sorted_rows,
    wire_line,
)
from tidings.operators.panels import Dashboard, hashtag_panels, sentiment_panels
from tidings.scaling.sizes import split_count
from tidings.schemas import (
    HASHTAG_COUNTS,
    LONG,
    SCORED_MESSAGES,
    SCORED_TEXTS,
    TIMESTAMP,
    struct,
)
from tidings.sinks.database import DatabaseTable
from tidings.sinks.target import LoadId
from tidings.streaming.application import Application

NUMBERS_SCHEMA = struct(count=LONG)


def create_numbers_df(spark, *values):
    return create_df(spark, NUMBERS_SCHEMA, [(value,) for value in values])


def test_append_is_idempotent_and_replace_overwrites(spark, url):
    table = DatabaseTable(spark, url, "numbers", NUMBERS_SCHEMA)
    table.create()
    assert table.append(create_numbers_df(spark, 1, 1), LoadId("s", 0))
    table.create()
    assert not table.append(create_numbers_df(spark, 1, 1), LoadId("s", 0))
    assert table.append(create_numbers_df(spark, None), LoadId("s", 1))
    assert collect_sorted_rows(table.read()) == [(None,), (1,), (1,)]
    assert table.replace(table.read().distinct().dropna())
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_existing_table_keeps_identity_column_and_rolls_back_failed_load(spark, url):
    columns_ddl = 'id INT GENERATED ALWAYS AS IDENTITY, "count" BIGINT NOT NULL'
    execute(spark, url, f"CREATE TABLE numbers ({columns_ddl})")
    table = DatabaseTable(spark, url, "numbers", NUMBERS_SCHEMA)
    table.create()
    table.append(create_numbers_df(spark, 7))
    with pytest.raises(Py4JJavaError):
        table.replace(create_numbers_df(spark, 8, None), LoadId("swap"))
    assert collect_sorted_rows(table.read()) == [(1, 7)]
    assert table.replace(create_numbers_df(spark, 8), LoadId("swap"))


@pytest.mark.parametrize(
    ("minutes", "tasks"), [([], 1), ([5], 1), ([0, 30, 61, 90], 3)]
)
def test_time_partitioned_read_returns_all_rows(spark, url, minutes, tasks):
    schema = struct(created_at=TIMESTAMP)
    table = DatabaseTable(spark, url, "times", schema, {"numPartitions": "3"})
    table.create()
    rows = [(None,), *[(at(minute),) for minute in minutes]]
    table.append(create_df(spark, schema, rows))
    assert (collect_sorted_rows(table.read()), split_count(table.read())) == (
        rows,
        tasks,
    )


def test_duplicates_staged_by_task_retry_are_not_committed(spark, url):
    table = DatabaseTable(spark, url, "numbers", NUMBERS_SCHEMA)
    table.create()
    original_save = DataFrameWriter.save
    duplicate_inserts = ["INSERT INTO numbers_staged VALUES (1)"]

    def save_with_task_retry(writer):
        original_save(writer)
        if duplicate_inserts:
            execute(spark, url, duplicate_inserts.pop())

    with patch.object(DataFrameWriter, "save", save_with_task_retry):
        table.append(create_numbers_df(spark, 1, 2))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


@pytest.mark.usefixtures("few_partitions")
def test_streams_and_dashboards_support_database_tables(spark, url, scorer, tmp_path):
    application = Application(
        spark,
        str(tmp_path),
        scorer,
        messages=DatabaseTable(spark, url, "messages", SCORED_MESSAGES),
        hashtag_counts=DatabaseTable(spark, url, "hashtags", HASHTAG_COUNTS),
    )
    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_lines(wire_line("good #a"))
    application.start_analyses(input_dir.source, once=True).await_termination()
    uncommit_last_batch(tmp_path / "progress/sentiment")
    uncommit_last_batch(tmp_path / "progress/hashtags")
    input_dir.add_lines(wire_line("bad #a"))
    application.start_analyses(input_dir.source, once=True).await_termination()

    shares_df = application.sentiment_dashboard.panel("shares")
    assert collect_sorted_rows(shares_df) == [("negative", 1, 50), ("positive", 1, 50)]
    assert collect_sorted_rows(application.hashtag_dashboard.panel("snapshot")) == [
        ("#a", minute_label(), 2)
    ]


def test_jdbc_options_are_passed_to_transaction_connection(spark, url):
    base_url = url.removesuffix(";create=true")
    with DatabaseTable(
        spark, base_url, "numbers", NUMBERS_SCHEMA, {"create": "true"}
    )._transaction() as transaction:
        assert transaction.first_row("VALUES 1") == ["1"]


HASHTAG_ROWS = [
    (f"#{tag_id}", minute_label(minute), 2)
    for tag_id in range(30)
    for minute in range(tag_id % 4)
]
MESSAGE_ROWS = [
    ("text", "text", at(seconds=25 * index) if index else None, sentiment)
    for index, sentiment in enumerate(["negative", "positive", "positive"] * 4)
]


@pytest.mark.parametrize(
    ("schema", "rows", "panels", "serial"),
    [
        (HASHTAG_COUNTS, HASHTAG_ROWS, hashtag_panels(), None),
        (SCORED_TEXTS, MESSAGE_ROWS, sentiment_panels("id"), "id"),
    ],
    ids=["hashtags", "sentiment"],
)
def test_refresh_pushes_down_chart_queries_and_returns_consistent_snapshot(
    spark, url, schema, rows, panels, serial
):
    # Derby cannot compare CLOB columns, so disable predicate pushdown and filter in Spark.
    table = DatabaseTable(
        spark, url, "shown", schema, {"pushDownPredicate": "false"}, serial
    )
    table.create()
    table.append(create_df(spark, schema, rows))
    expected = {
        name: collect_sorted_rows(panel.serve(table.read()))
        for name, panel in panels.items()
    }
    chart_queries = {
        name: panel.in_database for name, panel in panels.items() if panel.in_database
    }
    row_counts = {
        name: df.count() for name, df in table.read_together(chart_queries).items()
    }
    assert len(chart_queries) == 2 and row_counts == {
        name: len(expected[name]) for name in chart_queries
    }

    snapshot = Dashboard(table, panels).refresh()
    table.append(create_df(spark, schema, rows))
    assert {
        name: collect_sorted_rows(panel_df) for name, panel_df in snapshot.items()
    } == expected
    if serial:
        assert collect_sorted_rows(table.read().select(serial)) == [
            (n + 1,) for n in range(2 * len(rows))
        ]
