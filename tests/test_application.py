from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START,
    StreamInputDir,
    envelope,
    uncommit_last_batch,
    minute_label,
    collect_sorted_rows,
    settings,
    wire_line,
)
from tidings.session import SHUFFLE_PARTITIONS_CONF
from tidings.sources.streams import Source
from tidings.streaming import relay, runtime
from tidings.streaming.application import Application

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def without_pauses(monkeypatch):
    monkeypatch.setattr(runtime, "TRIGGER_INTERVAL", "100 milliseconds")


@pytest.mark.usefixtures("without_pauses")
def test_application_starts_empty_and_processes_new_batches(spark, scorer, tmp_path):
    input_dir = StreamInputDir(tmp_path / "in")
    application = Application(spark, str(tmp_path / "application"), scorer)
    dashboards = application.sentiment_dashboard, application.hashtag_dashboard
    with application.start(input_dir.source) as queries:
        queries.catch_up()
        assert all(
            panel_df.isEmpty()
            for dashboard in dashboards
            for panel_df in dashboard.refresh().values()
        )
        assert relay.read_forwarded(spark, application.relay_folder).isEmpty()
        for batch in (
            ["{"],
            [envelope("good #a"), envelope(None)],
            [envelope("bad #a #b")],
        ):
            input_dir.add_lines(*batch)
            queries.catch_up()

    assert spark.streams.active == []
    assert collect_sorted_rows(application.minute_overview()) == [
        (START, 1, 0, 1, 2, 3)
    ]
    assert collect_sorted_rows(
        application.sentiment_dashboard.panel("negative"), "text"
    ) == [("bad #a #b",)]
    assert collect_sorted_rows(application.hashtag_dashboard.panel("top")) == [
        ("#a", 2),
        ("#b", 1),
    ]
    assert collect_sorted_rows(application.quarantine.read(), "reason") == [
        ("no_text",)
    ]


def test_streams_restart_independently(spark, scorer, tmp_path):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    source = Source(str(input_dir))
    application = Application(spark, str(tmp_path / "application"), scorer)
    (input_dir / "1.json").write_text(
        f"{wire_line('good #a')}\n{wire_line('bad', None)}\n"
    )
    application.start_analyses(source, once=True).await_termination()
    (input_dir / "2.json").write_text(wire_line("good #a"))

    application.start_hashtags(source, once=True).awaitTermination()
    assert collect_sorted_rows(application.hashtag_counts.read()) == [
        ("#a", minute_label(), 2)
    ]
    assert application.messages.read().count() == 2
    application.start_sentiment(source, once=True).awaitTermination()
    assert collect_sorted_rows(application.minute_overview()) == [
        (None, 1, 0, 0, 0, 0),
        (START, 0, 0, 2, 1, 2),
    ]


@pytest.mark.usefixtures("without_pauses")
def test_query_failure_stops_all_queries(spark, tmp_path):
    def failing_scorer(messages_df):
        raise RuntimeError("broken on purpose")

    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_lines(wire_line("good"))
    queries = Application(spark, str(tmp_path), failing_scorer).start_analyses(
        input_dir.source
    )
    with pytest.raises(StreamingQueryException, match="broken on purpose"):
        queries.await_termination()
    assert spark.streams.active == []
    assert all(spark.conf.get(key, None) is None for key in runtime.STATE_SETTINGS)


def test_state_partitions_use_default_parallelism_unless_configured(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_lines(wire_line("#a"))

    def count_state_partitions(app_dir):
        query = Application(spark, str(tmp_path / app_dir)).start_hashtags(
            input_dir.source, once=True
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numShufflePartitions

    with settings(spark, {SHUFFLE_PARTITIONS_CONF: "3"}):
        assert count_state_partitions("chosen") == 3
        spark.conf.unset(SHUFFLE_PARTITIONS_CONF)
        assert count_state_partitions("unset") == spark.sparkContext.defaultParallelism
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None


def test_relay_reports_cumulative_counts(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "in")
    reports = Queue()
    input_dir.add_lines(envelope("one"), "{")
    input_dir.add_lines(envelope("two"), envelope("three"))

    def run_relay(num_reports):
        paths = str(tmp_path / "out"), str(tmp_path / "progress")
        relay.start_relay(
            spark,
            input_dir.source,
            *paths,
            once=True,
            report=lambda *counts: reports.put(counts),
        ).awaitTermination()
        return [reports.get(timeout=60) for _ in range(num_reports)]

    assert run_relay(2) == [(1, 1), (3, 1)]
    input_dir.add_lines(envelope("four"), envelope("five"))
    assert run_relay(1) == [(5, 1)]
    uncommit_last_batch(tmp_path / "progress")
    (tmp_path / "progress/counts/2").unlink()
    input_dir.add_lines(envelope("six"))
    assert run_relay(1) == [(6, 1)]
