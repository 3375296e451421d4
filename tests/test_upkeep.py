from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    at,
    create_df,
    minute_label,
    get_executed_plan,
    post,
    collect_sorted_rows,
    wire_line,
    write_dataset,
)
from tidings import schemas
from tidings.operators import upkeep
from tidings.operators.account_removal import remove_accounts
from tidings.operators.hashtag_counts import count_by_minute
from tidings.plans.upkeep import account_removal
from tidings.sinks.tables import DailyTable, Table
from tidings.sinks.target import LoadId
from tidings.streaming.hashtags import open_counts_table


def create_archive_df(spark, *rows):
    return create_df(spark, schemas.SCORED_ARCHIVE, rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "messages"), schemas.SCORED_ARCHIVE)


@pytest.mark.parametrize(
    ("stored", "first_id"), [([], 1), ([(41, "old", None, "neutral")], 42)]
)
def test_append_backlog_continues_id_sequence_and_is_idempotent(
    spark, table, scorer, tmp_path, stored, first_id
):
    table.append(create_archive_df(spark, *stored))
    initial_files = set(table.read().inputFiles())
    quarantine = Table(spark, str(tmp_path / "quarantine"), schemas.QUARANTINE)
    backlog_rows = [
        (1, at(9), wire_line("bad")),
        (3, START, wire_line("", None)),
        (4, START, "{}"),
    ]
    backlog_df = create_df(
        spark, schemas.LINES, [*backlog_rows, (2, START, wire_line("good"))]
    )
    for _ in range(2):
        upkeep.append_backlog(table, backlog_df, scorer, quarantine, LoadId("backlog"))

    assert collect_sorted_rows(
        table.read(), "row_id", "text", "created_at", "sentiment"
    ) == [
        *stored,
        (first_id, "good", START, "positive"),
        (first_id + 1, "", None, "neutral"),
        (first_id + 2, "bad", START, "negative"),
    ]
    assert collect_sorted_rows(quarantine.read()) == [(4, "no_text", "{}")]
    assert initial_files < set(table.read().inputFiles())


def test_deduplicate_table_compares_all_columns_except_row_id(spark, table):
    duplicate_values = ("a", START, "neutral", 0.0, 1.0, 0.0, 0.0)
    null_text_values = (None, None, "neutral")
    rows = [
        (3, *duplicate_values),
        (1, *duplicate_values),
        (2, "a ", *duplicate_values[1:]),
        (4, *null_text_values),
        (5, *null_text_values),
    ]
    table.append(
        create_archive_df(
            spark, *rows, (6, *duplicate_values[:3], 0.5, *duplicate_values[4:])
        )
    )
    deduplicated_df = upkeep.deduplicate_table(table)
    assert collect_sorted_rows(deduplicated_df, "row_id", "copies") == [
        (1, 2),
        (2, 1),
        (4, 2),
        (6, 1),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        deduplicated_df.drop("copies")
    )
    assert collect_sorted_rows(upkeep.deduplicate_table(table), "copies") == [(1,)] * 4


def test_rescore_preserves_null_text_rows_and_produces_stable_scores(
    spark, table, scorer
):
    null_text_row = (2, None, None, "positive", None, 0.5, None, 0.25)
    table.append(
        create_archive_df(
            spark, (1, "Day!", START, "negative", 1.0, 0.0, 0.0, -1.0), null_text_row
        )
    )
    rescored_table = Table(spark, table.path, upkeep.RESCORED_ARCHIVE)
    for old_label in ("negative", "neutral"):
        upkeep.rescore(rescored_table, scorer)
        assert collect_sorted_rows(table.read()) == [
            (1, "Day!", START, "neutral", 0, 1, 0, 0),
            null_text_row,
        ]
        assert collect_sorted_rows(rescored_table.read(), "old_sentiment") == [
            (old_label,),
            ("positive",),
        ]


def test_account_removal_is_safe_to_retry_after_failure(spark, tmp_path, monkeypatch):
    posts_table = Table(spark, str(tmp_path / "posts"), schemas.SCORED_POSTS)
    counts_table = open_counts_table(spark, str(tmp_path / "counts"))
    rows = [
        (1, 7, "#a #a #b", "", START),
        (2, 8, "#a", "", START),
        (3, None, "#a", "", START),
    ]
    posts_table.append(create_df(spark, schemas.SCORED_POSTS, rows))
    counts_table.replace(count_by_minute(posts_table.read()))
    accounts_df = create_df(spark, "author_id long", [(7,), (7,), (None,)])
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(posts_table, "replace", lambda df: 1 / 0)
        remove_accounts(posts_table, counts_table, accounts_df)
    for _ in range(2):
        remove_accounts(posts_table, counts_table, accounts_df)
        assert collect_sorted_rows(posts_table.read(), "post_id") == [(2,), (3,)]
        assert collect_sorted_rows(counts_table.read(), "hashtag", "count") == [
            ("#a", 2)
        ]


@pytest.mark.usefixtures("both_join_ways")
def test_account_removal_updates_only_affected_hashtag_counts(spark, tmp_path):
    posts_table = Table(spark, str(tmp_path / "posts"), schemas.SCORED_POSTS)
    counts_table = open_counts_table(spark, str(tmp_path / "counts"))
    removed_rows = [
        *[(1, 7, "#a #b", "", START)] * 2,
        (2, 7, None, None, at(1)),
        (3, 7, "#a", "", None),
    ]
    retained_rows = [
        *[(4, None, "#a #c", "", START)] * 2,
        (5, 8, "#a", "", at(1)),
        (6, 8, "#b", "", None),
    ]
    posts_table.append(
        create_df(spark, schemas.SCORED_POSTS, removed_rows + retained_rows)
    )
    affected_counts = [("#a", minute_label(), 4), ("#b", minute_label(), 2)]
    unaffected_counts = [
        ("#a", minute_label(1), 50),
        ("#c", minute_label(), 60),
        ("#d", minute_label(), 70),
    ]
    counts_table.replace(
        create_df(spark, schemas.HASHTAG_COUNTS, affected_counts + unaffected_counts)
    )
    accounts_df = create_df(spark, "author_id long", [(7,), (7,), (None,)])
    remove_accounts(posts_table, counts_table, accounts_df)
    assert collect_sorted_rows(posts_table.read(), "post_id") == [
        (4,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(counts_table.read()) == [
        ("#a", minute_label(), 2),
        *unaffected_counts,
    ]
    files_before_rerun = {
        *posts_table.read().inputFiles(),
        *counts_table.read().inputFiles(),
    }
    remove_accounts(posts_table, counts_table, accounts_df)
    assert {
        *posts_table.read().inputFiles(),
        *counts_table.read().inputFiles(),
    } == files_before_rerun


def test_account_removal_counts_original_messages_without_extra_scan(
    spark, tmp_path, monkeypatch
):
    def record_read(author_id):
        read_count.add(1)
        return author_id

    read_count = spark.sparkContext.accumulator(0)
    posts_table = Table(spark, str(tmp_path / "posts"), schemas.SCORED_POSTS)
    counts_table = open_counts_table(spark, str(tmp_path / "counts"))
    posts_table.append(
        create_df(spark, schemas.SCORED_POSTS, [(1, 7, "#a", "", START, "neutral")])
    )
    instrumented_df = posts_table.read().withColumn(
        "author_id", F.udf(record_read, "long").asNondeterministic()("author_id")
    )
    monkeypatch.setattr(posts_table, "read", lambda: instrumented_df)
    counts_before_df = remove_accounts(
        posts_table, counts_table, create_df(spark, "author_id long", [(7,)])
    )
    assert collect_sorted_rows(counts_before_df) == [("neutral", START, 1)]
    assert read_count.value == 3


def test_account_removal_report_avoids_duplicate_scans(spark, tmp_path):
    rows = [
        *[post(1, "#a #b", author_id=7)] * 2,
        post(2, "#a", author_id=7, created_at=None),
        post(3, "", author_id=7, created_at=at(1)),
        post(4, "#a #c", author_id=None),
        post(5, "#b", author_id=8, created_at=None),
        post(6, None, author_id=8),
    ]
    report_df = account_removal(spark, write_dataset(tmp_path, posts=rows), accounts=1)
    scans = [
        line for line in get_executed_plan(report_df).splitlines() if "FileScan" in line
    ]
    assert sum("created_at" in scan for scan in scans) == 1
    assert all("(1 paths)" in scan for scan in scans)
    assert collect_sorted_rows(report_df) == [
        ("hashtags", "#a", START, 2, 1),
        ("hashtags", "#b", START, 1, None),
        ("hashtags", "#c", START, 1, 1),
        ("messages", "neutral", None, 2, 1),
        ("messages", "neutral", START, 2, 1),
        ("messages", "neutral", at(1), 1, None),
    ]


def test_partition_expiry_recovers_from_failure_and_includes_late_rows(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "messages"), schemas.SCORED_ARCHIVE)
    totals_table = upkeep.expired_totals_table(spark, str(tmp_path / "totals"))
    expired_row = (1, "old", START - timedelta(days=1), "negative")
    table.append(
        create_archive_df(
            spark,
            expired_row,
            expired_row,
            (2, "new", START, "neutral"),
            (3, "", None, "neutral"),
        )
    )
    with patch.object(table, "drop_before", side_effect=OSError), pytest.raises(
        OSError
    ):
        upkeep.expire_partitions(table, totals_table, START.date())
    upkeep.expire_partitions(table, totals_table, START.date())
    table.append(create_archive_df(spark, expired_row))
    for _ in range(2):
        upkeep.expire_partitions(table, totals_table, START.date())

    assert collect_sorted_rows(upkeep.build_retention_report(table, totals_table)) == [
        (None, "neutral", 1, 0),
        (expired_row[2].date(), "negative", 0, 3),
        (START.date(), "neutral", 1, 0),
    ]
