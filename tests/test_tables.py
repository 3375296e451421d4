from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import START, at, create_df, collect_sorted_rows
from tidings.folders import Folder
from tidings.scaling.sizes import Sized
from tidings.schemas import LONG, STRING, TIMESTAMP, struct
from tidings.sinks.tables import DailyTable, KeyedTable, Table, read_table
from tidings.sinks.target import LoadId

SCHEMA = struct(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs).coalesce(1)


def test_create_preserves_existing_rows(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert not table.exists()
    table.create()
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)
    table.append(rows(("a", 1)))
    Table(spark, str(tmp_path), SCHEMA).create()
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_load_id_across_writers(spark, rows, tmp_path):
    load_ids = [
        LoadId("s", 0),
        LoadId("s", 1),
        LoadId("s", 1),
        LoadId("s", 0),
        LoadId("other"),
    ]
    applied = [
        Table(spark, str(tmp_path), SCHEMA).append(
            rows((load_id.name, load_id.number)), load_id
        )
        for load_id in load_ids
    ]
    assert applied == [True, True, False, False, True]
    assert collect_sorted_rows(Table(spark, str(tmp_path), SCHEMA).read()) == sorted(
        set(load_ids)
    )


def test_readers_keep_their_snapshot_and_never_see_failed_writes(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("old", 1)))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            snapshot_df.withColumn("value", F.raise_error("on purpose")), LoadId("swap")
        )
    assert collect_sorted_rows(table.read()) == [("old", 1)]

    assert table.replace(rows(("new", 2)), LoadId("swap"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("old", 1)],
        [("new", 2)],
    )


def test_appends_preserve_existing_files_until_compaction(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, kept_versions=0)
    table.append(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "-1 AS value")
    )
    initial_files = set(table.read().inputFiles())
    for value in range(20):
        table.append(rows(("a", value)))
    table.compact(max_bytes=100)
    assert len(list(tmp_path.glob("v*"))) == 21
    table.compact()
    assert len(list(tmp_path.glob("v*"))) == 2 and initial_files < set(
        table.read().inputFiles()
    )
    assert collect_sorted_rows(table.read().where("value >= 0")) == [
        ("a", value) for value in range(20)
    ]


def test_version_retention_is_bounded_and_restart_orphans_one_version(
    spark, rows, tmp_path
):
    for run in range(2):
        table = Table(spark, str(tmp_path), SCHEMA, kept_versions=2)
        for value in range(5):
            table.replace(rows(("a", value)))
        assert len(list(tmp_path.glob("v*"))) == run + 3
        table.clean_up()
        assert len(table.unused_folders()) == run
    assert len(list(tmp_path.glob("_manifests/*.json"))) == 2


def test_serial_ids_are_contiguous_across_writers_replays_and_empty_loads(
    spark, tmp_path
):
    for batch_id, row_count in [(0, 5), (0, 5), (1, 0), (2, 7)]:
        batch_df = spark.range(row_count, numPartitions=4).select(
            F.lit(str(batch_id)).alias("key")
        )
        table = Table(spark, str(tmp_path), SCHEMA, serial="value")
        table.append(batch_df, LoadId("stream", batch_id))
    assert collect_sorted_rows(table.read()) == [
        ("0" if serial_id < 6 else "2", serial_id) for serial_id in range(1, 13)
    ]


def test_writer_deletes_only_its_own_directories(spark, rows, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).replace(rows(("earlier run", 0)))
    [previous_writer_dir] = tmp_path.glob("v*")
    table = Table(spark, str(tmp_path), SCHEMA, kept_versions=0)
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    assert list(map(Path, table.unused_folders())) == [previous_writer_dir]


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("state", "first é".encode())
    with pytest.raises(FileExistsError):
        folder.publish("state", b"second")
    assert (folder.names(), folder.read_text("state")) == (["state"], "first é")


@pytest.mark.parametrize("compacted", [False, True])
@pytest.mark.parametrize("in_parts", [False, True])
def test_upsert_updates_and_deletes_by_key(spark, rows, tmp_path, compacted, in_parts):
    partition_expr = F.coalesce(F.length("key"), F.lit(0)) if in_parts else None
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], part=partition_expr)
    table.replace(rows(("kept", 1), ("nulled", 1), ("gone", 9), ("back", 1), (None, 1)))
    changes_df = rows(("nulled", None), (None, 2), ("gone", 0), ("back", 0))
    table.upsert(changes_df, remove_if=F.col("value") == 0)
    if compacted:
        table.compact(min_folders=2)
    table.upsert(rows(("back", 3)))

    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("back", 3),
        ("kept", 1),
        ("nulled", None),
    ]
    lookup_keys = Sized.measure(
        rows((None, 0), (None, 0), ("gone", 0), ("kept", 0))
    ).select("key")
    assert collect_sorted_rows(table.read(among=lookup_keys)) == [
        (None, 2),
        ("kept", 1),
    ]
    if in_parts:
        assert collect_sorted_rows(table.read({"4"})) == [("back", 3), ("kept", 1)]


def test_keyed_table_cannot_be_read_as_unkeyed_table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 1)))
    table.upsert(rows(("a", 2)))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), SCHEMA)) == [("a", 2)]
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, str(tmp_path), SCHEMA).read()


def test_daily_partitions_are_read_and_dropped_independently(spark, tmp_path):
    schema = struct(created_at=TIMESTAMP)
    table = DailyTable(spark, str(tmp_path), schema, kept_versions=0)
    table.append(create_df(spark, schema, [(at(-721),), (at(-720),), (None,)]))
    today_df = table.read_day(START.date())
    null_date_df = table.read_day(None)
    assert (collect_sorted_rows(today_df), collect_sorted_rows(null_date_df)) == (
        [(at(-720),)],
        [(None,)],
    )

    table.drop_before(START.date())
    assert sorted(table.read().inputFiles()) == sorted(
        today_df.inputFiles() + null_date_df.inputFiles()
    )
    assert table.unused_folders() == []


def test_upserts_since_reads_only_incremental_changes(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(("a", 1), ("b", 1), ("c", 1)))
    initial_state = table.state()
    initial_files = set(table.read().inputFiles())
    assert collect_sorted_rows(table.upserts_since(initial_state)) == []
    table.upsert(rows(("a", 2), (None, 2)))
    table.upsert(rows(("a", 3), ("b", 0)), remove_if=F.col("value") == 0)
    upserts_df = table.upserts_since(initial_state)
    assert collect_sorted_rows(upserts_df) == [
        (None, 2, False),
        ("a", 3, False),
        ("b", 0, True),
    ]
    assert initial_files.isdisjoint(upserts_df.inputFiles())
    table.replace(rows(("a", 4)))
    with pytest.raises(ValueError, match="rewritten"):
        table.upserts_since(initial_state)
