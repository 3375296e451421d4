import random
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_executed_plan, collect_sorted_rows, settings
from tidings.scaling import ordering
from tidings.scaling.joins import Salting, lookup_join
from tidings.scaling.lists import explode_and_repartition
from tidings.scaling.scratch import (
    CHECKPOINT_DIR_CONF,
    create_scratch_dir,
    materialize,
    temporary_results,
)
from tidings.scaling.sizes import (
    BROADCAST_BYTES_CONF,
    Sized,
    split_count,
    ensure_parallelism,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share one key, and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 != 1, F.col("id") % 500)
    return spark.range(9000, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.usefixtures("both_join_ways")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed, table, how):
    assert collect_sorted_rows(
        lookup_join(skewed, table, ["key"], how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, table):
    size_bytes = Sized.measure(table).size
    for threshold, is_broadcast in [(size_bytes, True), (size_bytes - 1, False)]:
        conf = {
            BROADCAST_BYTES_CONF: str(threshold),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, conf):
            assert (
                "Broadcast" in get_executed_plan(lookup_join(skewed, table, ["key"]))
            ) == is_broadcast


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark, table):
    small_input = Sized.measure(
        create_df(spark, "key long", [(1,), (1,), (None,), (999,)])
    )
    with settings(spark, {BROADCAST_BYTES_CONF: str(small_input.size)}):
        joined_df = lookup_join(small_input, table, ["key"], "left")
    assert "LeftSemi" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (None, None),
        (1, -1),
        (1, -1),
        (999, None),
    ]


def test_salting_distributes_identical_rows_across_buckets(skewed):
    salting = Salting.of(skewed, ["key"])
    bucket_counts = collect_sorted_rows(
        salting.split(skewed).groupBy(*salting.keys).count()
    )
    assert max(count for *_, count in bucket_counts) < 9000 / 8
    assert {key for key, salt, _ in bucket_counts if salt} == {7, None}


def test_size_estimate_includes_string_bytes(spark):
    null_size, text_size = (
        Sized.measure(create_df(spark, "t string", [(t,)])).size
        for t in (None, "é" * 500)
    )
    assert text_size - null_size == 1000


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert split_count(ensure_parallelism(spark.range(100, numPartitions=1))) == min(
        parallelism, 8
    )


@pytest.fixture
def ticks():
    """Return sorted (key, tick, value) rows with mostly null values and one key spanning several partitions."""
    rng = random.Random(5)
    return [
        (key, tick, rng.randint(1, 9) if rng.random() < 0.01 else None)
        for key, size in [(None, 300), ("hot", 1500), ("one", 1), ("rest", 200)]
        for tick in sorted(rng.sample(range(-size, size), size))
    ]


def create_unordered_df(spark, rows):
    return create_df(spark, "key string, tick long, value long", rows[1::2] + rows[::2])


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_row_numbers_are_consecutive_across_partitions(spark, ticks):
    numbered_df = ordering.number_rows(
        create_unordered_df(spark, ticks), "n", ["tick"], ["key"]
    )
    expected = [
        (*row, n) for rows in group_by_key(ticks) for n, row in enumerate(rows, 1)
    ]
    assert collect_sorted_rows(numbered_df) == expected


def test_fill_forward_crosses_partitions_but_not_groups(spark, ticks):
    expected = []
    for rows in group_by_key(ticks):
        last_value = None
        for key, tick, value in rows:
            last_value = value or last_value
            expected.append((key, tick, last_value))
    filled_df = ordering.fill_forward(
        create_unordered_df(spark, ticks), "value", ["key"], ["tick"]
    )
    assert collect_sorted_rows(filled_df) == expected


def test_sum_preceding_spans_bucket_boundaries(spark, ticks):
    expected = [
        (*row, sum(tick for _, tick, _ in rows if row[1] - 3 <= tick < row[1]))
        for rows in group_by_key(ticks)
        for row in rows
    ]
    summed_df = ordering.sum_preceding(
        create_unordered_df(spark, ticks), F.col("tick"), 3, ["key"], sum="tick"
    )
    assert collect_sorted_rows(summed_df) == expected


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with patch.object(spark.conf, "get", {CHECKPOINT_DIR_CONF: str(tmp_path)}.get):
        materialized = materialize(spark.range(5), "numbers", total=F.sum("id"))
    scratch_dir = Path(materialized.folder.path)
    assert scratch_dir.is_relative_to(tmp_path)
    assert (materialized.count, materialized.measures, materialized.rows.count()) == (
        5,
        {"total": 10},
        5,
    )
    materialized.discard()
    assert not scratch_dir.exists()


def test_temporary_results_are_deleted_when_context_exits_with_error(spark):
    with pytest.raises(RuntimeError), temporary_results():
        inside = materialize(spark.range(0), "inside")
        raise RuntimeError("on purpose")
    outside = materialize(spark.range(0), "outside")
    assert [
        Path(materialized.folder.path).exists() for materialized in (inside, outside)
    ] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(spark, master):
    with (
        patch.object(spark.sparkContext, "master", master),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.conf, "get", return_value=None),
        pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF),
    ):
        create_scratch_dir(spark, "anything")


def test_large_array_is_exploded_across_partitions(spark):
    arrays_df = create_df(spark, "numbers array<int>", [(list(range(1000)),), ([7],)])
    exploded_df = explode_and_repartition(arrays_df, "numbers", "number")
    result = collect_sorted_rows(
        exploded_df.selectExpr("index", "number", "spark_partition_id()")
    )
    assert [row[:2] for row in result] == sorted([*enumerate(range(1000)), (0, 7)])
    assert len({partition_id for *_, partition_id in result}) > 3


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark):
    df = spark.range(15_000).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        num_buckets = Salting.of(df, ["key"]).ways
    assert collect_sorted_rows(df.select(num_buckets).distinct()) == [(1000,)]
