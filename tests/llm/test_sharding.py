import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tidings.llm import sharding


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_hilbert_ranges_despite_skew(spark, both_join_ways):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            None,
            rng.choice(["en", "de", None]),
            f"s{doc_id % 9}",
            rng.randint(1, 90),
        )
        for doc_id in range(600)
    ]
    rows += [(doc_id, None, "en", "hot", 40) for doc_id in range(600, 900)]
    rows += [(None, None, None, None, None), rows[0], rows[0]]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS, rows), "shard")
    sharded = sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], 16, F.col("n_chars")
    )
    assignments = collect_sorted_rows(
        sharded, "shard", "slot", "curve_index", "doc_id", "n_chars", "rank"
    )
    assert Counter(row[3] for row in assignments) == Counter(row[0] for row in rows)
    sort_keys = [(row[2], row[3] or 0) for row in assignments]
    assert sort_keys == sorted(sort_keys) and {row[5] for row in assignments} == {
        "extra"
    }
    avg_size = sum(row[4] or 1 for row in assignments) / 16
    for shard in range(16):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row[4] or 1 for row in shard_rows) - avg_size) <= 90


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(32 * 32).selectExpr(
        "id AS doc_id", "exp(id % 32) AS x", "id DIV 32 AS y"
    )
    sharded = sharding.assign_shards(grid, ["x", "y"], 16, F.lit(1))
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    bounds = collect_sorted_rows(sharding.compute_shard_bounds(written, ["x", "y"]))
    assert [row[:2] for row in bounds] == [(shard, 64) for shard in range(16)]
    for column in (2, 3):
        assert (
            sum(row[column]["min"] <= 20 <= row[column]["max"] for row in bounds) == 4
        )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards_leaves_empty_shards(spark, count):
    docs = create_df(
        spark, DOCUMENTS, [(doc_id, "", "en", "web", 0) for doc_id in range(count)]
    )
    assignments = collect_sorted_rows(
        sharding.assign_shards(docs, ["lang"], 16, F.lit(1)), "shard", "slot"
    )
    assert len(set(assignments)) == count and all(slot == 0 for _, slot in assignments)
