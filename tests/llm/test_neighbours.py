import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tidings.llm import neighbours
from tidings.llm.kmeans_tree import KMeansTree
from tidings.llm.neighbours import TreeIndex, nearest_neighbours

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def table(spark, rows):
    return create_df(spark, "vec_id long, embedding array<float>", rows)


def generate_clustered_vectors(count, dimension=16):
    """Generate vectors with varying norms, clustered around 40 centroids."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, dimension))[rng.integers(40, size=count)]
    vectors += rng.normal(scale=0.4, size=vectors.shape)
    return (
        (vectors * rng.uniform(0.5, 1.5, (count, 1))).astype(np.float32).astype(float)
    )


def brute_force_neighbours(vectors, queries, k):
    results = []
    for query in queries:
        scores = (vectors * vectors[query]).cumsum(axis=1)[:, -1]
        ranked = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ]
        results += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(ranked[:k], start=1)
        ]
    return results


def test_tree_traversal_visits_every_leaf_once():
    vectors = generate_clustered_vectors(2000)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20)
    assert sorted(tree.best_bins_first(vectors[0])) == list(range(tree.leaves))
    assert np.bincount(tree.leaf_of(vectors)).max() <= 20


def test_calibration_meets_recall_target_with_subset_of_leaves(spark):
    vectors = generate_clustered_vectors(6000)
    embeddings = table(spark, enumerate(vectors.tolist()))
    queries = embeddings.where("vec_id % 20 = 0")
    index = TreeIndex.build(embeddings, sample_size=2000, leaf_size=16)
    assert index.leaf_sizes.sum() == len(vectors)
    calibration = index.calibrate(queries, 20, recall=0.95, sample_size=100)
    assert calibration.recall >= 0.95 and calibration.visits < len(index.leaf_sizes) / 4
    actual = collect_sorted_rows(
        index.search(queries, 20, calibration.visits), "query_id", "vec_id", "score"
    )
    expected = {
        (query, row, score)
        for query, _, row, score in brute_force_neighbours(
            vectors, range(0, 6000, 20), 20
        )
    }
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_tiled_search_of_all_leaves_is_exact_on_skewed_data(spark, monkeypatch):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = 2 * vectors[1]
    monkeypatch.setattr(neighbours, "_BLOCK_VECTORS", 64)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 16)
    embeddings = table(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(embeddings, leaf_size=16)
    actual = index.search(
        embeddings.where("vec_id % 10 = 0"), 20, len(index.leaf_sizes)
    )
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == brute_force_neighbours(
        vectors, range(0, 600, 10), 20
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [3.0, -1.0]),
    ]
    embeddings = table(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    embeddings = with_conflicting_columns(embeddings, "score", "vector")
    actual = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -2.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 2.0])]], ids=["no vector", "one vector"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_sorted_rows(
            nearest_neighbours(table(spark, rows), table(spark, rows), 20)
        )
        == []
    )
