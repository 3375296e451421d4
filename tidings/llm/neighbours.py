"""Approximate nearest neighbour search by inner product, with empirically calibrated recall.

The tree is fitted on a bounded sample and broadcast. Each vector is assigned to a leaf, and adjacent
leaves are grouped into buckets. Queries traverse the tree map-side and are shuffled only to the
buckets of the leaves they visit.

Vectors are excluded if they are null or zero, contain a null or non-finite value, lack an id, or do
not have the most common dimension. Duplicate ids are deduplicated by keeping the minimum vector.
Only ``vec_id`` and ``embedding`` are read. Empty vector or query input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.kmeans_tree import KMeansTree
from tidings.llm.tiles import compare_in_tiles, iter_tiles
from tidings.llm.workers import (
    Batches,
    apply_batch_udf,
    map_batches,
    sum_sparse_entries,
)
from tidings.scaling.ordering import top_per_group
from tidings.scaling.scratch import materialize

# Maximum scalar elements per sample and per block of vectors or queries, regardless of dimension.
_SAMPLE_NUMBERS, _BLOCK_NUMBERS = 1 << 23, 1 << 20
_BLOCK_VECTORS, _BLOCK_QUERIES = 16_384, 1024
_QUERY_BATCH_SIZE = 128
_CONFIDENCE_Z_SCORE = 2.0
_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query and the resulting recall against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the indexed ``vectors``, each with its ``id`` and ``leaf``."""

    vectors: DataFrame
    dimension: int
    tree: Broadcast
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 100_000,
        branching: int = 16,
        leaf_size: int = 64,
    ) -> "TreeIndex":
        """Fit the tree on at most ``sample_size`` vectors and 64 MiB, and index all vectors.

        ``leaf_size`` counts sampled vectors, so the sample size bounds the size of the tree.
        """
        if branching < 2 or min(sample_size, leaf_size) < 1:
            raise ValueError(
                "need two branches, and a vector per leaf and in the sample"
            )
        valid = materialize(_get_valid_vectors(embeddings), "vectors")
        dimension = valid.rows.agg(F.mode(F.size("vector"), True)).first()[0] or 1
        vectors = valid.rows.where(F.size("vector") == dimension)
        sample_table = _sample(
            vectors, min(sample_size, _SAMPLE_NUMBERS // dimension)
        ).toArrow()
        sample = (
            _to_matrix(sample_table["vector"])
            if len(sample_table)
            else np.zeros((1, dimension))
        )
        fitted = KMeansTree.fit(sample, branching, leaf_size)
        tree = embeddings.sparkSession.sparkContext.broadcast(fitted)

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaf_of(_to_matrix(batch)))

        indexed = vectors.withColumn(
            "leaf", apply_batch_udf(assign_leaves, "int", F.col("vector"))
        )
        indexed = materialize(indexed, "index").rows
        valid.discard()
        sizes = sum_sparse_entries(
            indexed.selectExpr("leaf AS cell", "1 AS value"), (fitted.leaves,)
        )
        return cls(indexed, dimension, tree, sizes.astype(np.int64))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top k matches per ``query_id``, with ``rank``, ``vec_id``, ``score`` and ``leaf``.

        Each query visits ``visits`` leaves, continuing until they hold k vectors plus one to allow for
        a self-match, which is always excluded by id. Scores are exact, in double precision, and ties
        go to the smaller id. Visiting all leaves is equivalent to brute-force search.
        """
        if k < 1:
            raise ValueError("k must be positive")
        block_size = min(_BLOCK_VECTORS, max(_BLOCK_NUMBERS // self.dimension, 1))
        tree, sizes = self.tree, self.leaf_sizes
        buckets = _assign_leaf_buckets(sizes, block_size)

        def route_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                    query_leaves = [
                        _select_leaves(tree.value, sizes, q, visits, k)
                        for q in _to_matrix(chunk["vector"])
                    ]
                    yield _route_queries(chunk, query_leaves, buckets)

        def search_tiles(tiles: pa.Table) -> Batches:
            for probes, members in iter_tiles(tiles):
                yield from _top_k_in_tile(probes, members, k)

        valid_queries = self._queries(queries)
        routed = map_batches(
            valid_queries,
            route_batches,
            f"{valid_queries.schema.toDDL()}, bucket int, leaves array<int>",
        )
        bucket = apply_batch_udf(
            lambda leaf: pa.array(buckets[leaf.to_numpy()]), "int", F.col("leaf")
        )
        members = self.vectors.select(
            "id", "vector", bucket, F.array("leaf"), F.lit(False)
        )
        rows = (
            materialize(routed, "routes")
            .rows.withColumn("probe", F.lit(True))
            .union(members)
        )
        load = F.when(F.col("probe"), 1 / min(block_size, _BLOCK_QUERIES)).otherwise(
            1 / block_size
        )
        matches = compare_in_tiles(rows, search_tiles, _MATCH_SCHEMA, load)
        top_k = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score", "leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 500
    ) -> Calibration:
        """Find the fewest leaf visits that reach ``recall`` with a margin of two standard errors.

        Ground truth comes from a brute-force search of sampled queries against all vectors. A true
        neighbour is found once its leaf is visited, so one traversal per query gives the recall for
        every visit count.
        """
        tree = self.tree.value
        count = min(sample_size, _SAMPLE_NUMBERS // self.dimension)
        sample = materialize(_sample(self._queries(queries), count), "sample").rows
        ground_truth = self.search(sample.toDF("vec_id", "embedding"), k, tree.leaves)
        true_leaves = ground_truth.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_list("leaf").alias("in")
        )
        cases = sample.join(true_leaves, "id").toArrow()
        if not len(cases):
            return Calibration(1, 1.0)
        recalls = np.empty((len(cases), tree.leaves))
        for row, (query, leaves) in enumerate(
            zip(_to_matrix(cases["vector"]), cases["in"].to_numpy())
        ):
            hits = np.bincount(leaves, minlength=tree.leaves)[
                list(tree.best_bins_first(query))
            ]
            recalls[row] = hits.cumsum() / len(leaves)
        lower_bounds = recalls.mean(axis=0) - _CONFIDENCE_Z_SCORE * recalls.std(
            axis=0
        ) / np.sqrt(len(cases))
        cutoff = int(np.argmax(lower_bounds >= min(recall, 1)))
        return Calibration(cutoff + 1, float(recalls[:, cutoff].mean()))

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _get_valid_vectors(queries).where(F.size("vector") == self.dimension)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index. Return ``query_id``, ``rank``, ``vec_id`` and ``score``,
    plus the constant columns ``leaf_visits`` and ``calibrated_recall``."""
    index = TreeIndex.build(embeddings)
    calibration = index.calibrate(queries, k, recall)
    matches = index.search(queries, k, calibration.visits).drop("leaf")
    return matches.withColumns(
        {
            "leaf_visits": F.lit(calibration.visits),
            "calibrated_recall": F.lit(calibration.recall),
        }
    )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return (
        embeddings.where(is_valid & F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _sample(vectors: DataFrame, count: int) -> DataFrame:
    """Sample the ``count`` vectors with the lowest id hashes, filtering out high hashes before sorting."""
    unit_hash = F.pmod(F.xxhash64("id"), 1 << 53) / (1 << 53)
    fraction = (2 * count + 100) / max(vectors.count(), 1)
    return vectors.where(unit_hash < fraction).orderBy(unit_hash, "id").limit(count)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_leaf_buckets(leaf_sizes: np.ndarray, block_size: int) -> np.ndarray:
    """Pack adjacent leaves into buckets of up to ``block_size`` vectors; oversized leaves get their own."""
    buckets = np.empty(len(leaf_sizes), np.int32)
    bucket = 0
    bucket_size = 0
    for leaf, size in enumerate(leaf_sizes):
        if bucket_size + size > block_size:
            bucket, bucket_size = bucket + 1, 0
        buckets[leaf], bucket_size = bucket, bucket_size + size
    return buckets


def _select_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray, visits: int, k: int
) -> list[int]:
    leaves, num_candidates = [], 0
    for leaf in tree.best_bins_first(query):
        leaves.append(leaf)
        num_candidates += leaf_sizes[leaf]
        if len(leaves) >= visits and num_candidates > k:
            break
    return sorted(leaves)


def _route_queries(
    queries: pa.RecordBatch, query_leaves: list[list[int]], buckets: np.ndarray
) -> pa.RecordBatch:
    """Return one row per query and bucket, listing the leaves to visit in that bucket."""
    leaves = np.concatenate(query_leaves).astype(np.int32)
    query_idx = np.repeat(
        np.arange(len(query_leaves)), [len(visited) for visited in query_leaves]
    )
    starts = np.flatnonzero(np.r_[1, np.diff(query_idx) | np.diff(buckets[leaves])])
    return (
        queries.take(query_idx[starts])
        .append_column("bucket", pa.array(buckets[leaves[starts]]))
        .append_column(
            "leaves", pa.ListArray.from_arrays(np.r_[starts, len(leaves)], leaves)
        )
    )


def _top_k_in_tile(probes: pa.Table, members: pa.Table, k: int) -> Batches:
    ids = members["id"].to_numpy()
    vectors = _to_matrix(members["vector"])
    leaves = pc.list_flatten(members["leaves"]).to_numpy()
    keep_idx = _limit_duplicates(vectors, k + 1)
    keep_idx = keep_idx[np.argsort(leaves[keep_idx], kind="stable")]
    ids = ids[keep_idx]
    vectors = vectors[keep_idx]
    leaves = leaves[keep_idx]
    for start in range(0, len(probes), _QUERY_BATCH_SIZE):
        chunk = probes.slice(start, _QUERY_BATCH_SIZE)
        query_ids = chunk["id"].to_numpy()
        queries = _to_matrix(chunk["vector"])
        scores = _leaf_scores(
            queries, chunk["leaves"].combine_chunks(), vectors, leaves
        )
        scores[query_ids[:, None] == ids] = -np.inf
        query_idx, member_idx = _top_k_candidates(scores, queries, vectors, k)
        exact_scores = np.zeros(len(query_idx))
        for query_components, member_components in zip(queries.T, vectors.T):
            exact_scores += query_components[query_idx] * member_components[member_idx]
        order = np.lexsort((ids[member_idx], -exact_scores, query_idx))
        top_k = order[_rank_within_group(query_idx[order]) < k]
        columns = [
            query_ids[query_idx[top_k]],
            ids[member_idx[top_k]],
            leaves[member_idx[top_k]],
            exact_scores[top_k],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "leaf", "score"])


def _leaf_scores(
    queries: np.ndarray, visited: pa.ListArray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute inner products with the vectors in each query's visited leaves; all others score -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    visited_leaves = pc.list_flatten(visited).to_numpy()
    order = np.argsort(visited_leaves, kind="stable")
    query_idx = np.repeat(
        np.arange(len(queries)), pc.list_value_length(visited).to_numpy()
    )[order]
    leaf_ids, group_starts = np.unique(visited_leaves[order], return_index=True)
    starts = np.searchsorted(leaves, leaf_ids)
    ends = np.searchsorted(leaves, leaf_ids, "right")
    for rows, start, end in zip(np.split(query_idx, group_starts[1:]), starts, ends):
        scores[rows, start:end] = queries[rows] @ vectors[start:end].T
    return scores


def _top_k_candidates(
    scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector) index pairs that reach the query's k-th best score, up to rounding error.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The caller
    therefore rescores these candidates term by term.
    """
    kth = max(scores.shape[1] - k, 0)
    error = np.abs(queries).sum(axis=1) * np.abs(vectors).max() * np.finfo(float).eps
    threshold = np.partition(scores, kth, axis=1)[:, kth] - 4 * queries.shape[1] * error
    return np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))


def _limit_duplicates(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return indices of the first ``count`` copies of each vector; later copies always lose the tie-break."""
    as_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    return order[_rank_within_group(group_ids[order]) < count]


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
