"""MinHash fingerprints and near-duplicate detection with LSH banding (Broder, 1997).

Null text is treated as empty, and all texts without words are considered equal. Texts of any length
are hashed in full, block by block. See ``shingles`` for the definition of a word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.classes import EDGE_SCHEMA, UnionFind, assign_class_ids
from tidings.llm.frames import content_hash, sanitise_text
from tidings.llm.shingles import shingle_hashes, shingle_set
from tidings.llm.tiles import compare_in_tiles, iter_tiles, expand_ranges
from tidings.llm.workers import Batches, apply_batch_udf
from tidings.operators.graphs import connected_components
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import Materialized, materialize

_SHINGLE_BATCH_SIZE = 512
_BLOCK_BYTES, _BLOCK_TEXTS = 4 * 1024 * 1024, 2048
# A word plus its separator takes at least two bytes, and each word starts one 8-byte shingle hash.
_SHINGLE_BYTES_PER_TEXT_BYTE = 4
_HASH_SHIFT_BITS = np.uint64(32)
_SIGNATURE_DTYPE = np.dtype(">u4")


@dataclass(frozen=True)
class MinHash:
    """MinHash signature parameters. Signatures are comparable only if all parameters match.

    The defaults give 25 bands of 5 values, so the probability that two texts share no band is 1 in
    20,000 at a Jaccard similarity of 0.8, and 1 in five billion at 0.9.
    """

    shingle_words: int = 5
    permutations: int = 128
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.band_rows <= self.permutations:
            raise ValueError(
                "a shingle needs a word, and a band from one value to all of them"
            )

    def signature(self, text: bytes) -> np.ndarray:
        """Return the minimum 32-bit shingle hash under each permutation.

        The permutations are multiply-add-shift hashes, a strongly universal family (Dietzfelbinger,
        1996). The shift preserves order, so it is applied only to the minima.
        """
        factors, addends = self._coefficients
        min_hashes = np.full(self.permutations, np.iinfo(np.uint64).max)
        for hashes in shingle_hashes(text, self.shingle_words):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = factors * (
                    hashes[start : start + _SHINGLE_BATCH_SIZE] >> _HASH_SHIFT_BITS
                )
                permuted += addends
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> _HASH_SHIFT_BITS).astype(_SIGNATURE_DTYPE)

    def bands(self, text: bytes) -> np.ndarray:
        """Return a 64-bit key for each band of the signature."""
        num_bands = self.permutations // self.band_rows
        bands = self.signature(text)[: num_bands * self.band_rows].reshape(
            num_bands, -1
        )
        keys = [
            xxh64_intdigest(band.tobytes(), band_index)
            for band_index, band in enumerate(bands)
        ]
        return np.array(keys, np.uint64).view(np.int64)

    @cached_property
    def _coefficients(self) -> np.ndarray:
        coefficients = [
            xxh64_intdigest(b"%d" % i, self.seed) for i in range(2 * self.permutations)
        ]
        return np.array(coefficients, np.uint64).reshape(2, -1, 1)


def fingerprints(*texts: Column | str, scheme: MinHash = MinHash()) -> Column:
    """Return the hex ``fingerprint`` of each text in a row and its ``likeness`` to the first text.

    ``likeness`` is the fraction of matching signature values, which estimates the Jaccard similarity
    of the shingles. Identical texts have the same fingerprint and are hashed once per batch.
    """

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        signatures = np.array(
            [scheme.signature(text) for text in encoded.dictionary.to_pylist()]
        )
        hex_signatures = pa.array(
            [values.astype(_SIGNATURE_DTYPE).tobytes().hex() for values in signatures]
        )
        codes = encoded.indices.to_numpy().reshape(len(columns), -1).T
        similarity = (signatures[codes] == signatures[codes[:, :1]]).mean(axis=2)
        results = pa.StructArray.from_arrays(
            [hex_signatures.take(codes.ravel()), similarity.ravel()],
            ["fingerprint", "likeness"],
        )
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, len(columns)), results
        )

    result_type = "array<struct<fingerprint: string, likeness: double>>"
    return apply_batch_udf(compute_fingerprints, result_type, *map(_as_bytes, texts))


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Two texts are connected if they share a band and the exact Jaccard similarity of their shingles
    is at least ``threshold``. Identical texts are processed once. Duplicate rows are preserved, null
    ids never represent a class, and empty input gives an empty result. Only ``doc_id`` and ``text``
    are read.

    Bucket sizes are not capped, but candidate pairs are never materialised. Texts transitively
    connected by shared bands form a group, and a group that fits in one tile is verified there. In an
    oversized group, each text is first verified against one leader, which connects near duplicates in
    linear time. Texts in a bucket are then compared only if they are still in different components.
    """
    texts = docs.select(
        "doc_id", _as_bytes("text"), content_hash("text").alias("digest")
    )

    def compute_bands(batch: pa.Array) -> pa.Array:
        return pa.array(map(scheme.bands, batch.to_pylist()), pa.list_(pa.int64()))

    bands = apply_batch_udf(compute_bands, "array<long>", F.col("text"))
    text_bytes = F.octet_length("text").alias("text_bytes")
    doc_bands = materialize(
        texts.select("doc_id", "digest", text_bytes, bands.alias("bands")), "bands"
    ).rows
    distinct_texts = doc_bands.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("text_bytes").alias("text_bytes"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    ).rows

    collisions = _find_band_collisions(nodes)
    candidate_nodes = _assign_candidate_groups(nodes, collisions)
    candidate_texts = _fetch_candidate_texts(texts, candidate_nodes)
    group_edges = _verify_groups(
        candidate_texts.rows, candidate_nodes, scheme.shingle_words, threshold
    )
    candidates = _build_candidates(
        candidate_texts.rows, candidate_nodes, scheme.shingle_words
    )
    leader_edges = materialize(
        _verify_candidates(_build_leader_buckets(candidates.rows), threshold), "links"
    ).rows
    remaining_edges = _verify_candidates(
        _build_unresolved_buckets(candidates.rows, leader_edges, collisions.partitions),
        threshold,
    )
    edges = group_edges.unionByName(leader_edges).unionByName(remaining_edges)
    classes = assign_class_ids(nodes.drop("text_bytes", "bands"), edges, "digest")
    collisions.discard()
    candidate_texts.discard()
    candidates.discard()
    doc_classes = lookup_join(
        doc_bands.select("doc_id", "digest"), classes, ["digest"], "left"
    )
    return doc_classes.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def _as_bytes(text: Column | str) -> Column:
    return sanitise_text(text).cast("binary").alias("text")


def _find_band_collisions(nodes: DataFrame) -> Materialized:
    """Return each ``node`` in a shared ``band``, with the band's minimum node as ``leader``."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = (
        members.groupBy("band")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    return materialize(
        lookup_join(members, materialize(shared_bands, "shared"), ["band"]),
        "collisions",
    )


def _assign_candidate_groups(nodes: DataFrame, collisions: Materialized) -> DataFrame:
    """Return each colliding ``node`` with its shared ``bands``, minimum ``leader`` and ``group``.

    Bands never span groups, so neither do edges. ``group`` is null for oversized groups, whose
    texts, including duplicates, might exceed one block.
    """
    edges = (
        collisions.rows.where("leader <> node")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )
    groups = connected_components(edges.coalesce(collisions.partitions))
    by_node = collisions.rows.groupBy("node").agg(
        F.min("leader").alias("leader"),
        F.bool_or(F.col("leader") == F.col("node")).alias("leads"),
        F.array_sort(F.collect_list("band")).alias("bands"),
    )
    candidate_nodes = materialize(
        by_node.join(groups, "node").join(nodes.drop("bands"), "node"), "wanted"
    ).rows
    load = F.col("copies") * _block_load(
        F.col("text_bytes").cast("long") * _SHINGLE_BYTES_PER_TEXT_BYTE
    )
    oversized = (
        candidate_nodes.groupBy("component")
        .agg((F.sum(load) > 1).alias("crowded"))
        .where("crowded")
    )
    oversized = materialize(oversized.coalesce(collisions.partitions), "crowded")
    group = F.when(F.col("crowded").isNull(), F.col("component"))
    return lookup_join(candidate_nodes, oversized, ["component"], "left").withColumn(
        "group", group
    )


def _fetch_candidate_texts(
    texts: DataFrame, candidate_nodes: DataFrame
) -> Materialized:
    """Fetch the ``digest``, ``text`` and ``group`` of each candidate node's first document.

    The join key is a short hash of the digest and id, which excludes duplicates with other ids.
    Duplicate rows and hash collisions are dropped later, when texts are matched to nodes on ``digest``.
    """
    keyed_texts = texts.select(
        F.xxhash64("digest", "doc_id").alias("key"), "digest", "text"
    )
    candidate_keys = candidate_nodes.select(
        F.xxhash64("digest", "first_id").alias("key"), "group"
    )
    return materialize(
        lookup_join(keyed_texts, candidate_keys, ["key"]).drop("key"), "picked"
    )


def _verify_groups(
    candidate_texts: DataFrame, candidate_nodes: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Find edges in groups that fit in one tile, matching nodes to their texts within the tile."""

    def find_edges(nodes: pa.Table, texts: pa.Table) -> pa.RecordBatch:
        node_texts = texts["text"].take(pc.index_in(nodes["id"], texts["id"]))
        group = nodes.append_column("shingles", _shingle_sets(node_texts, width))
        return _find_tile_edges(group, group, threshold)

    key_exprs = ["`group` AS bucket", "digest AS id"]
    probes = candidate_nodes.selectExpr(
        *key_exprs, "true AS probe", "node AS component", "bands"
    )
    members = candidate_texts.selectExpr(*key_exprs, "false AS probe", "text")
    rows = probes.unionByName(members, allowMissingColumns=True).where(
        "bucket IS NOT NULL"
    )
    # These groups are known to fit in one tile and must not be split into blocks.
    return _find_edges_in_tiles(rows, find_edges, load=F.lit(0))


def _build_candidates(
    candidate_texts: DataFrame, candidate_nodes: DataFrame, width: int
) -> Materialized:
    """Return each ``node`` in an oversized group with its ``shingles``, ``bands`` and ``leader``.

    ``load`` is also stored so that bucket sizes can be computed without shuffling the shingles.
    """
    is_oversized = F.col("group").isNull()
    shingled = (
        candidate_texts.where(is_oversized)
        .dropDuplicates(["digest"])
        .join(candidate_nodes.where(is_oversized), "digest")
        .withColumn(
            "shingles",
            apply_batch_udf(
                partial(_shingle_sets, width=width), "binary", F.col("text")
            ),
        )
        .withColumn("load", _block_load(F.octet_length("shingles")))
    )
    return materialize(
        shingled.select("node", "leader", "leads", "bands", "shingles", "load"),
        "candidates",
    )


def _shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> pa.Array:
    return pa.array(
        (shingle_set(text, width).tobytes() for text in texts.to_pylist()), pa.binary()
    )


def _block_load(shingle_bytes: Column) -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    return F.greatest(shingle_bytes / _BLOCK_BYTES, F.lit(1 / _BLOCK_TEXTS))


def _build_leader_buckets(candidates: DataFrame) -> DataFrame:
    """Build one bucket per leader, with the leader as the only probe and its followers as members."""
    common_exprs = ["node AS id", "node AS component", "bands", "shingles", "load"]
    leaders = candidates.where("leads").selectExpr(
        "node AS bucket", "true AS probe", *common_exprs
    )
    followers = candidates.where("leader <> node")
    return leaders.union(
        followers.selectExpr("leader AS bucket", "false AS probe", *common_exprs)
    )


def _build_unresolved_buckets(
    candidates: DataFrame, edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Build buckets for bands that still span multiple components after applying ``edges``.

    Texts in a band's largest component do not need to be probes. Bands with the same largest component
    share a bucket, so a group of near duplicates is shuffled once rather than once per band.
    """
    members = candidates.select("node", F.explode("bands").alias("band"))
    labelled = lookup_join(
        members, connected_components(edges), ["node"], "left"
    ).select("band", "node", F.coalesce("component", "node").alias("component"))
    unresolved_bands = (
        labelled.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
        .select("band", F.col("largest.component").alias("bucket"))
    )
    unresolved_bands = materialize(
        unresolved_bands.coalesce(num_partitions), "unsettled"
    )
    bucket_assignments = (
        lookup_join(labelled, unresolved_bands, ["band"]).drop("band").distinct()
    )
    bucket_assignments = materialize(
        bucket_assignments.coalesce(num_partitions), "places"
    )
    # A node has at most one bucket assignment per band, so this join has no hot keys.
    return bucket_assignments.rows.join(candidates, "node").selectExpr(
        "bucket",
        "explode(if(component = bucket, array(false), array(false, true))) AS probe",
        "node AS id",
        "component",
        "bands",
        "shingles",
        "load",
    )


def _verify_candidates(rows: DataFrame, threshold: float) -> DataFrame:
    return _find_edges_in_tiles(
        rows, partial(_find_tile_edges, threshold=threshold), F.col("load")
    )


def _find_edges_in_tiles(
    rows: DataFrame,
    find_edges: Callable[[pa.Table, pa.Table], pa.RecordBatch],
    load: Column,
) -> DataFrame:
    def compare(tiles: pa.Table) -> Batches:
        edges = [find_edges(probes, members) for probes, members in iter_tiles(tiles)]
        return [pa.concat_batches(edges)] if edges else []

    return compare_in_tiles(rows, compare, EDGE_SCHEMA, load)


def _find_tile_edges(
    probes: pa.Table, members: pa.Table, threshold: float
) -> pa.RecordBatch:
    """Find edges between components of probes and members that share a band and meet ``threshold``."""
    combined = pa.concat_tables([members, probes])
    bands = list(combined["bands"].to_numpy())
    shingles = [
        np.frombuffer(values, np.uint64) for values in combined["shingles"].to_pylist()
    ]
    band_index = _InvertedIndex(bands[: len(members)])
    shingle_index = _InvertedIndex(shingles[: len(members)])
    union_find = UnionFind(combined["component"].to_numpy())
    for probe in range(len(members), len(combined)):
        candidates = np.flatnonzero(band_index.overlaps(bands[probe]))
        candidates = candidates[union_find.roots(candidates) != union_find.roots(probe)]
        if len(candidates):
            intersection = shingle_index.overlaps(shingles[probe])[candidates]
            union = (
                shingle_index.sizes[candidates] + len(shingles[probe]) - intersection
            )
            matches = candidates[
                (union == 0) | (intersection / np.maximum(union, 1) >= threshold)
            ]
            union_find.link(matches, np.full(len(matches), probe))
    return union_find.links()


class _InvertedIndex:
    """An inverted index for computing the intersection size of a query set with each indexed set."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        values = np.concatenate(sets)
        order = np.argsort(values)
        self._values = values[order]
        self._owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def overlaps(self, values: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._values, values, "left")
        lengths = np.searchsorted(self._values, values, "right") - starts
        return np.bincount(
            self._owners[expand_ranges(starts, lengths)], minlength=len(self.sizes)
        )
