"""Group texts into near-duplicate classes from the edges of a similarity graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.graphs import connected_components
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import Materialized, materialize

EDGE_SCHEMA = "a long, b long"


class UnionFind:
    """Union-find over the nodes of a single task. Reduces any number of input edges to a spanning
    forest, which has the same connectivity and fewer edges than nodes."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def roots(self, rows: np.ndarray | int) -> np.ndarray:
        """Return the root of each row (an index into the input nodes). Connected rows share a root."""
        return self._root[self._places[rows]]

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        a = self.roots(left_rows)
        b = self.roots(right_rows)
        while (disjoint := a != b).any():
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            a, b = self._root[a], self._root[b]

    def links(self) -> pa.RecordBatch:
        """Return an edge between each non-root node and the smallest node in its component."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return pa.record_batch(
            {"a": self._nodes[self._root[non_roots]], "b": self._nodes[non_roots]}
        )


def assign_class_ids(nodes: DataFrame, edges: DataFrame, key: str) -> Materialized:
    """Assign each ``key`` with duplicates a ``class_id``: the smallest document id in its component.

    For each ``node`` in ``edges``, ``nodes`` provides its ``key``, the ``first_id`` of its documents
    and its document count in ``copies``.
    """
    labelled = lookup_join(nodes, connected_components(edges), ["node"], "left")
    duplicates = labelled.where("component IS NOT NULL OR copies > 1").select(
        key, "first_id", F.coalesce("component", "node").alias("component")
    )
    members = materialize(duplicates, "members")
    class_ids = members.rows.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    class_ids = materialize(class_ids.coalesce(members.partitions), "names")
    return materialize(
        lookup_join(members.rows, class_ids, ["component"]).select(key, "class_id"),
        "classes",
    )
