"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 15
# Expected margin, in standard deviations, by which a node's best leaf outscores the node's centroid.
_EXPLORATION_FACTOR = 2.0


@dataclass(frozen=True)
class Node:
    """An internal node. Each child is a node or a leaf id; leaves are numbered from left to right."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list["Node | int"]


@dataclass(frozen=True)
class KMeansTree:
    root: Node
    leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively split the sample with k-means into clusters of up to ``leaf_size`` vectors."""
        rng = np.random.default_rng(seed)
        leaf_centroids: list[np.ndarray] = []

        def build_subtree(points: np.ndarray) -> Node:
            centroids = _k_means(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            labels = _nearest_centroids(points, centroids)
            children, spreads = [], []
            for label, centroid in enumerate(centroids):
                cluster = points[labels == label]
                first_leaf = len(leaf_centroids)
                if leaf_size < len(cluster) < len(points):
                    children.append(build_subtree(cluster))
                else:
                    children.append(first_leaf)
                    leaf_centroids.append(centroid)
                spreads.append(
                    np.sqrt(
                        np.mean((np.array(leaf_centroids[first_leaf:]) - centroid) ** 2)
                    )
                )
            return Node(centroids, np.array(spreads), children)

        return cls(build_subtree(np.unique(sample, axis=0)), len(leaf_centroids))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every node."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            labels = _nearest_centroids(vectors[indices], node.centres)
            for label in np.unique(labels):
                child = node.children[label]
                child_indices = indices[labels == label]
                if isinstance(child, Node):
                    stack.append((child, child_indices))
                else:
                    leaf_ids[child_indices] = child
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, visiting the branch with the highest estimated inner product first."""
        exploration_scale = _EXPLORATION_FACTOR * np.linalg.norm(query)
        queue: list[tuple[float, int, Node | int]] = [(0.0, 0, self.root)]
        insertion_order = 0
        while queue:
            branch = heapq.heappop(queue)[2]
            if not isinstance(branch, Node):
                yield branch
                continue
            scores = branch.centres @ query + exploration_scale * branch.spreads
            for score, child in zip(scores.tolist(), branch.children):
                insertion_order += 1
                heapq.heappush(queue, (-score, insertion_order, child))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        new_centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids
