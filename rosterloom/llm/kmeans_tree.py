"""A hierarchical k-means tree with best-bin-first traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data"
(TPAMI 2014). Vectors and centroids are L2-normalized, so cosine similarity is their dot product.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10

# Keeps distance ratios finite when a query coincides with a centroid.
_MIN_DISTANCE = 1e-9


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered in breadth-first order. A leaf has no ``children``."""

    centroids: np.ndarray
    children: tuple[range, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Split nodes until each leaf has at most ``leaf_size`` vectors, or only identical ones."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            child_centroids = _fit_centroids(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            children.append(
                range(len(centroids), len(centroids) + len(child_centroids))
            )
            if len(child_centroids):
                assignments = (vectors @ child_centroids.T).argmax(axis=1)
                centroids.extend(child_centroids)
                queue.extend(
                    vectors[assignments == cluster]
                    for cluster in range(len(child_centroids))
                )
        return cls(np.array(centroids), tuple(children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nodes[rows] = children.start + self._nearness(
                    vectors[rows], children
                ).argmax(axis=1)
                stack += [
                    (child, rows[nodes[rows] == child])
                    for child in np.unique(nodes[rows])
                ]
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield all leaves, starting each descent from the nearest unexplored branch.

        Each leaf is paired with a distance ratio: the distance to that branch divided by the
        distance to the nearest previously visited leaf. The ratio is zero for the first leaf.
        """
        heap, best_distance = [(1.0, 0)], np.inf
        while heap:
            distance, node = heapq.heappop(heap)
            distance_ratio = distance / best_distance
            while children := self.children[node]:
                distances = 1 + _MIN_DISTANCE - self._nearness(query, children)
                (distance, node), *unexplored = sorted(
                    zip(distances.tolist(), children)
                )
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            best_distance = min(best_distance, distance)
            yield node, distance_ratio

    def _nearness(self, vectors: np.ndarray, nodes: range) -> np.ndarray:
        return vectors @ self.centroids[nodes.start : nodes.stop].T


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows are unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fit_centroids(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return centroids of up to ``n_clusters`` non-empty clusters, or none if fewer than two."""
    if n_clusters < 2:
        return vectors[:0]
    # Use k-means++ seeding so that duplicates of a vector get a single centroid.
    centroids = vectors[rng.integers(len(vectors), size=1)]
    while len(centroids) < n_clusters:
        distances = np.maximum(1 - 1e-12 - (vectors @ centroids.T).max(axis=1), 0)
        if not distances.any():
            break
        centroids = np.vstack(
            [centroids, rng.choice(vectors, p=distances / distances.sum())]
        )
    for _ in range(_LLOYD_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        centroids = l2_normalize(
            (np.unique(assignments)[:, None] == assignments) @ vectors
        )
    non_empty = np.unique((vectors @ centroids.T).argmax(axis=1))
    return centroids[non_empty] if len(non_empty) > 1 else vectors[:0]
