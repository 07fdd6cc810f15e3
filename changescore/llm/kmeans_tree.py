"""Hierarchical k-means tree over vectors, with best-bin-first leaf traversal."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 12
# Expected score margin of a node's best vector over its centroid, in standard deviations.
_REACH_FACTOR = 2.5


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from root 0. Leaves have no `children`.

    `reaches` holds each node's score margin: an estimate of how much higher its best vector can
    score than its centroid for a unit-norm query.
    """

    centroids: np.ndarray
    reaches: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, branching: int) -> Self:
        """Recursively split the sample with k-means until leaves have about `leaf_size` vectors."""
        rng = np.random.default_rng(0)
        node_rows, children = [np.arange(len(sample))], []
        while len(children) < len(node_rows):
            rows = node_rows[len(children)]
            n_clusters = min(branching, round(len(rows) / leaf_size))
            labels = (
                _kmeans(sample[rows], n_clusters, rng)
                if n_clusters > 1
                else np.zeros(len(rows))
            )
            clusters = [rows[labels == label] for label in np.unique(labels)]
            first_child = len(node_rows)
            node_rows += clusters if len(clusters) > 1 else []
            children.append(range(first_child, len(node_rows)))
        centroids = np.array([sample[rows].mean(axis=0) for rows in node_rows])
        margins = np.zeros(len(node_rows))
        for node, child_ids in reversed(list(enumerate(children))):
            points = centroids[child_ids] if child_ids else sample[node_rows[node]]
            stddev = math.sqrt(np.mean((points - centroids[node]) ** 2))
            margins[node] = _REACH_FACTOR * stddev + margins[child_ids].max(initial=0)
        return cls(centroids, margins, children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                nearest = _nearest_centroids(vectors[rows], self.centroids[child_ids])
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritized by estimated maximum inner product.

        Unexplored branches are held in a priority queue, so nodes are scored lazily as the caller
        consumes leaves.
        """
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centroids[child_slice] @ query
                    + query_norm * self.reaches[child_slice]
                )
                for score, child in zip(scores.tolist(), child_ids):
                    heapq.heappush(queue, (-score, child))
            else:
                yield node


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = rng.permutation(unique_points)[:n_clusters]
    for _ in range(_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
