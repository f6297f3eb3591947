"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised with separate codebooks, and a cell is a
pair of centroids. ``k`` centroids per codebook give ``k * k`` cells, which a query can probe in
order of distance without scoring them all.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROW_BATCH_SIZE = 2048
_KMEANS_ITERATIONS = 15
_LOOKAHEAD_STDDEVS = 2.0


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


class Codebook(NamedTuple):
    """Centroids and each cluster's isotropic standard deviation."""

    centroids: np.ndarray
    deviations: np.ndarray

    def distances(self, subvector: np.ndarray) -> np.ndarray:
        """Return the negated estimate of the best inner product in each cluster.

        High-norm vectors are quantised coarsely, and often have a large inner product even when
        their centroid does not. The standard deviation term ranks their clusters earlier.
        """
        return -(
            self.centroids @ subvector
            + _LOOKAHEAD_STDDEVS * np.linalg.norm(subvector) * self.deviations
        )


def _k_means(points: np.ndarray, num_centroids: int) -> Codebook:
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    # Count the origin as an extra point, so that singleton clusters have a nonzero deviation.
    squared_errors = np.bincount(
        labels, ((points - centroids[labels]) ** 2).sum(axis=1), len(centroids)
    )
    squared_errors += (centroids**2).sum(axis=1)
    return Codebook(
        centroids, np.sqrt(squared_errors / (sizes + 1) / max(points.shape[1], 1))
    )


@dataclass(frozen=True)
class Codebooks:
    first: Codebook
    second: Codebook

    @classmethod
    def train(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *[
                _k_means(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            ]
        )

    @property
    def dimension(self) -> int:
        return self.first.centroids.shape[1] + self.second.centroids.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first.centroids) * len(self.second.centroids)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_subvectors(vectors)
        row = _nearest_centroids(first, self.first.centroids)
        column = _nearest_centroids(second, self.second.centroids)
        return row * len(self.second.centroids) + column

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, ordered by the summed distance of their centroids to the query subvectors.

        With both codebooks sorted by distance, a pair can come next only after its predecessor,
        so the heap holds just the search frontier.
        """
        first, second = _split_subvectors(query)
        distances = [self.first.distances(first), self.second.distances(second)]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))
