"""Codebooks for an inverted multi-index, and the order in which a query probes its cells."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_BLOCK_ROWS = 2_048


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:k]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(unique_points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in unique_points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Cells are centroid pairs, indexed in row-major order."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means independently on each half of the sample vectors."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, given by the nearest centroid for each half."""
        front, back = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the negated inner products of each query half with its codebook's centroids."""
        halves = np.array_split(query, 2)
        return [
            -(codebook @ half)
            for codebook, half in zip((self.front, self.back), halves)
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of their two centroids' summed :meth:`distances`.

        With both codebooks sorted by distance, a pair never precedes the previous pair in its
        row, so the heap needs at most one entry per row.
        """
        distances = self.distances(query)
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
