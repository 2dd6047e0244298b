"""Geometry helpers for a Voronoi kNN join on inner products.

An extra coordinate maps all data vectors onto a sphere, and each query is normalised onto the sphere's equator. A
higher inner product then means a shorter distance (Bachrach et al., RecSys 2014), so the triangle inequality gives
bounds. Distances are only used to select candidates; scores are always exact integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txscore.llm.arrays import flatten_lists, list_sizes

NO_SCORE = np.iinfo(np.int64).min
# Well above the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantizedVectorSpace:
    """The space of integer vectors with ``dimension`` components and a norm of at most ``radius``."""

    dimension: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a matrix with one zero-padded row per vector."""
        rows = np.zeros((len(vectors), self.dimension), np.int64)
        rows[np.arange(self.dimension) < list_sizes(vectors)[:, None]] = flatten_lists(
            vectors
        )
        return rows

    def data_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            (vectors / _lengths(vectors)[:, None], np.zeros(len(vectors)))
        )

    def distances_at(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's score to a distance. A zero query gets the maximum, since all data points tie."""
        cosines = np.where(
            queries.any(axis=1), scores / (_lengths(queries) * self.radius), -1
        )
        return _chord_distances(cosines)

    def scores(self, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Compute pairwise inner products. Doubles are much faster, and exact as long as no sum can exceed 2^53."""
        dtype = np.float64 if self.radius**2 < 2**52 else np.int64
        return (queries.astype(dtype) @ data.astype(dtype).T).astype(np.int64)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return _chord_distances(points @ pivots.T)


def order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily so that each is followed by its nearest unvisited neighbour."""
    order, unvisited = [0], np.ones(len(pivots), bool)
    for _ in range(len(pivots) - 1):
        unvisited[order[-1]] = False
        order.append(
            int(np.where(unvisited, pivots @ pivots[order[-1]], -np.inf).argmax())
        )
    return pivots[order]


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest score, or ``NO_SCORE`` if it has fewer than ``k`` scores."""
    return (
        np.partition(scores, -k, axis=1)[:, -k]
        if scores.shape[1] >= k
        else np.full(len(scores), NO_SCORE)
    )


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(2 - 2 * np.clip(cosines, -1, 1))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)
