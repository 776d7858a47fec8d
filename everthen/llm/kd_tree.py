"""A k-d tree with batched range queries for incremental nearest neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 128
_ROUNDING_TOLERANCE = 1e-9


class KdTree:
    """A k-d tree node with a bounding box. Internal nodes split at the median of their widest dimension."""

    def __init__(
        self, points: np.ndarray, point_indices: np.ndarray | None = None
    ) -> None:
        point_indices = (
            np.arange(len(points)) if point_indices is None else point_indices
        )
        self._low = points.min(axis=0)
        self._high = points.max(axis=0)
        self._halves = []
        self._leaf = (points, point_indices)
        if len(points) > _LEAF_SIZE:
            order = np.argsort(
                points[:, np.argmax(self._high - self._low)], kind="stable"
            )
            self._halves = [
                KdTree(points[half], point_indices[half])
                for half in np.array_split(order, 2)
            ]
            self._leaf = None

    def between(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        min_sq_dist: np.ndarray,
        max_sq_dist: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the query and point indices whose squared distance is in `(min_sq_dist, max_sq_dist]`.

        Args:
            query_indices: indices of the active queries. Both distance bounds have a value for every row of `queries`.
        """
        active_queries = queries[query_indices]
        box_offsets = active_queries - np.clip(active_queries, self._low, self._high)
        query_indices = query_indices[
            np.einsum("ij,ij->i", box_offsets, box_offsets)
            <= max_sq_dist[query_indices] + _ROUNDING_TOLERANCE
        ]
        if not len(query_indices):
            return
        for child in self._halves:
            yield from child.between(queries, query_indices, min_sq_dist, max_sq_dist)
        if self._leaf:
            points, point_indices = self._leaf
            distances = squared_distances(queries[query_indices], points)
            rows, cols = np.nonzero(
                (distances > min_sq_dist[query_indices, None])
                & (distances <= max_sq_dist[query_indices, None])
            )
            yield query_indices[rows], point_indices[cols]


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    distances = -2 * queries @ points.T
    distances += np.einsum("ij,ij->i", queries, queries)[:, None]
    distances += np.einsum("ij,ij->i", points, points)
    return distances
