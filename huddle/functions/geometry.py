"""Distance computations on a batch of points inside a task.

``points`` is always a width x n matrix with one contiguous row per coordinate, and ``centroids`` is k x width. A
*position* is a row index into ``centroids``. All results match summing the squared differences left to right, as the
SQL expressions do, so both implementations break ties identically.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PAIRS_PER_SLICE = 1 << 17
_SMALL_CENTROID_COUNT = 24
_MAX_WIDTH_TO_PRUNE = 8


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a width x n matrix, skipping null vectors."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
    )


def to_vectors(points: np.ndarray) -> pa.Array:
    """Convert a width x n matrix to an Arrow list array."""
    offsets = np.arange(points.shape[1] + 1, dtype=np.int32) * len(points)
    return pa.ListArray.from_arrays(offsets, points.T.ravel())


def iter_point_slices(n_points: int, n_centroids: int) -> Iterator[slice]:
    """Yield point slices small enough for their distance matrices to fit in the CPU cache."""
    step = max(16, _PAIRS_PER_SLICE // n_centroids)
    return (slice(start, start + step) for start in range(0, n_points, step))


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the k x n matrix of squared distances between centroids and points."""
    total = np.zeros((len(centroids), points.shape[1]))
    for point_coords, centroid_coords in zip(points, centroids.T):
        diff = point_coords - centroid_coords[:, None]
        total += np.square(diff, out=diff)
    return total


def assigned_squared_distances(
    points: np.ndarray, centroids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to its assigned centroid."""
    total = np.zeros(points.shape[1])
    for point_coords, centroid_coords in zip(points, centroids.T):
        diff = point_coords - centroid_coords.take(positions)
        total += np.square(diff, out=diff)
    return total


def argmin_with_tolerance(distances: np.ndarray, rtol: float = 0.0) -> np.ndarray:
    """Return the index of the first row within relative tolerance ``rtol`` of each column's minimum."""
    return (distances <= distances.min(axis=0) * (1 + rtol)).argmax(axis=0)


def nearest(points: np.ndarray, centroids: np.ndarray, rtol: float = 0.0) -> np.ndarray:
    """Return the position of each point's nearest centroid. Ties within relative tolerance ``rtol`` go to the first.

    With many centroids in few dimensions, the batch is recursively split along its longest axis, and centroids that
    cannot be nearest to any point in a subset's bounding box are pruned (Kanungo et al., 2002).
    """
    width, count = points.shape
    if (
        len(centroids) <= _SMALL_CENTROID_COUNT
        or width > _MAX_WIDTH_TO_PRUNE
        or count * len(centroids) <= _PAIRS_PER_SLICE
    ):
        return _find_nearest_brute_force(points, centroids, rtol)
    low, high = points.min(axis=1), points.max(axis=1)
    candidates = _candidate_centroids(low, high, centroids, rtol)
    axis = (high - low).argmax()
    upper_mask = points[axis] > low[axis] / 2 + high[axis] / 2
    if (
        count * len(candidates) <= _PAIRS_PER_SLICE
        or upper_mask.all()
        or not upper_mask.any()
    ):
        return candidates[
            _find_nearest_brute_force(points, centroids[candidates], rtol)
        ]
    positions = np.empty(count, np.intp)
    for indices in (np.flatnonzero(upper_mask), np.flatnonzero(~upper_mask)):
        positions[indices] = nearest(
            points.take(indices, axis=1), centroids[candidates], rtol
        )
    return candidates[positions]


def locate(
    points: np.ndarray, centroids: np.ndarray, rtol: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each point's nearest centroid and the squared distance to it."""
    positions = nearest(points, centroids, rtol)
    return positions, assigned_squared_distances(points, centroids, positions)


def sums_by_position(
    rows: np.ndarray | list[np.ndarray], positions: np.ndarray, size: int
) -> np.ndarray:
    """Sum each row of per-point values grouped by position, returning a size x len(rows) matrix."""
    return np.column_stack([np.bincount(positions, values, size) for values in rows])


def _candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray, rtol: float
) -> np.ndarray:
    """Return candidate positions, pruning centroids clearly farther than the most central one from every box corner."""
    max_distances = np.square(np.maximum(centroids - low, high - centroids)).sum(axis=1)
    reference = centroids[max_distances.argmin()]
    best_corner = np.where(centroids > reference, high, low)
    excess = np.square(best_corner - centroids).sum(axis=1) - np.square(
        best_corner - reference
    ).sum(axis=1)
    return np.flatnonzero(~(excess > (rtol + 1e-12) * max_distances))


def _find_nearest_brute_force(
    points: np.ndarray, centroids: np.ndarray, rtol: float
) -> np.ndarray:
    """Rank centroids with a matrix product, recomputing distances where rounding error could change the result."""
    positions = np.zeros(points.shape[1], np.intp)
    if len(centroids) == 1:
        return positions
    margin = rtol + 16 * (len(points) + 2) * np.finfo(np.float64).eps
    centroid_indices = np.arange(
        len(centroids), dtype=np.min_scalar_type(len(centroids))
    )[:, None]
    scaled_centroids = -2 * centroids
    squared_norms = np.square(centroids).sum(axis=1)[:, None]
    for chunk in iter_point_slices(points.shape[1], len(centroids)):
        batch = points[:, chunk]
        scores = scaled_centroids @ batch
        scores += squared_norms
        min_scores = scores.min(axis=0)
        threshold = min_scores + margin * (
            min_scores + 2 * np.einsum("ij,ij->j", batch, batch) + 1e-290
        )
        is_close = (scores <= threshold).view(np.uint8)
        batch_positions = (is_close * centroid_indices).max(axis=0)
        ties = np.flatnonzero(is_close.sum(axis=0, dtype=centroid_indices.dtype) != 1)
        if len(ties):
            batch_positions[ties] = argmin_with_tolerance(
                pairwise_squared_distances(batch[:, ties], centroids), rtol
            )
        positions[chunk] = batch_positions
    return positions
