"""Exact bounding-box pruning of distance computations for low-dimensional points (based on Kanungo et al., 2002).

A batch is sorted along a space-filling curve and split into tiles of consecutive points. Most tiles' bounding boxes
fall within one cluster, so their points can be assigned in bulk. The sort order only affects performance.
"""

from __future__ import annotations

import numpy as np

from huddle.functions.geometry import pairwise_squared_distances, nearest

TILE_SIZE = 64
MAX_TILED_WIDTH = 6
MAX_TILED_CENTROIDS = 128


def spatial_order(points: np.ndarray) -> np.ndarray:
    """Return the point indices in Z-order. The grid is scaled by quantiles to be robust to outliers."""
    width, count = points.shape
    half_bits = min(10, 31 // width)
    low, median, high = np.quantile(
        points[:, :: max(1, count // 512)], [0.02, 0.5, 0.98], axis=1, method="nearest"
    )
    cell_size = max((high / 2 - low / 2).max(), 1e-150) / 2 ** (1.3 * half_bits)
    grid_offset = 2 ** (2 * half_bits - 1)
    half_words = np.arange(2**half_bits)
    interleave_table = sum(
        ((half_words >> bit) & 1) << (bit * width) for bit in range(half_bits)
    )
    morton_codes = np.zeros(count, np.int64)
    for axis, values in enumerate(points):
        cells = np.clip(
            (values - median[axis]) / cell_size + grid_offset, 0, 2 * grid_offset - 1
        ).astype(np.int64)
        morton_codes |= (interleave_table << axis).take(cells & half_words[-1])
        morton_codes |= (interleave_table << (axis + half_bits * width)).take(
            cells >> half_bits
        )
    return morton_codes.argsort()


def should_tile(points: np.ndarray, centroids: np.ndarray) -> bool:
    """Check whether tiling is likely to be faster: few dimensions and many more tiles than centroids."""
    width, count = points.shape
    return width <= MAX_TILED_WIDTH and len(centroids) <= min(
        MAX_TILED_CENTROIDS, count // (4 * TILE_SIZE)
    )


class Tiles:
    """A width x n point matrix split into fixed-size tiles with bounding boxes. Only the last tile can be partial."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.starts = np.arange(0, points.shape[1], TILE_SIZE)
        low, high = (
            ufunc.reduceat(points, self.starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        self._centres = low / 2 + high / 2
        self._sides = 2 * np.maximum(high - self._centres, self._centres - low)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point values by tile along the last axis."""
        return np.add.reduceat(values, self.starts, axis=-1)

    def per_point(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-tile value for every point in the tile."""
        return values.repeat(TILE_SIZE, axis=-1)[..., : self.points.shape[1]]

    def rows_of(self, selected_tiles: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the selected tiles."""
        indices = (self.starts[selected_tiles, None] + np.arange(TILE_SIZE)).ravel()
        return indices[indices < self.points.shape[1]]

    def owners(self, centroids: np.ndarray, rtol: float = 0.0) -> np.ndarray:
        """Return the position of the centroid that is nearest throughout each tile's box, or -1 if ambiguous."""
        distances = pairwise_squared_distances(self._centres, centroids)
        closest = distances.argmin(axis=0)
        margin = (4 * rtol + 1e-12) * (
            distances + np.square(self._sides).sum(axis=0)
        ) + 1e-290
        for sides, centroid_coords in zip(self._sides, centroids.T):
            margin += sides * np.abs(
                centroid_coords[:, None] - centroid_coords[closest]
            )
        n_pruned = np.count_nonzero(distances - distances.min(axis=0) > margin, axis=0)
        return np.where(n_pruned == len(centroids) - 1, closest, -1)

    def nearest(self, centroids: np.ndarray, rtol: float = 0.0) -> np.ndarray:
        """Return the position of each point's nearest centroid."""
        tile_assignments = self.owners(centroids, rtol)
        positions = self.per_point(tile_assignments)
        unassigned = self.rows_of(tile_assignments < 0)
        positions[unassigned] = nearest(
            self.points.take(unassigned, axis=1), centroids, rtol
        )
        return positions
