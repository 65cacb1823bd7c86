"""The core pass of every fit: assign all points under multiple models and aggregate by cluster."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np

from huddle.centroids import Centroids, get_common_width, split_into_batches
from huddle.functions.geometry import (
    nearest,
    assigned_squared_distances,
    sums_by_position,
)
from huddle.functions.tiles import should_tile
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.points import require_points

BlockTransform = Callable[[Block], Block]
"""A per-model transform of an input block, such as filtering or resampling."""

# Column indices of the per-cluster statistics. The coordinate sums occupy all columns from _SUMS onward.
_COUNT, _WEIGHT, _SSE, _SWITCHED, _SUMS = range(5)


class ClusterAggregates(NamedTuple):
    """Per-cluster aggregates of one model from one pass. For unweighted points, ``weight`` equals ``n``."""

    n: np.ndarray
    weight: np.ndarray
    sums: np.ndarray
    sse: np.ndarray | None = None
    switched: int | None = None

    def means(
        self, centroids: Centroids, prior: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the mean of each cluster. Empty clusters keep their centroids.

        If ``prior`` is given, each centroid counts as an additional member with that weight.
        """
        sums, weight = self.sums, self.weight
        if prior is not None:
            sums = sums + prior[:, None] * centroids.vectors
            weight = weight + prior
        return np.divide(
            sums,
            weight[:, None],
            out=centroids.vectors.copy(),
            where=self.weight[:, None] > 0,
        )


def require_matching_width(blocks: PointBlocks, models: Iterable[Centroids]) -> None:
    """Raise ``ValueError`` if the models and the points differ in width."""
    if get_common_width(models) != blocks.width:
        raise ValueError(
            f"the points have width {blocks.width}, which the centroids do not"
        )


def tally(
    blocks: PointBlocks,
    models: Mapping[Hashable, Centroids],
    *,
    with_sse: bool = True,
    earlier: Mapping[Hashable, Centroids] | None = None,
    views: Mapping[Hashable, BlockTransform] | None = None,
    by_group: bool = False,
    tie: float = 0.0,
) -> dict[Hashable, ClusterAggregates]:
    """Assign the points under every model in one pass and aggregate by cluster.

    Models too large to send to a task together are split into batches, with one pass per batch.

    Args:
        blocks: the input points.
        models: the centroids of each model.
        with_sse: whether to also sum the squared distances.
        earlier: previous centroids for some models, used to count the points that changed cluster.
        views: input transforms for some models. Models with the same transform share its result.
        by_group: whether to treat model keys as group numbers and apply each model only to its group's blocks.
        tie: relative distance tolerance within which a centroid counts as tied with the nearest.
    """
    require_matching_width(blocks, models.values())
    if len(batches := split_into_batches(models)) > 1:
        options = {
            "with_sse": with_sse,
            "earlier": earlier,
            "views": views,
            "by_group": by_group,
            "tie": tie,
        }
        return {
            key: aggregates
            for batch in batches
            for key, aggregates in tally(blocks, batch, **options).items()
        }
    earlier, views = earlier or {}, views or {}
    models_by_group = defaultdict(lambda: defaultdict(list))
    for index, (key, model) in enumerate(models.items()):
        prev_centroids = earlier[key].vectors if key in earlier else None
        models_by_group[key if by_group else None][views.get(key)].append(
            (index, model.vectors, prev_centroids)
        )

    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        for view, view_models in models_by_group[
            block.group if by_group else None
        ].items():
            view_block = view(block) if view else block
            if view_block.size:
                aggregator = _BlockAggregator(view_block, with_sse, tie)
                for index, centroids, prev_centroids in view_models:
                    totals[index] += aggregator.cluster_figures(
                        centroids, prev_centroids
                    )

    shapes = [(len(model), _SUMS + blocks.width) for model in models.values()]
    totals = blocks.add_up(accumulate_block, shapes)
    return {
        key: ClusterAggregates(
            n=total[:, _COUNT].astype(np.int64),
            weight=total[:, _WEIGHT],
            sums=total[:, _SUMS:],
            sse=total[:, _SSE] if with_sse else None,
            switched=int(total[:, _SWITCHED].sum()) if key in earlier else None,
        )
        for key, total in zip(models, totals)
    }


def aggregate_single_model(
    blocks: PointBlocks, centroids: Centroids, with_sse: bool = True
) -> ClusterAggregates:
    """Run ``tally`` for a single model."""
    return tally(blocks, {0: centroids}, with_sse=with_sse)[0]


def count_and_mean(blocks: PointBlocks) -> tuple[int, np.ndarray]:
    """Return the count and mean of the points. The input must not be empty."""
    origin = Centroids.of([[0.0] * blocks.width])
    aggregates = aggregate_single_model(blocks, origin, with_sse=False)
    require_points(aggregates.n[0])
    return int(aggregates.n[0]), aggregates.means(origin)[0]


class _BlockAggregator:
    """Aggregates one block under any number of models, reusing cached tile statistics."""

    def __init__(self, block: Block, with_sse: bool, tie: float):
        self._block = block
        self._with_sse = with_sse
        self._tie = tie

    def cluster_figures(
        self, centroids: np.ndarray, prev_centroids: np.ndarray | None
    ) -> np.ndarray:
        """Return one row of statistics per cluster, aggregating single-cluster tiles in bulk and the rest per point."""
        block, k = self._block, len(centroids)
        if not should_tile(block.points, centroids):
            return self._add_points(block, centroids, prev_centroids)
        assignments = block.tiles.owners(centroids, self._tie)
        prev_assignments = (
            assignments
            if prev_centroids is None
            else block.tiles.owners(prev_centroids, self._tie)
        )
        is_ambiguous = (assignments < 0) | (prev_assignments < 0)
        n, weight, *sums = self._tile_sums
        sse = (
            self._tile_errors(centroids[assignments].T, weight)
            if self._with_sse
            else np.zeros(len(n))
        )
        tile_stats = [n, weight, sse, n * (assignments != prev_assignments), *sums]
        bulk_totals = sums_by_position(
            tile_stats, np.where(is_ambiguous, k, assignments), k + 1
        )[:k]
        return bulk_totals + self._add_points(
            block.take(block.tiles.rows_of(is_ambiguous)), centroids, prev_centroids
        )

    def _add_points(
        self, block: Block, centroids: np.ndarray, prev_centroids: np.ndarray | None
    ) -> np.ndarray:
        k = len(centroids)
        assignments = nearest(block.points, centroids, self._tie)
        stats = np.zeros((k, _SUMS + len(block.points)))
        stats[:, _COUNT] = np.bincount(assignments, minlength=k)
        stats[:, _WEIGHT] = np.bincount(assignments, block.weights, k)
        stats[:, _SUMS:] = sums_by_position(block.weigh(block.points), assignments, k)
        if self._with_sse:
            squared_errors = assigned_squared_distances(
                block.points, centroids, assignments
            )
            stats[:, _SSE] = np.bincount(assignments, block.weigh(squared_errors), k)
        if prev_centroids is not None:
            is_reassigned = assignments != nearest(
                block.points, prev_centroids, self._tie
            )
            stats[:, _SWITCHED] = np.bincount(assignments[is_reassigned], minlength=k)
        return stats

    def _tile_errors(self, centroids: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Compute each tile's SSE from its moments about its first point. ``centroids`` has one column per tile."""
        pivots, offset_sums, sum_squares = self._tile_moments
        deltas = pivots - centroids
        return sum_squares + (deltas * (2 * offset_sums + weight * deltas)).sum(axis=0)

    @cached_property
    def _tile_sums(self) -> list[np.ndarray]:
        block, tiles = self._block, self._block.tiles
        n = np.diff(tiles.starts, append=block.size).astype(np.float64)
        weight = n if block.weights is None else tiles.totals(block.weights)
        return [n, weight, *tiles.totals(block.weigh(block.points))]

    @cached_property
    def _tile_moments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block, tiles = self._block, self._block.tiles
        pivots = block.points[:, tiles.starts]
        offsets = block.points - tiles.per_point(pivots)
        weighted_offsets = block.weigh(offsets)
        return (
            pivots,
            tiles.totals(weighted_offsets),
            tiles.totals(np.einsum("ij,ij->j", weighted_offsets, offsets)),
        )
