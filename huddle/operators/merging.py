"""Agglomerative merging of a fine-grained model's clusters into a few groups using Ward linkage (Ward, 1963).

Two passes reduce the points to a count, mean and SSE per cluster, the sufficient statistics for Ward's criterion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.geometry import assigned_squared_distances
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.tallies import aggregate_single_model
from huddle.runtime import create_local_dataframe

_SCHEMA = "cluster_id bigint, n bigint, group_id bigint, group_n bigint, group_mean array<double>, group_sse double"


def merge_clusters(
    points: DataFrame, model: Centroids, num_groups: int, tie: float = 1e-9
) -> DataFrame:
    """Repeatedly merge the pair of groups with the smallest increase in total SSE until ``num_groups`` remain.

    Returns one row per ``cluster_id`` with its size ``n``, and its group's ``group_id`` (the lowest cluster id),
    ``group_n``, ``group_mean`` and ``group_sse``. The group columns are null for an empty cluster. Merge costs within
    the relative tolerance ``tie`` of the minimum count as tied, and ties are broken by lowest ids.
    """
    if num_groups < 1:
        raise ValueError(f"at least one group is needed, not {num_groups}")
    with PointBlocks(points, model.width) as blocks:
        aggs = aggregate_single_model(blocks, model, with_sse=False)
        centroids = model.vectors
        means = aggs.means(model)

        def accumulate_sse(block: Block, acc: list[np.ndarray]) -> None:
            assignments = block.nearest(centroids)
            acc[0] += np.bincount(
                assignments,
                assigned_squared_distances(block.points, means, assignments),
                len(means),
            )

        (sse,) = blocks.add_up(accumulate_sse, [(len(model),)])
    ward = _WardLinkage(aggs.n, means, sse)
    for _ in range(np.count_nonzero(aggs.n) - num_groups):
        ward.join_closest(tie)
    rows = [
        (
            cluster_id,
            n,
            *(
                (
                    model.ids[group],
                    int(ward.sizes[group]),
                    ward.means[group],
                    ward.errors[group],
                )
                if n
                else [None] * 4
            ),
        )
        for cluster_id, n, group in zip(model.ids, aggs.n, ward.group_of)
    ]
    return create_local_dataframe(points.sparkSession, rows, _SCHEMA)


class _WardLinkage:
    """Groups indexed by their first cluster. Stores only each group's nearest neighbour, not all pairwise costs."""

    def __init__(self, sizes: np.ndarray, means: np.ndarray, sse: np.ndarray):
        self.sizes = sizes.astype(np.float64)
        self.means = means.copy()
        self.errors = sse.copy()
        self.group_of = np.arange(len(sizes))
        self._partners = np.full(len(sizes), -1)
        self._least = np.full(len(sizes), np.inf)
        self._find_partners(sizes > 0)

    def join_closest(self, tie: float) -> None:
        threshold = self._least.min() * (1 + tie)
        target = np.argmax(self._least <= threshold)
        merge_costs = self._rises(target)
        source = np.argmax(merge_costs <= threshold)
        self.errors[target] += self.errors[source] + merge_costs[source]
        self.sizes[target] += self.sizes[source]
        self.means[target] += (
            (self.means[source] - self.means[target])
            * self.sizes[source]
            / self.sizes[target]
        )
        self.sizes[source], self._least[source] = 0, np.inf
        self.group_of[self.group_of == source] = target
        self._partners[target] = source
        is_stale = np.isin(self._partners, (target, source)) | (
            self._rises(target) < self._least
        )
        self._find_partners(is_stale & (self.sizes > 0))

    def _find_partners(self, group_mask: np.ndarray) -> None:
        for group in np.flatnonzero(group_mask):
            merge_costs = self._rises(group)
            self._partners[group], self._least[group] = (
                merge_costs.argmin(),
                merge_costs.min(),
            )

    def _rises(self, group: int) -> np.ndarray:
        """Return the increase in SSE from merging ``group`` with each other group."""
        sq_dists = np.square(self.means - self.means[group]).sum(axis=1)
        merge_costs = (
            self.sizes * self.sizes[group] / (self.sizes + self.sizes[group]) * sq_dists
        )
        merge_costs[self.sizes == 0] = merge_costs[group] = np.inf
        return merge_costs
