"""Cluster quality metrics over the full dataset, computed without pairwise distances between points."""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.geometry import (
    pairwise_squared_distances,
    iter_point_slices,
    sums_by_position,
)
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.tallies import tally
from huddle.runtime import create_local_dataframe


class ClusterDispersion(NamedTuple):
    """Dispersion statistics for a model's non-empty clusters, relative to the mean of each cluster's members."""

    positions: np.ndarray
    n: np.ndarray
    means: np.ndarray
    within_ss: np.ndarray
    mean_distance: np.ndarray


def compute_dispersion(
    blocks: PointBlocks, models: Mapping[Hashable, Centroids]
) -> dict[Hashable, ClusterDispersion]:
    """Compute dispersion for all models in two passes: one for the cluster means and one for deviations from them."""
    aggregates = tally(blocks, models, with_sse=False)
    centroids_and_means = [
        (model.vectors, aggregates[key].means(model)) for key, model in models.items()
    ]

    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        for (centroids, means), total in zip(centroids_and_means, totals):
            positions = block.nearest(centroids)
            offsets = block.points - means.T.take(positions, axis=1)
            sq_distances = np.einsum("ij,ij->j", offsets, offsets)
            total += sums_by_position(
                [sq_distances, np.sqrt(sq_distances), *offsets], positions, len(means)
            )

    dispersions = {}
    model_sums = blocks.add_up(
        accumulate_block, [(len(model), 2 + blocks.width) for model in models.values()]
    )
    for key, (_, means), sums in zip(models, centroids_and_means, model_sums):
        non_empty = np.flatnonzero(aggregates[key].n)
        n = aggregates[key].n[non_empty]
        # Correct for rounding error in the mean so that identical vectors have a sum of squares of exactly 0.
        within_ss = np.maximum(
            sums[non_empty, 0]
            - n * np.square(sums[non_empty, 2:] / n[:, None]).sum(axis=1),
            0,
        )
        dispersions[key] = ClusterDispersion(
            non_empty, n, means[non_empty], within_ss, sums[non_empty, 1] / n
        )
    return dispersions


def compute_validity_scores(
    blocks: PointBlocks, models: Mapping[Hashable, Centroids], key_schema: str = "k int"
) -> DataFrame:
    """Return each model's non-empty ``clusters`` count, ``within_ss``, ``between_ss`` and, given 2+ clusters, two scores.

    A higher ``variance_ratio`` (Calinski and Harabasz, 1974) and a lower ``davies_bouldin`` (1979) are better.
    """
    rows = []
    for key, dispersion in compute_dispersion(blocks, models).items():
        num_clusters = len(dispersion.n)
        num_points = dispersion.n.sum()
        within_ss = float(dispersion.within_ss.sum())
        between_ss = 0.0
        variance_ratio = None
        davies_bouldin = None
        if num_clusters > 1:
            between_ss = float(
                dispersion.n
                @ np.square(
                    dispersion.means - dispersion.n @ dispersion.means / num_points
                ).sum(axis=1)
            )
            variance_ratio = (
                (between_ss / (num_clusters - 1))
                / (within_ss / (num_points - num_clusters))
                if within_ss > 0
                else None
            )
            davies_bouldin = _davies_bouldin(dispersion)
        rows.append(
            (key, num_clusters, within_ss, between_ss, variance_ratio, davies_bouldin)
        )
    schema = f"{key_schema}, clusters int, within_ss double, between_ss double, variance_ratio double, davies_bouldin double"
    return create_local_dataframe(blocks.spark, rows, schema)


def compute_silhouette_scores(
    blocks: PointBlocks, models: Mapping[Hashable, Centroids], key_schema: str = "k int"
) -> DataFrame:
    """Return each model's non-empty ``clusters`` count and, given 2+ clusters, mean squared-distance ``silhouette``.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean plus the cluster
    variance, so scoring every point exactly takes only one extra pass.
    """
    dispersions = compute_dispersion(blocks, models)
    centroids_and_dispersions = [
        (model.vectors, dispersions[key]) for key, model in models.items()
    ]

    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        for model_index, (centroids, dispersion) in enumerate(
            centroids_and_dispersions
        ):
            if len(dispersion.n) > 1:
                labels = np.searchsorted(
                    dispersion.positions, np.arange(len(centroids))
                )[block.nearest(centroids)]
                for chunk in iter_point_slices(block.size, len(dispersion.n)):
                    totals[0][model_index] += _silhouette_sum(
                        block.points[:, chunk], labels[chunk], dispersion
                    )

    (sums,) = blocks.add_up(accumulate_block, [(len(models),)])
    rows = [
        (
            key,
            len(dispersion.n),
            total / dispersion.n.sum() if len(dispersion.n) > 1 else None,
        )
        for (key, dispersion), total in zip(dispersions.items(), sums)
    ]
    return create_local_dataframe(
        blocks.spark, rows, f"{key_schema}, clusters int, silhouette double"
    )


def _silhouette_sum(
    points: np.ndarray, labels: np.ndarray, dispersion: ClusterDispersion
) -> float:
    mean_distances = (
        pairwise_squared_distances(points, dispersion.means)
        + (dispersion.within_ss / dispersion.n)[:, None]
    )
    point_indices = np.arange(len(labels))
    cluster_sizes = dispersion.n[labels]
    intra_dist = (
        mean_distances[labels, point_indices]
        * cluster_sizes
        / np.maximum(cluster_sizes - 1, 1)
    )
    mean_distances[labels, point_indices] = np.inf
    inter_dist = mean_distances.min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_sizes > 1) & (max_dist > 0)
    return ((inter_dist - intra_dist)[is_defined] / max_dist[is_defined]).sum()


def _davies_bouldin(dispersion: ClusterDispersion) -> float:
    max_ratios = np.empty(len(dispersion.n))
    for chunk in iter_point_slices(len(max_ratios), len(max_ratios)):
        distances = np.sqrt(
            pairwise_squared_distances(dispersion.means[chunk].T, dispersion.means)
        )
        distances[distances == 0] = np.inf
        max_ratios[chunk] = (
            (dispersion.mean_distance[:, None] + dispersion.mean_distance[chunk])
            / distances
        ).max(axis=0)
    return float(max_ratios.mean())
