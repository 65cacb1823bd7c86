"""K-means that recovers from poor initialization by reseeding empty clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.operators.blocks import PointBlocks
from huddle.operators.extremes import farthest_points
from huddle.operators.kmeans import fit_sweep_on_blocks
from huddle.operators.lloyd import StopRule
from huddle.operators.tallies import ClusterAggregates
from huddle.runtime import create_local_dataframe


def fit_with_reseeding(
    points: DataFrame,
    initial_centroids: Centroids,
    id_col: str,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Fit k-means, reseeding empty clusters in id order with the distinct vectors farthest from their centroids.

    Reseeding counts as centroid movement and does not affect that iteration's means. Returns the cluster table with a
    ``jumps`` column counting how many times each cluster was reseeded.
    """
    reseed_counts = np.zeros(len(initial_centroids), np.int32)

    def update_or_reseed(stats: ClusterAggregates, centroids: Centroids) -> np.ndarray:
        new_centroids = stats.means(centroids)
        empty_positions = np.flatnonzero(stats.n == 0)
        if len(empty_positions):
            for position, seed in zip(
                empty_positions,
                farthest_points(blocks, centroids.vectors, len(empty_positions)),
            ):
                new_centroids[position] = seed.features
                reseed_counts[position] += 1
        return new_centroids

    with PointBlocks(points, initial_centroids.width, id_col=id_col) as blocks:
        clusters_df = fit_sweep_on_blocks(
            blocks,
            {len(initial_centroids): initial_centroids},
            stop,
            move=update_or_reseed,
        ).clusters()
    counts_df = create_local_dataframe(
        points.sparkSession,
        zip(initial_centroids.ids, reseed_counts),
        "cluster_id bigint, jumps int",
    )
    return clusters_df.join(counts_df, "cluster_id")
