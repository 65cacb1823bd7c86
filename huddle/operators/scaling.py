"""Feature standardization, which prevents a single large-scale column from dominating distances."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.vectors import coordinates, vector_literal
from huddle.operators.kmeans import fit
from huddle.operators.lloyd import StopRule
from huddle.operators.points import usable
from huddle.operators.profiles import collect_coordinate_stats


@dataclass(frozen=True, eq=False)
class Scaler:
    """The mean and population standard deviation of each coordinate. Constant coordinates use a deviation of 1."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def measure(cls, points: DataFrame, width: int) -> Scaler:
        """Fit a scaler to the valid points."""
        means, stddevs = collect_coordinate_stats(points, width, "mean", "stddev")
        return cls(means, np.where(stddevs > 0, stddevs, 1.0))

    def standardize(self, vector: Column | str) -> Column:
        """Convert a vector to standardized units (z-scores)."""
        return F.array(
            *[(value - mean) / stddev for value, mean, stddev in self._terms(vector)]
        )

    def restore(self, vector: Column | str) -> Column:
        """Convert a standardized vector back to the original units."""
        return F.array(
            *[value * stddev + mean for value, mean, stddev in self._terms(vector)]
        )

    def _terms(self, vector: Column | str) -> zip:
        return zip(
            coordinates(vector, len(self.means)),
            self.means.tolist(),
            self.deviations.tolist(),
        )


def fit_standardized(
    points: DataFrame, initial_centroids: Centroids, stop: StopRule = StopRule()
) -> DataFrame:
    """Fit k-means on standardized features and return the cluster table.

    ``initial_centroids`` and ``centroid`` are in the original units; ``scaled_centroid`` and ``sse`` are standardized.
    Every row includes the ``means`` and ``deviations`` needed to scale new points.
    """
    scaler = Scaler.measure(points, initial_centroids.width)
    scaled_df = usable(points, initial_centroids.width).select(
        scaler.standardize("features").alias("features")
    )
    clusters_df = fit(
        scaled_df,
        initial_centroids.moved_to(
            (initial_centroids.vectors - scaler.means) / scaler.deviations
        ),
        stop,
    ).clusters()
    return (
        clusters_df.withColumnRenamed("centroid", "scaled_centroid")
        .drop("start")
        .withColumns(
            {
                "centroid": scaler.restore("scaled_centroid"),
                "means": vector_literal(scaler.means),
                "deviations": vector_literal(scaler.deviations),
            }
        )
    )
