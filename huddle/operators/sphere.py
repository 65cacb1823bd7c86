"""Spherical k-means for geographic data, where Euclidean distance in degrees fails near the poles and antimeridian."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.vectors import coordinates
from huddle.operators.blocks import PointBlocks
from huddle.operators.kmeans import fit_sweep_on_blocks
from huddle.operators.lloyd import StopRule
from huddle.operators.seeding import seeds_to_centroids
from huddle.operators.summaries import select_representative_seeds
from huddle.operators.tallies import ClusterAggregates

EARTH_RADIUS_KM = 6371.0088


def to_direction(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a 3D unit vector."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.array(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    )


def to_lat_lon(direction: Column | str) -> dict[str, Column]:
    """Convert a direction vector to ``latitude`` and ``longitude`` in degrees."""
    x, y, z = coordinates(direction, 3)
    return {
        "latitude": F.degrees(F.atan2(z, F.hypot(x, y))),
        "longitude": F.degrees(F.atan2(y, x)),
    }


def mean_directions(found: ClusterAggregates, centroids: Centroids) -> np.ndarray:
    """Normalize each cluster mean to unit length: the spherical k-means update (Dhillon and Modha, 2001).

    A cluster keeps its centroid if it is empty or its member vectors sum to approximately zero.
    """
    norms = np.linalg.norm(found.sums, axis=1, keepdims=True)
    return np.divide(
        found.sums,
        norms,
        out=centroids.vectors.copy(),
        where=norms > 1e-12 * found.n[:, None],
    )


def fit_geo_clusters(
    directions_df: DataFrame, k: int, id_col: str, tolerance_km: float = 1.0
) -> DataFrame:
    """Fit k clusters to ``features`` from ``to_direction`` until their combined shift is at most ``tolerance_km``.

    Returns one row per ``cluster_id`` with its ``latitude``, ``longitude``, ``n``, the iteration count ``rounds``, and
    ``spread_km``, the root mean square chord distance from its members to the centroid.
    """
    stop = StopRule((tolerance_km / EARTH_RADIUS_KM) ** 2)
    with PointBlocks(directions_df, 3, id_col=id_col) as blocks:
        initial_centroids = seeds_to_centroids(select_representative_seeds(blocks, k))
        clusters_df = fit_sweep_on_blocks(
            blocks, {k: initial_centroids}, stop, move=mean_directions
        ).clusters()
    spread_km = EARTH_RADIUS_KM * F.sqrt(F.try_divide("sse", "n"))
    geo_df = clusters_df.withColumns({**to_lat_lon("centroid"), "spread_km": spread_km})
    return geo_df.select(
        "cluster_id", "latitude", "longitude", "n", "spread_km", "rounds"
    )
