"""Anomaly detection and missing value imputation for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.operators import anomalies
from huddle.operators.kmeans import fit
from huddle.queries import inputs, sql
from huddle.queries.inputs import HOLDOUT_START_DATE, LOOSE_STOP_RULE, xyz
from huddle.runtime import new_scratch_path
from huddle.sources.tables import write_model

_RADIUS = "list(sq_dist ORDER BY sq_dist)[(99 * count(*) + 99) // 100]"


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose squared distance exceeds the exact 99th percentile for their cluster."""
    outliers = anomalies.find_outliers(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir)
    )
    return outliers.select(
        "point_id",
        "sensor_id",
        "cluster_id",
        "sq_dist",
        F.col("radius").alias("threshold"),
    )


DISTANCE_OUTLIERS_SQL = f"""
WITH labelled AS MATERIALIZED ({sql.LIVE_ASSIGNMENTS})
SELECT point_id, sensor_id, cluster_id, sq_dist, threshold
FROM labelled JOIN (SELECT cluster_id, {_RADIUS} AS threshold FROM labelled GROUP BY cluster_id) USING (cluster_id)
WHERE sq_dist > threshold
"""


def boundary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose assignment is ambiguous because the second-nearest centroid is almost as close."""
    ambiguous_points = anomalies.find_ambiguous_points(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir)
    )
    return ambiguous_points.select(
        "point_id", "cluster_id", "sq_dist", "second_cluster_id", "second_sq_dist"
    )


BOUNDARY_POINTS_SQL = f"""
SELECT point_id, cluster_id, sq_dist, lead(cluster_id) OVER nearness AS second_cluster_id,
       lead(sq_dist) OVER nearness AS second_sq_dist
FROM (SELECT point_id, cluster_id, {sql.distance("features", "centroid")} AS sq_dist FROM ({sql.POINTS}), ({sql.LIVE_MODEL}))
WINDOW nearness AS (PARTITION BY point_id ORDER BY sq_dist, cluster_id)
QUALIFY row_number() OVER nearness = 1 AND sq_dist >= 0.8 * second_sq_dist
"""


def novelty_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save ten clusters and their radii on readings before October, then flag novel readings in the holdout."""
    train_points, holdout_points = inputs.load_train_test_split(spark, data_dir)
    clustering = fit(
        train_points,
        inputs.load_initial_centroids(spark, data_dir),
        LOOSE_STOP_RULE,
        allow_no_points=True,
    )
    model = anomalies.with_radii(train_points, clustering.centroids)
    write_model(model, output or new_scratch_path(spark, "radii"))
    return anomalies.flag_novel(holdout_points, model).select(
        "point_id", "cluster_id", "sq_dist", "radius", "is_novel"
    )


_TRAIN_POINTS = f"{sql.POINTS} AND received_at < '{HOLDOUT_START_DATE}'"
_HOLDOUT_POINTS = f"{sql.POINTS} AND received_at >= '{HOLDOUT_START_DATE}'"
NOVELTY_DETECTION_SQL = f"""
{sql.lloyd(_TRAIN_POINTS, sql.INITIAL_CENTROIDS_K10, 0.5)}
SELECT point_id, cluster_id, sq_dist, radius, radius IS NULL OR sq_dist > radius AS is_novel
FROM ({sql.nearest(_HOLDOUT_POINTS, "FROM fitted")})
LEFT JOIN (SELECT cluster_id, {_RADIUS} AS radius FROM labelled GROUP BY cluster_id) USING (cluster_id)
"""


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute one or two missing coordinates from the nearest fitted cluster that holds at least 1% of the points."""
    points = inputs.points(spark, data_dir)
    clusters = fit(
        points, inputs.load_initial_centroids(spark, data_dir), LOOSE_STOP_RULE
    ).clusters()
    eligible_centroids = Centroids.from_table(
        clusters.filter("100 * n >= total_points")
    )
    return anomalies.impute_missing_values(points, eligible_centroids).select(
        "point_id", "cluster_id", *xyz("features"), "n_filled"
    )


FILL_MISSING_COORDINATES_SQL = f"""
{sql.lloyd(sql.POINTS, sql.INITIAL_CENTROIDS_K10, 0.5)}
SELECT point_id, cluster_id, {sql.xyz("completed")}, n_filled
FROM (SELECT *, (3 - len(list_filter(features, lambda v: isfinite(v))))::INT AS n_filled,
             {sql.per_axis("if(isfinite(features[#]), features[#], centroid[#])")} AS completed
      FROM points, clusters WHERE len(features) = 3 AND 100 * n >= (SELECT count(*) FROM pts))
WHERE n_filled IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {sql.distance("completed", "centroid")}, cluster_id) = 1
"""
