"""Queries for cluster assignment with stored centroids and for the steps of a centroid update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions import vectors
from huddle.operators import labels, updates
from huddle.operators.assignment import assign, assign_each, members
from huddle.operators.points import usable
from huddle.operators.scaling import Scaler
from huddle.queries import inputs, sql
from huddle.queries.inputs import POINT_WIDTH, SPECTRUM_WIDTH, xyz
from huddle.runtime import new_scratch_path
from huddle.sources.tables import read_table, write_parquet, write_table


def assign_nearest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign all readings with the live model and write them partitioned by cluster. Invalid readings get nulls."""
    assignments = assign(inputs.points(spark, data_dir), inputs.model(spark, data_dir))
    saved_assignments = write_table(
        assignments, output or new_scratch_path(spark, "labels"), ["cluster_id"]
    )
    return saved_assignments.select("point_id", "sensor_id", "cluster_id", "sq_dist")


ASSIGN_NEAREST_SQL = f"""
SELECT point_id, points.sensor_id, cluster_id, sq_dist FROM points LEFT JOIN ({sql.LIVE_ASSIGNMENTS}) USING (point_id)
"""


def assign_per_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign valid readings to the initial centroids of every k in one scan, and write them partitioned by k."""
    assignments = assign_each(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
    )
    result = assignments.select("point_id", "k", "cluster_id", "sq_dist")
    return write_table(result, output or new_scratch_path(spark, "labels-per-k"), ["k"])


_ASSIGNMENTS_PER_K = sql.nearest(sql.POINTS, sql.INITIAL_CENTROIDS)
ASSIGN_PER_K_SQL = (
    f"SELECT point_id, model AS k, cluster_id, sq_dist FROM ({_ASSIGNMENTS_PER_K})"
)


def _compute_stats_per_k(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments = assign_each(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
    )
    return updates.compute_cluster_stats(assignments, POINT_WIDTH, ["k"])


def _update_centroids_per_k(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = read_table(spark, data_dir, "start_centroids")
    stats = updates.compute_stats_per_model(
        inputs.points(spark, data_dir), Centroids.sets_from_table(centroids, "k")
    )
    return updates.with_delta(updates.move_centroids(centroids, stats, ["k"]))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and coordinate sums of each non-empty cluster for every initial centroid set."""
    return _compute_stats_per_k(spark, data_dir).select(
        "k", "cluster_id", "n", *xyz("vector_sum", "sum_")
    )


_STATS = f"""
SELECT model AS k, cluster_id, count(*) AS n, {sql.per_axis("sum(features[#])")} AS total,
       {sql.per_axis("avg(features[#])")} AS mean
FROM ({_ASSIGNMENTS_PER_K}) GROUP BY model, cluster_id
"""
CLUSTER_STATS_SQL = (
    f"SELECT k, cluster_id, n, {sql.xyz('total', 'sum_')} FROM ({_STATS})"
)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each non-empty cluster for every initial centroid set."""
    return updates.with_cluster_means(_compute_stats_per_k(spark, data_dir)).select(
        "k", "cluster_id", *xyz("mean")
    )


CLUSTER_MEANS_SQL = f"SELECT k, cluster_id, {sql.xyz('mean')} FROM ({_STATS})"


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every initial centroid set once and return the sums, counts, new centroids and shifts."""
    metric_cols = [
        "n",
        *xyz("vector_sum", "sum_"),
        *xyz("new_centroid"),
        "shift",
        "delta",
    ]
    return _update_centroids_per_k(spark, data_dir).select(
        "k", "cluster_id", *metric_cols
    )


UPDATE_CENTROIDS_SQL = f"""
SELECT k, cluster_id, coalesce(n, 0) AS n, {sql.xyz("coalesce(total, [0, 0, 0])", "sum_")}, {sql.xyz("target")},
       {sql.distance("centroid", "target")} AS shift, sum(shift) OVER (PARTITION BY k) AS delta
FROM (SELECT *, coalesce(mean, centroid) AS target FROM start_centroids LEFT JOIN ({_STATS}) USING (k, cluster_id))
"""


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure convergence of each initial centroid set as the total and maximum squared shift in one update."""
    return (
        _update_centroids_per_k(spark, data_dir)
        .groupBy("k", "delta")
        .agg(F.max("shift").alias("max_shift"))
    )


CENTROID_SHIFT_SQL = f"SELECT k, sum(shift) AS delta, max(shift) AS max_shift FROM ({UPDATE_CENTROIDS_SQL}) GROUP BY k"


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's squared distance to the global mean, i.e. its contribution to the SSE at k=1."""
    points = usable(inputs.points(spark, data_dir), POINT_WIDTH)
    global_mean = vectors.vector_literal(Scaler.measure(points, POINT_WIDTH).means)
    return points.select(
        "point_id", vectors.squared_distance("features", global_mean).alias("sq_dist")
    )


SQUARED_DISTANCE_SQL = f"""
SELECT point_id, {sql.distance("features", "mean")} AS sq_dist
FROM (SELECT *, {sql.per_axis("avg(features[#]) OVER ()")} AS mean FROM ({sql.POINTS}))
"""


def vector_add_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's residual (features minus centroid) to show its deviation per coordinate."""
    model = inputs.model(spark, data_dir)
    assignments = members(inputs.points(spark, data_dir), model).join(
        F.broadcast(model.to_table(spark)), "cluster_id"
    )
    residuals = assignments.withColumn(
        "residual", vectors.add("features", vectors.scale("centroid", -1.0))
    )
    return residuals.select("point_id", "cluster_id", *xyz("residual", "d"))


VECTOR_ADD_SCALE_SQL = f"""
SELECT point_id, cluster_id, {sql.xyz(f"({sql.per_axis('features[#] - centroid[#]')})", "d")} FROM ({sql.LIVE_ASSIGNMENTS})
"""


def nearest_centroid_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one centroid per material, classify spectra by nearest centroid, and compare with manual labels."""
    spectra = read_table(spark, data_dir, "spectra")
    material_centroids = labels.fit_label_centroids(spectra, SPECTRUM_WIDTH, "material")
    write_parquet(
        material_centroids, output or new_scratch_path(spark, "material-centroids")
    )
    matches_label = (F.col("predicted") == F.col("material")).alias("agrees")
    return labels.classify(spectra, SPECTRUM_WIDTH, material_centroids).select(
        "spectrum_id", "predicted", "sq_dist", matches_label
    )


NEAREST_CENTROID_CLASSIFIER_SQL = f"""
WITH learned AS (
    SELECT 0 AS model, material AS cluster_id, {sql.per_axis("avg(features[#])", 32)} AS centroid
    FROM ({sql.SPECTRA}) WHERE material IS NOT NULL GROUP BY material)
SELECT spectrum_id, cluster_id AS predicted, sq_dist, cluster_id = material AS agrees
FROM ({sql.nearest(sql.SPECTRA, "FROM learned", 32)})
"""
