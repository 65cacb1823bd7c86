"""Queries that profile the readings and the live model's clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import profiles
from huddle.operators.stays import sessionize_by_cluster
from huddle.queries import inputs, sql
from huddle.queries.inputs import POINT_WIDTH, xyz

_COORDINATE_AGGREGATES = """
count(value) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
if(min_value = max_value, 0, stddev_pop(value)) AS stddev, list(value ORDER BY value)[(n + 1) // 2] AS median"""


def point_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings before fitting: invalid rows, distinct vectors, and each coordinate's share of variance."""
    count_cols = ["n", "n_skipped", "distinct_vectors"]
    metric_cols = ["min_value", "max_value", "mean", "stddev"]
    profile = profiles.profile_points(inputs.points(spark, data_dir), POINT_WIDTH)
    return profile.select(
        "dim", *count_cols, *metric_cols, "median", "p99", "variance_share"
    )


POINT_PROFILE_SQL = f"""
WITH pts AS ({sql.POINTS}),
figures AS (
    SELECT dim, {_COORDINATE_AGGREGATES}, list(value ORDER BY value)[(99 * n + 99) // 100] AS p99
    FROM (SELECT dim, features[dim + 1] AS value FROM range(3) dims(dim) LEFT JOIN pts ON true) GROUP BY dim)
SELECT dim::INT AS dim, n, (SELECT count(*) FROM points) - n AS n_skipped,
       (SELECT count(DISTINCT features) FROM pts) AS distinct_vectors, min_value, max_value, mean, stddev, median, p99,
       stddev ^ 2 / nullif(sum(stddev ^ 2) OVER (), 0) AS variance_share
FROM figures
"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and per-coordinate summary statistics."""
    return profiles.profile_clusters(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir)
    )


CLUSTER_PROFILE_SQL = f"""
SELECT cluster_id, dim::INT AS dim, {_COORDINATE_AGGREGATES}
FROM (SELECT cluster_id, dim, features[dim + 1] AS value
      FROM ({sql.LIVE_MODEL}) LEFT JOIN ({sql.LIVE_ASSIGNMENTS}) USING (cluster_id), range(3) dims(dim))
GROUP BY cluster_id, dim
"""


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five readings closest to the centroid, deduplicated by feature vector."""
    exemplars = profiles.find_exemplars(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir), "point_id"
    )
    return exemplars.select(
        "cluster_id", "place", "point_id", *xyz("features"), "sq_dist", "copies"
    )


CLUSTER_EXEMPLARS_SQL = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist, point_id)::INT AS place, point_id,
       {sql.xyz("features")}, sq_dist, copies
FROM (SELECT cluster_id, features, sq_dist, min(id) AS point_id, count(*) AS copies
      FROM ({sql.LIVE_ASSIGNMENTS}) GROUP BY ALL)
QUALIFY place <= 5
"""


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of 20 readings per cluster for manual review, so small clusters are represented."""
    sample = profiles.sample_per_cluster(
        inputs.load_live_assignments(spark, data_dir), "point_id", 20
    )
    return sample.select(
        "cluster_id", "place", "point_id", "sensor_id", *xyz("features"), "sq_dist"
    )


CLUSTER_SAMPLE_SQL = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY {sql.draw()})::INT AS place, point_id, sensor_id,
       {sql.xyz("features")}, sq_dist
FROM ({sql.LIVE_ASSIGNMENTS}) QUALIFY place <= 20
"""

_DISTRIBUTION_AGGREGATES = """sum(size)::BIGINT AS n, count(*)::INT AS clusters,
       first(cluster_id ORDER BY size DESC, cluster_id) AS main_cluster_id, max(size) / sum(size) AS main_share"""


def sensor_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sensors by the cluster distribution of their readings."""
    sensor_assignments = inputs.load_live_assignments(spark, data_dir).filter(
        F.isnotnull("sensor_id")
    )
    return profiles.compute_cluster_distribution(
        sensor_assignments, ["sensor_id"]
    ).drop("peak")


SENSOR_CLUSTER_MIX_SQL = f"""
SELECT sensor_id, {_DISTRIBUTION_AGGREGATES}, sum(sse) / sum(size) AS mean_sq_dist
FROM (SELECT sensor_id, cluster_id, count(*) AS size, sum(sq_dist) AS sse FROM ({sql.LIVE_ASSIGNMENTS}) GROUP BY ALL)
WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def cluster_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into one-degree grid cells for plotting, with each cell's dominant cluster and maximum z."""
    coordinates = inputs.load_live_assignments(spark, data_dir).select(
        "cluster_id", "sq_dist", *xyz("features")
    )
    valid_coordinates = coordinates.filter((F.abs("x") <= 90) & (F.abs("y") <= 180))
    cells = valid_coordinates.withColumns(
        {"cell_x": F.floor("x").cast("int"), "cell_y": F.floor("y").cast("int")}
    )
    distribution = profiles.compute_cluster_distribution(
        cells, ["cell_x", "cell_y"], peak=F.col("z")
    )
    return distribution.drop("mean_sq_dist").withColumnRenamed("peak", "max_z")


CLUSTER_MAP_CELLS_SQL = f"""
SELECT cell_x, cell_y, {_DISTRIBUTION_AGGREGATES}, max(level) AS max_z
FROM (SELECT floor(features[1])::INT AS cell_x, floor(features[2])::INT AS cell_y, cluster_id, count(*) AS size,
             max(features[3]) AS level
      FROM ({sql.LIVE_ASSIGNMENTS}) WHERE abs(features[1]) <= 90 AND abs(features[2]) <= 180 GROUP BY ALL)
GROUP BY cell_x, cell_y
"""


def cluster_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's consecutive readings by cluster to show when its location or level changed."""
    return sessionize_by_cluster(
        inputs.load_live_assignments(spark, data_dir),
        "sensor_id",
        "captured_at",
        "point_id",
    )


CLUSTER_STAYS_SQL = f"""
WITH marked AS (
    SELECT *, cluster_id IS DISTINCT FROM lag(cluster_id) OVER (PARTITION BY sensor_id ORDER BY captured_at, id)
                  AS opens
    FROM ({sql.LIVE_ASSIGNMENTS}) WHERE sensor_id IS NOT NULL AND captured_at IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY captured_at, id)::BIGINT AS stay_no FROM marked)
SELECT sensor_id, stay_no, cluster_id, count(*) AS n, min(captured_at) AS first_at, max(captured_at) AS last_at,
       lead(cluster_id) OVER (PARTITION BY sensor_id ORDER BY stay_no) AS next_cluster_id
FROM numbered GROUP BY sensor_id, stay_no, cluster_id
"""


def cluster_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's monthly share of readings and the drift of its mean from the live centroid."""
    month = F.trunc(F.to_date("received_at"), "month")
    drift = profiles.drift(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir), month
    )
    metric_cols = ["n", "share", "previous_share", "mean_sq_dist", "drift"]
    return drift.select(
        F.col("period").alias("month_start"), "cluster_id", *metric_cols
    )


CLUSTER_DRIFT_BY_MONTH_SQL = f"""
WITH figures AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, cluster_id, count(*) AS size,
           avg(sq_dist) AS mean_sq_dist, {sql.per_axis("avg(features[#])")} AS mean
    FROM ({sql.LIVE_ASSIGNMENTS}) GROUP BY month_start, cluster_id),
grid AS (SELECT * FROM (SELECT month_start, sum(size) AS total FROM figures GROUP BY ALL), ({sql.LIVE_MODEL}))
SELECT month_start, cluster_id, coalesce(size, 0) AS n, n / total AS share,
       lag(share) OVER (PARTITION BY cluster_id ORDER BY month_start) AS previous_share, mean_sq_dist,
       {sql.distance("mean", "centroid")} AS drift
FROM grid LEFT JOIN figures USING (month_start, cluster_id)
"""


def cluster_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's p50, p90 and p99 squared distance to the centroid in one scan, for alert thresholds."""
    quantiles = profiles.estimate_distance_quantiles(
        inputs.load_live_assignments(spark, data_dir), (50, 90, 99)
    )
    return quantiles.select("cluster_id", "pct", "n", "sq_dist")


def cluster_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vector and sensor counts per cluster to detect clusters caused by a single stuck device."""
    counts = profiles.estimate_distinct_counts(
        inputs.load_live_assignments(spark, data_dir), POINT_WIDTH, "sensor_id"
    )
    return counts.withColumnRenamed("sources", "sensors")
