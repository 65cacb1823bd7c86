"""K-means variants: standardized, weighted, robust, spherical, per-sensor, hierarchical and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.columns import with_computed_columns
from huddle.functions.vectors import coordinates
from huddle.operators import groups, merging, mixture, sphere, summaries
from huddle.operators.bisecting import bisect
from huddle.operators.kmeans import fit
from huddle.operators.minibatch import fit_minibatch
from huddle.operators.points import usable
from huddle.operators.reseeding import fit_with_reseeding
from huddle.operators.scaling import fit_standardized
from huddle.operators.trimming import fit_trimmed
from huddle.queries import inputs, sql
from huddle.queries.inputs import (
    LOOSE_STOP_RULE,
    POINT_WIDTH,
    SPECTRUM_WIDTH,
    STRICT_STOP_RULE,
    explode_vector,
    zero_below_noise_floor,
    xyz,
)
from huddle.runtime import new_scratch_path
from huddle.sources.tables import read_table, write_model


def standardized_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ten clusters on standardized features so the level does not dominate, and save the model and scaler."""
    clusters = fit_standardized(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids(spark, data_dir),
        STRICT_STOP_RULE,
    )
    saved_model = write_model(
        clusters, output or new_scratch_path(spark, "standardized-model")
    )
    return saved_model.select("cluster_id", *xyz("centroid"), "n", "sse", "rounds")


_SCALER_STATS = f"""(
SELECT {sql.per_axis("avg(features[#])")} AS mean,
       {sql.per_axis("if(min(features[#]) = max(features[#]), 1, stddev_pop(features[#]))")} AS deviation
FROM ({sql.POINTS}))"""
_SCALED_POINTS = f"""
SELECT id, {sql.per_axis("(features[#] - mean[#]) / deviation[#]")} AS features FROM ({sql.POINTS}), {_SCALER_STATS}"""
_SCALED_INITIAL_CENTROIDS = f"""
SELECT model, cluster_id, {sql.per_axis("(centroid[#] - mean[#]) / deviation[#]")} AS centroid
FROM ({sql.INITIAL_CENTROIDS_K10}), {_SCALER_STATS}"""
STANDARDIZED_KMEANS_SQL = f"""
{sql.lloyd(_SCALED_POINTS, _SCALED_INITIAL_CENTROIDS, 0.001)}
SELECT cluster_id, {sql.xyz("restored")}, n, sse, rounds
FROM (SELECT *, {sql.per_axis("centroid[#] * deviation[#] + mean[#]")} AS restored FROM clusters, {_SCALER_STATS})
"""


def sensor_weighted_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters with equal total weight per sensor, so high-volume sensors do not bias the centroids."""
    weighted_points = groups.with_equal_group_weights(
        inputs.points(spark, data_dir), POINT_WIDTH, "sensor_id"
    )
    clusters = fit(
        weighted_points,
        inputs.load_initial_centroids(spark, data_dir),
        STRICT_STOP_RULE,
        weight_col="weight",
    ).clusters()
    return clusters.select(
        "cluster_id",
        *xyz("centroid"),
        "rounds",
        "n",
        "weight",
        F.col("sse").alias("weighted_sse"),
    )


_WEIGHTED_POINTS = (
    f"SELECT *, 1 / count(*) OVER (PARTITION BY sensor_id) AS share FROM ({sql.POINTS})"
)
SENSOR_WEIGHTED_KMEANS_SQL = f"""
{sql.lloyd(_WEIGHTED_POINTS, sql.INITIAL_CENTROIDS_K10, 0.001, weight="share")}
SELECT cluster_id, {sql.xyz("centroid")}, rounds, n, weight, sse AS weighted_sse FROM clusters
"""


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters, trimming the farthest 1% of readings so outliers do not form their own clusters."""
    clusters = fit_trimmed(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids(spark, data_dir),
        "point_id",
        LOOSE_STOP_RULE,
    )
    return clusters.select(
        "cluster_id", *xyz("centroid"), "n", "sse", "n_trimmed", "rounds"
    )


def reseed_empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stale model, reseeding empty clusters with the readings farthest from their centroids."""
    stale_model = inputs.model(spark, data_dir, "stale")
    clusters = fit_with_reseeding(
        inputs.points(spark, data_dir), stale_model, "point_id", LOOSE_STOP_RULE
    )
    return clusters.select("cluster_id", *xyz("centroid"), "n", "jumps", "rounds")


def cluster_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into twelve regions by spherical distance, skipping readings at (0, 0) (no position fix)."""
    latitude, longitude, _ = coordinates("features", POINT_WIDTH)
    has_valid_location = (
        ((latitude != 0) | (longitude != 0))
        & (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
    )
    geo_points = usable(inputs.points(spark, data_dir), POINT_WIDTH).filter(
        has_valid_location
    )
    unit_vectors = with_computed_columns(
        geo_points, {"features": sphere.to_direction(latitude, longitude)}
    )
    return sphere.fit_geo_clusters(unit_vectors, 12, "point_id")


def kmeans_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an independent three-cluster model for each sensor, regardless of its number of readings."""
    models = groups.fit_per_group(
        inputs.points(spark, data_dir), POINT_WIDTH, 3, "sensor_id", "point_id"
    )
    return models.select("sensor_id", "cluster_id", *xyz("centroid"), "n")


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cluster tree with ten leaves, seeding each split with its lowest- and highest-level readings."""
    tree = bisect(
        inputs.points(spark, data_dir),
        POINT_WIDTH,
        10,
        LOOSE_STOP_RULE,
        axis_order=(2, 0, 1),
    )
    return tree.select(
        "node_id",
        "parent_id",
        "n",
        *xyz("mean"),
        zero_below_noise_floor("sse"),
        "is_leaf",
    )


def minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 clusters to random mini-batches of spectra, then compute exact metrics on the full dataset."""
    clusters = fit_minibatch(
        read_table(spark, data_dir, "spectra"), SPECTRUM_WIDTH, 20, "spectrum_id"
    ).clusters()
    return clusters.select(
        "cluster_id", explode_vector("centroid"), "n", "sse", "total_points"
    )


def approx_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate models with exact SSE for every k in a fixed number of passes, preserving rare outliers."""
    initial_centroids = inputs.load_initial_centroids_by_k(spark, data_dir)
    with inputs.load_point_blocks(spark, data_dir, id_col="point_id") as blocks:
        clusters = summaries.approximate_sweep(
            blocks, list(initial_centroids), hints=initial_centroids
        ).clusters()
    return clusters.select(
        "k", "cluster_id", *xyz("centroid"), "n", "sse", "total_points"
    )


def weighted_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a coreset of at most 1,000 weighted points that approximates the full dataset for model experiments."""
    coreset = summaries.build_coreset(
        inputs.points(spark, data_dir), POINT_WIDTH, "point_id"
    )
    weighted_points = coreset.select(*xyz("features"), "weight")
    return write_model(weighted_points, output or new_scratch_path(spark, "summary"))


def merge_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the fine model's most similar clusters into 20 groups, and save the mapping for relabelling."""
    merged = merging.merge_clusters(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir, "fine"), 20
    )
    mapping = write_model(merged, output or new_scratch_path(spark, "cluster-groups"))
    return mapping.select(
        "cluster_id",
        "n",
        "group_id",
        "group_n",
        *xyz("group_mean"),
        zero_below_noise_floor("group_sse"),
    )


def soft_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture initialized from the live model, and return each reading's cluster and probability."""
    points = inputs.points(spark, data_dir)
    gmm = mixture.fit_mixture(points, inputs.model(spark, data_dir))
    return mixture.predict_soft_labels(points, gmm, "point_id").withColumn(
        "rounds", F.lit(gmm.rounds)
    )
