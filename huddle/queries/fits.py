"""Exact k-means fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.operators.assignment import assign, with_labels
from huddle.operators.kmeans import fit, sweep
from huddle.operators.lloyd import StopRule
from huddle.operators.points import unusable, usable, with_features
from huddle.operators.seeding import init_along_diagonal, seeds_to_centroids, draw_rows
from huddle.queries import inputs, sql
from huddle.queries.inputs import (
    EMBEDDING_WIDTH,
    LOOSE_STOP_RULE,
    POINT_WIDTH,
    SPECTRUM_WIDTH,
    STRICT_STOP_RULE,
    explode_vector,
    zero_below_noise_floor,
    xyz,
)
from huddle.runtime import new_scratch_path
from huddle.sources import reports
from huddle.sources.tables import read_table, write_model, write_parquet, write_table

ORDER_LINE_FEATURES = ("l_quantity", "l_extendedprice", "l_discount")

SWEEP_SQL = sql.lloyd(sql.POINTS, sql.INITIAL_CENTROIDS, 0.001)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters to the readings, iterating from the stored initial centroids until convergence."""
    clusters = fit(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids(spark, data_dir),
        STRICT_STOP_RULE,
    ).clusters()
    return clusters.select(
        "cluster_id", *xyz("centroid"), "n", "sse", "rounds", "converged"
    )


KMEANS_FIT_SQL = f"""
{sql.lloyd(sql.POINTS, sql.INITIAL_CENTROIDS_K10, 0.001)}
SELECT cluster_id, {sql.xyz("centroid")}, n, sse, rounds, converged FROM clusters
"""


def kmeans_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit every k from its stored initial centroids in shared passes, and write a centroid table and a report."""
    output = output or new_scratch_path(spark, "sweep")
    clusters = sweep(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
        STRICT_STOP_RULE,
    ).clusters()
    write_model(clusters, f"{output}/centroids")
    reports.write_report(reports.sweep_report(clusters), f"{output}/report")
    return clusters.select(
        "k", "cluster_id", *xyz("centroid"), "n", "n_last_round", "rounds"
    )


KMEANS_SWEEP_SQL = f"""
{SWEEP_SQL} SELECT model AS k, cluster_id, {sql.xyz("centroid")}, n, n_last_round, rounds FROM clusters
"""


def label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ten clusters and write each valid reading with its final and last-iteration labels, partitioned by cluster."""
    points = usable(inputs.points(spark, data_dir), POINT_WIDTH)
    (fit_state,) = fit(
        points, inputs.load_initial_centroids(spark, data_dir), LOOSE_STOP_RULE
    ).fits.values()
    assignments = with_labels(
        points, {"": fit_state.centroids, "last_round_": fit_state.previous}
    ).drop("last_round_sq_dist")
    stored_assignments = write_table(
        assignments, output or new_scratch_path(spark, "labels"), ["cluster_id"]
    )
    return stored_assignments.select(
        "point_id", "sensor_id", "cluster_id", "sq_dist", "last_round_cluster_id"
    )


LABEL_POINTS_SQL = f"""
{sql.lloyd(sql.POINTS, sql.INITIAL_CENTROIDS_K10, 0.5)},
earlier AS ({sql.nearest("FROM pts", "SELECT model, cluster_id, previous AS centroid FROM fitted")})
SELECT l.point_id, l.sensor_id, l.cluster_id, l.sq_dist, earlier.cluster_id AS last_round_cluster_id
FROM labelled l JOIN earlier USING (id)
"""


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid shift, pre-update SSE and reassigned point count for each iteration of a sweep."""
    trace = sweep(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
        STRICT_STOP_RULE,
        trace=True,
    ).trace()
    return trace.select(
        "k",
        "iteration",
        zero_below_noise_floor("delta"),
        "sse",
        "switched",
        "empty_clusters",
    )


CONVERGENCE_TRACE_SQL = f"""
{SWEEP_SQL},
steps AS (SELECT [model, rounds] AS model, cluster_id, previous AS centroid FROM history WHERE rounds > 0),
labels AS (
    SELECT model[1] AS k, model[2] AS rounds, sq_dist,
           cluster_id <> lag(cluster_id) OVER (PARTITION BY id, model[1] ORDER BY model[2]) AS differs
    FROM ({sql.nearest("FROM pts", "FROM steps")}))
SELECT k, rounds - 1 AS iteration, if(delta < 1e-9, 0, delta) AS delta, sse, switched, empty_clusters
FROM (SELECT k, rounds, sum(sq_dist) AS sse, sum(differs::INT)::BIGINT AS switched FROM labels GROUP BY ALL)
JOIN (SELECT model AS k, rounds, max(delta) AS delta, count_if(n_last_round = 0)::INT AS empty_clusters
      FROM history GROUP BY ALL) USING (k, rounds)
"""


def best_of_restarts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the same k from each trial's initial centroids in shared passes, and save the model with the lowest SSE."""
    trials = Centroids.sets_from_table(
        read_table(spark, data_dir, "trial_centroids"), "trial_id"
    )
    clustering = sweep(
        inputs.points(spark, data_dir), trials, STRICT_STOP_RULE, key="trial_id bigint"
    )
    best_trial_id = clustering.best()
    write_model(
        clustering.models()[best_trial_id].to_table(spark),
        output or new_scratch_path(spark, "best-model"),
    )
    is_best = (F.col("trial_id") == best_trial_id).alias("is_best")
    return clustering.clusters().select(
        "trial_id", "cluster_id", *xyz("centroid"), "rounds", "model_sse", is_best
    )


BEST_OF_RESTARTS_SQL = f"""
{sql.lloyd(sql.POINTS, "SELECT trial_id AS model, cluster_id, centroid FROM trial_centroids", 0.001)},
errors AS (SELECT model, sum(sse) AS model_sse FROM clusters GROUP BY model)
SELECT model AS trial_id, cluster_id, {sql.xyz("centroid")}, rounds, model_sse,
       model = (SELECT min(model) FROM errors WHERE model_sse <= (SELECT min(model_sse) FROM errors) * (1 + 1e-9))
           AS is_best
FROM clusters JOIN errors USING (model)
"""


def large_k_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the 1,500 centroids of the ``fine`` model for up to five iterations, with exact assignments."""
    initial_centroids = inputs.model(spark, data_dir, "fine")
    stop_rule = StopRule(LOOSE_STOP_RULE.tolerance, max_iterations=5)
    clusters = fit(
        inputs.points(spark, data_dir), initial_centroids, stop_rule, tie=1e-9
    ).clusters()
    return clusters.select(
        "cluster_id", *xyz("centroid"), "n", zero_below_noise_floor("sse"), "rounds"
    )


_FINE_MODEL = f"{sql.MODELS} WHERE model_name = 'fine'"
LARGE_K_FIT_SQL = f"""
{sql.lloyd(sql.POINTS, _FINE_MODEL, 0.5, limit=5, tie=1e-9)}
SELECT cluster_id, {sql.xyz("centroid")}, n, if(sse < 1e-9, 0, sse) AS sse, rounds FROM clusters
"""


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters to the embeddings, and return each cluster's size and SSE."""
    features = F.col("embedding").cast("array<double>").alias("features")
    points = read_table(spark, data_dir, "embeddings").select("vec_id", features)
    initial_centroids = seeds_to_centroids(
        draw_rows(points, EMBEDDING_WIDTH, 10, "vec_id")
    )
    return (
        fit(points, initial_centroids, STRICT_STOP_RULE)
        .clusters()
        .select("cluster_id", "n", "sse", "rounds")
    )


_EMBEDDINGS = sql.usable(
    "(SELECT vec_id, embedding::DOUBLE[] AS features FROM embeddings)", "vec_id", 64
)
CLUSTER_EMBEDDINGS_SQL = f"""
{sql.lloyd(_EMBEDDINGS, sql.sample_initial_centroids("FROM pts", 10), 0.001, width=64)}
SELECT cluster_id, n, sse, rounds FROM clusters
"""


def cluster_wide_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit 20 clusters to the spectra. Writes the ``centroids``, ``clusters`` (assignments) and ``quarantine`` tables."""
    output = output or new_scratch_path(spark, "spectra")
    spectra = read_table(spark, data_dir, "spectra")
    clustering = fit(
        spectra,
        seeds_to_centroids(draw_rows(spectra, SPECTRUM_WIDTH, 20, "spectrum_id")),
        LOOSE_STOP_RULE,
    )
    write_parquet(unusable(spectra, SPECTRUM_WIDTH), f"{output}/quarantine")
    write_parquet(
        assign(usable(spectra, SPECTRUM_WIDTH), clustering.centroids),
        f"{output}/clusters",
        ["cluster_id"],
    )
    stored_model = write_model(clustering.clusters(), f"{output}/centroids")
    return stored_model.select(
        "cluster_id", explode_vector("centroid"), "n", "sse", "rounds"
    )


CLUSTER_WIDE_VECTORS_SQL = f"""
{sql.lloyd(sql.SPECTRA, sql.sample_initial_centroids("FROM pts", 20), 0.5, width=32)}
SELECT cluster_id, (generate_subscripts(centroid, 1) - 1)::INT AS dim, unnest(centroid) AS coordinate, n, sse, rounds
FROM clusters
"""


def cluster_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster order lines, which have no unique id, by quantity, price and discount, for up to 20 iterations."""
    points = with_features(read_table(spark, data_dir, "lineitem"), ORDER_LINE_FEATURES)
    initial_centroids = init_along_diagonal(points, len(ORDER_LINE_FEATURES), 10)
    clusters = fit(
        points,
        initial_centroids,
        StopRule(LOOSE_STOP_RULE.tolerance, max_iterations=20),
    ).clusters()
    return clusters.select(
        "cluster_id", *xyz("centroid"), "n", "sse", "rounds", "converged"
    )


_ORDER_LINES = sql.usable(
    "(SELECT row_number() OVER () AS line, [l_quantity, l_extendedprice, l_discount] AS features FROM lineitem)",
    "line",
)
_DIAGONAL_CENTROIDS = f"""
SELECT 10 AS model, cluster_id, {sql.per_axis("low[#] + (high[#] - low[#]) * (cluster_id + 0.5) / 10")} AS centroid
FROM (SELECT {sql.per_axis("min(features[#])")} AS low, {sql.per_axis("max(features[#])")} AS high FROM pts),
     range(10) ids(cluster_id)
"""
CLUSTER_TABLE_COLUMNS_SQL = f"""
{sql.lloyd(_ORDER_LINES, _DIAGONAL_CENTROIDS, 0.5, limit=20)}
SELECT cluster_id, {sql.xyz("centroid")}, n, sse, rounds, converged FROM clusters
"""
