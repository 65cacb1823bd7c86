"""Queries for model evaluation and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.centroids import Centroids
from huddle.operators import comparison, scores, selection
from huddle.operators.blocks import PointBlocks
from huddle.operators.cleaning import k_values
from huddle.operators.kmeans import fit, sweep
from huddle.operators.labels import compute_label_purity
from huddle.operators.lloyd import fit_until_converged
from huddle.operators.seeding import seeds_to_centroids, draw_rows
from huddle.queries import inputs, sql
from huddle.queries.fits import SWEEP_SQL
from huddle.queries.inputs import (
    HOLDOUT_START_DATE,
    LOOSE_STOP_RULE,
    POINT_WIDTH,
    SPECTRUM_WIDTH,
    STRICT_STOP_RULE,
    xyz,
)
from huddle.runtime import materialize, repartition_if_few_splits
from huddle.sources.tables import read_table


def sse_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elbow curve (SSE by k) for choosing the number of clusters."""
    clustering = sweep(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
        STRICT_STOP_RULE,
    )
    return selection.compute_elbow_curve(clustering).select(
        "k", "rounds", "converged", "sse", "sse_ratio"
    )


SSE_BY_K_SQL = f"""
{SWEEP_SQL}
SELECT *, sse / nullif(lag(sse) OVER (ORDER BY k), 0) AS sse_ratio
FROM (SELECT model AS k, rounds, converged, sum(sse) AS sse FROM clusters GROUP BY ALL)
"""


def _fit_sweep_models(blocks: PointBlocks, data_dir: str) -> dict[int, Centroids]:
    fit_results = fit_until_converged(
        blocks,
        inputs.load_initial_centroids_by_k(blocks.spark, data_dir),
        STRICT_STOP_RULE,
    )
    return {k: result.centroids for k, result in fit_results.items()}


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster separation for each fitted k as the exact mean silhouette score over all readings."""
    with inputs.load_point_blocks(spark, data_dir) as blocks:
        return scores.compute_silhouette_scores(
            blocks, _fit_sweep_models(blocks, data_dir)
        )


def holdout_sse_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each k on readings before October and evaluate it on the later ones to see which model generalizes."""
    train, test = inputs.load_train_test_split(spark, data_dir)
    return selection.compute_holdout_errors(
        train,
        test,
        inputs.load_initial_centroids_by_k(spark, data_dir),
        STRICT_STOP_RULE,
    )


_TRAIN_POINTS = f"{sql.POINTS} AND received_at < '{HOLDOUT_START_DATE}'"
HOLDOUT_SSE_BY_K_SQL = f"""
{sql.lloyd(_TRAIN_POINTS, sql.INITIAL_CENTROIDS, 0.001)}
SELECT model AS k, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       avg(sq_dist) FILTER (trains) AS train_mse, avg(sq_dist) FILTER (NOT trains) AS test_mse
FROM (SELECT *, received_at < '{HOLDOUT_START_DATE}' AS trains FROM ({sql.nearest(sql.POINTS, "FROM fitted")}))
GROUP BY model
"""


def cluster_flow_across_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings shared by fitted clusters at consecutive k values to show how they split and merge."""
    with inputs.load_point_blocks(spark, data_dir) as blocks:
        return materialize(
            comparison.compute_cluster_transitions(
                blocks, _fit_sweep_models(blocks, data_dir)
            )
        )


CLUSTER_FLOW_ACROSS_K_SQL = f"""
{SWEEP_SQL}
SELECT *, n / sum(n) OVER (PARTITION BY k, from_cluster_id) AS share
FROM (SELECT a.model AS k, a.cluster_id AS from_cluster_id, b.cluster_id AS to_cluster_id, count(*) AS n
      FROM labelled a JOIN labelled b ON a.id = b.id AND a.model + 1 = b.model GROUP BY ALL)
"""


def model_validity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored models on cluster compactness and separation."""
    with inputs.load_point_blocks(spark, data_dir) as blocks:
        return scores.compute_validity_scores(
            blocks, inputs.load_models_by_name(spark, data_dir), "model_name string"
        )


_ASSIGNMENTS_PER_MODEL = sql.nearest(sql.POINTS, sql.MODELS)
MODEL_VALIDITY_SCORES_SQL = f"""
WITH centred AS (
    SELECT *, {sql.per_axis("avg(features[#]) OVER (PARTITION BY model, cluster_id)")} AS mean,
           {sql.per_axis("avg(features[#]) OVER (PARTITION BY model)")} AS overall
    FROM ({_ASSIGNMENTS_PER_MODEL})),
shapes AS MATERIALIZED (
    SELECT model, cluster_id, any_value(mean) AS centre, count(*) AS n,
           sum({sql.distance("features", "mean")}) AS inside,
           avg(sqrt({sql.distance("features", "mean")})) AS spread, sum({sql.distance("mean", "overall")}) AS apart
    FROM centred GROUP BY model, cluster_id),
rated AS (
    SELECT *, (SELECT max((a.spread + b.spread) / sqrt({sql.distance("a.centre", "b.centre")}))
               FROM shapes b WHERE b.model = a.model AND b.cluster_id <> a.cluster_id) AS worst
    FROM shapes a)
SELECT model AS model_name, count(*)::INT AS clusters, sum(inside) AS within_ss, sum(apart) AS between_ss,
       CASE WHEN clusters > 1 AND within_ss > 0 THEN between_ss / (clusters - 1) / (within_ss / (sum(n) - clusters)) END
           AS variance_ratio,
       avg(worst) AS davies_bouldin
FROM rated GROUP BY model
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index and NMI for each pair of stored models, independent of cluster numbering."""
    return comparison.compute_agreement_metrics(
        inputs.load_point_blocks(spark, data_dir),
        inputs.load_models_by_name(spark, data_dir),
    )


MODEL_AGREEMENT_SQL = f"""
WITH labels AS MATERIALIZED ({_ASSIGNMENTS_PER_MODEL}),
counts AS (
    SELECT a.model AS model_a, b.model AS model_b, grouping(a.cluster_id, b.cluster_id) AS level, count(*) AS size,
           max(count(*)) OVER (PARTITION BY a.model, b.model) AS n
    FROM labels a JOIN labels b ON a.id = b.id AND a.model < b.model
    GROUP BY a.model, b.model, CUBE (a.cluster_id, b.cluster_id)),
levels AS (
    SELECT model_a, model_b, n, level, sum(size * (size - 1) / 2) AS pairs, sum(size / n * ln(n / size)) AS entropy
    FROM counts GROUP BY ALL)
SELECT model_a, model_b, n,
       coalesce((p[1] - p[2] * p[3] / nullif(p[4], 0)) / nullif((p[2] + p[3]) / 2 - p[2] * p[3] / p[4], 0), 1)
           AS adjusted_rand,
       coalesce((h[2] + h[3] - h[1]) / nullif((h[2] + h[3]) / 2, 0), 1) AS nmi
FROM (SELECT model_a, model_b, n, list(pairs ORDER BY level) AS p, list(entropy ORDER BY level) AS h
      FROM levels GROUP BY ALL)
"""


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster of the candidate model to a live cluster, to check cluster ids before rollout."""
    models = inputs.load_models_by_name(spark, data_dir)
    return comparison.match_clusters(
        inputs.load_point_blocks(spark, data_dir), models["live"], models["next"]
    )


MATCH_CLUSTERS_SQL = f"""
WITH shared AS (
    SELECT b.cluster_id AS new_cluster_id, a.cluster_id AS old_cluster_id, count(*) AS n_shared
    FROM ({sql.LIVE_ASSIGNMENTS}) a JOIN ({sql.nearest(sql.POINTS, sql.NEXT_MODEL)}) b USING (id) GROUP BY ALL),
scored AS (
    SELECT *, sum(n_shared) OVER (PARTITION BY new_cluster_id)::BIGINT AS n,
           n_shared / (n + sum(n_shared) OVER (PARTITION BY old_cluster_id) - n_shared) AS jaccard
    FROM shared)
SELECT new_cluster_id, old_cluster_id, n, n_shared, jaccard,
       row_number() OVER (PARTITION BY old_cluster_id ORDER BY jaccard DESC, new_cluster_id) = 1 AS is_mutual
FROM scored QUALIFY row_number() OVER (PARTITION BY new_cluster_id ORDER BY jaccard DESC, old_cluster_id) = 1
"""


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters to the spectra, ignoring labels, and return each one's most frequent material and purity."""
    spectra = read_table(spark, data_dir, "spectra")
    clustering = fit(
        spectra,
        seeds_to_centroids(draw_rows(spectra, SPECTRUM_WIDTH, 10, "spectrum_id")),
        LOOSE_STOP_RULE,
    )
    purity = compute_label_purity(
        spectra, clustering.centroids, "material"
    ).withColumnRenamed("top_label", "top_material")
    return (
        clustering.clusters()
        .select("cluster_id", "n")
        .join(purity, "cluster_id", "left")
        .fillna({"n_labelled": 0})
    )


CLUSTER_LABEL_PURITY_SQL = f"""
{sql.lloyd(sql.SPECTRA, sql.sample_initial_centroids("FROM pts", 10), 0.5, width=32)},
materials AS (SELECT cluster_id, material, count(*) AS size FROM labelled WHERE material IS NOT NULL GROUP BY ALL)
SELECT cluster_id, n, coalesce(sum(size), 0)::BIGINT AS n_labelled,
       first(material ORDER BY size DESC, material) AS top_material, max(size) / sum(size) AS purity
FROM clusters LEFT JOIN materials USING (cluster_id) GROUP BY cluster_id, n
"""


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among the listed k values by the gap statistic, using uniform reference data over the same ranges."""
    ks = k_values(read_table(spark, data_dir, "k_lines"))
    return selection.compute_gap_statistic(
        repartition_if_few_splits(inputs.points(spark, data_dir)),
        POINT_WIDTH,
        ks,
        "point_id",
        LOOSE_STOP_RULE,
    )


def bootstrap_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of ten fitted clusters by how well each is recovered across 20 bootstrap resamples."""
    points = repartition_if_few_splits(inputs.points(spark, data_dir))
    initial_centroids = inputs.load_initial_centroids(spark, data_dir)
    stability = selection.compute_bootstrap_stability(
        points, initial_centroids, "point_id", LOOSE_STOP_RULE
    )
    return stability.select(
        "cluster_id",
        *xyz("centroid"),
        *stability.drop("cluster_id", "centroid").columns,
    )
