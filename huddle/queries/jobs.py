"""Queries that run the directory-based batch jobs against the source tables.

Text tables are first exported to ``<output>/input``. Reruns reuse a completed export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.plans import audit, resumable, text_jobs
from huddle.queries import inputs, sql
from huddle.queries.inputs import (
    LOOSE_STOP_RULE,
    STRICT_STOP_RULE,
    zero_below_noise_floor,
    xyz,
)
from huddle.runtime import new_scratch_path
from huddle.sources.tables import read_table, table_path
from huddle.sources.text import export_lines_cached, escape_leading_bom

PASSES_IN_FIRST_RUN = 5


def clean_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw uploads, write them as lines of three numeric fields, and return the written lines."""
    output = output or new_scratch_path(spark, "clean")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "raw_lines"), f"{output}/input"
    )
    return text_jobs.clean_job(spark, input_path, f"{output}/result")


CLEAN_JOB_SQL = f"SELECT cleaned FROM ({sql.NUMERIC_LINES})"


def cluster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit 20 randomly initialized clusters to ``point_lines``, write the assignments and return the centroids."""
    output = output or new_scratch_path(spark, "cluster")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "point_lines"), f"{output}/input"
    )
    clusters = text_jobs.cluster_job(
        spark, input_path, 20, LOOSE_STOP_RULE.tolerance, f"{output}/result"
    )
    coordinate_cols = [*xyz("start", "start_"), *xyz("centroid")]
    return clusters.select(
        "cluster_id", *coordinate_cols, "n", "sse", "rounds", "total_points"
    )


def sweep_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each listed k to ``point_lines`` and write assignments. ``n`` is the cluster size in the last iteration."""
    output = output or new_scratch_path(spark, "sweep")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "point_lines"), f"{output}/input"
    )
    k_path = export_lines_cached(spark, table_path(data_dir, "k_lines"), f"{output}/k")
    clusters = text_jobs.sweep_job(
        spark, input_path, k_path, STRICT_STOP_RULE.tolerance, f"{output}/result"
    )
    coordinate_cols = [*xyz("start", "start_"), *xyz("centroid")]
    n = F.col("n_last_round").alias("n")
    return clusters.select(
        "k", "cluster_id", *coordinate_cols, n, "rounds", "model_sse", "total_points"
    )


def clean_and_cluster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw uploads, fit ten clusters and assign the points in one run, counting the dropped lines."""
    output = output or new_scratch_path(spark, "clean-and-cluster")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "raw_lines"), f"{output}/input"
    )
    initial_centroids = inputs.load_initial_centroids(spark, data_dir)
    clusters = text_jobs.clean_and_cluster_job(
        spark,
        input_path,
        initial_centroids,
        STRICT_STOP_RULE.tolerance,
        f"{output}/result",
    )
    return clusters.select(
        "cluster_id", *xyz("centroid"), "n", "sse", "rounds", "dropped_lines"
    )


_READINGS = f"SELECT row_number() OVER () AS id, features FROM ({sql.CLASSIFIED_LINES}) WHERE outcome = 'kept'"
CLEAN_AND_CLUSTER_JOB_SQL = f"""
{sql.lloyd(_READINGS, sql.INITIAL_CENTROIDS_K10, 0.001)}
SELECT cluster_id, {sql.xyz("centroid")}, n, sse, rounds,
       (SELECT count(*) FROM raw_lines) - (SELECT count(*) FROM pts) AS dropped_lines
FROM clusters
"""


def label_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign ``point_lines`` to the live model's clusters without fitting, and quarantine invalid lines."""
    output = output or new_scratch_path(spark, "label")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "point_lines"), f"{output}/input"
    )
    assignments = text_jobs.label_job(
        spark, input_path, inputs.model(spark, data_dir), f"{output}/result"
    )
    return assignments.select(*xyz("features"), "cluster_id", "sq_dist")


LABEL_JOB_SQL = f"""
SELECT {sql.xyz("features")}, cluster_id, sq_dist
FROM ({sql.nearest(sql.usable(f"({sql.LINE_VECTORS})", "line_id"), sql.LIVE_MODEL)})
"""


def audit_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse models from saved console output, flag malformed ones, and evaluate the rest on the points."""
    output = output or new_scratch_path(spark, "audit")
    input_path = export_lines_cached(
        spark, table_path(data_dir, "point_lines"), f"{output}/input"
    )
    line_position = F.row_number().over(Window.partitionBy("file").orderBy("line_no"))
    report_lines = read_table(spark, data_dir, "report_lines")
    numbered_lines = report_lines.withColumn("file", F.md5("report_name")).withColumn(
        "place", line_position
    )
    reports_path = new_scratch_path(spark, "reports")
    report_text = numbered_lines.sortWithinPartitions("file", "place").select(
        "file", escape_leading_bom(F.col("place") == 1)
    )
    report_text.write.partitionBy("file").text(reports_path)
    sections = audit.audit_reports_job(
        spark, reports_path, input_path, f"{output}/result"
    )
    join_keys = {
        "file": F.regexp_extract("report", r"file=(\w+)", 1),
        "place": F.col("section"),
    }
    audit_results = sections.withColumns(join_keys).join(
        numbered_lines, list(join_keys)
    )
    return audit_results.select(
        "report_name",
        "line_no",
        "centroids",
        "is_sound",
        "width",
        "n",
        "sse",
        zero_below_noise_floor("delta"),
    )


AUDIT_REPORTS_JOB_SQL = rf"""
WITH headings AS (
    SELECT report_name, line_no AS section,
           regexp_extract(line, '^\*{{10}} Final centers computed for k=([0-9]+) \*{{10}}$', 1) AS k
    FROM report_lines WHERE line = 'Final centers:' OR k <> ''),
listed AS (
    SELECT l.report_name, section,
           if(k = '', row_number() OVER (PARTITION BY l.report_name, section ORDER BY line_no) - 1,
              TRY_CAST(split_part(line, ' ', 1) AS BIGINT)) AS id,
           list_transform(string_split(regexp_extract(line, '\((.*)\)$', 1), ','),
                          lambda token: {sql.number("token")}) AS centroid
    FROM report_lines l ASOF JOIN headings h ON l.report_name = h.report_name AND line_no > section
    WHERE regexp_matches(line, if(k = '', '^', '^[0-9]+ -> ') || 'DenseVector\(')),
judged AS (
    SELECT report_name, section, count(centroid)::INT AS centroids,
           coalesce(bool_and(len(list_filter(centroid, lambda v: isfinite(v))) = len(centroid))
               AND min(len(centroid)) = max(len(centroid))
               AND (k = '' OR TRY_CAST(k AS BIGINT) = centroids AND list(id ORDER BY id) = range(1, centroids + 1)),
               false) AS is_sound,
           if(is_sound, min(len(centroid)), NULL)::INT AS width
    FROM headings LEFT JOIN listed USING (report_name, section) GROUP BY report_name, section, k),
labelled AS (
    SELECT report_name, section, id, centroid, features,
           list_sum(list_transform(list_zip(features, centroid), lambda pair: (pair[1] - pair[2]) ** 2)) AS sq_dist
    FROM judged JOIN listed USING (report_name, section) JOIN ({sql.LINE_VECTORS})
        ON {sql.is_valid_point("features", "width")}
    QUALIFY row_number() OVER (PARTITION BY report_name, section, line_id ORDER BY sq_dist, id) = 1),
errors AS (SELECT report_name, section, count(*) AS n, sum(sq_dist) AS sse FROM labelled GROUP BY ALL),
moves AS (
    SELECT report_name, section, sum(move) AS delta FROM (
        SELECT report_name, section, id, dim, (avg(features[dim]) - min(centroid[dim])) ** 2 AS move
        FROM (SELECT *, generate_subscripts(features, 1) AS dim FROM labelled) GROUP BY ALL)
    GROUP BY ALL HAVING delta >= 1e-9)
SELECT report_name, section AS line_no, centroids, is_sound, width, if(is_sound, coalesce(n, 0), NULL) AS n,
       if(is_sound, coalesce(sse, 0), NULL) AS sse, if(is_sound, coalesce(delta, 0), NULL) AS delta
FROM judged LEFT JOIN errors USING (report_name, section) LEFT JOIN moves USING (report_name, section)
"""


def resume_sweep_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit every k in two runs: the first stops after five passes and the second resumes from its checkpoint."""
    output = output or new_scratch_path(spark, "resumable-sweep")
    points = inputs.points(spark, data_dir)
    initial_centroids_by_k = inputs.load_initial_centroids_by_k(spark, data_dir)
    resumable.resumable_sweep(
        points,
        initial_centroids_by_k,
        output,
        STRICT_STOP_RULE,
        max_passes=PASSES_IN_FIRST_RUN,
    )
    final_centroids = resumable.resumable_sweep(
        points, initial_centroids_by_k, output, STRICT_STOP_RULE
    )
    rounds_after_restart = F.col("rounds_this_run").alias("rounds_after_restart")
    return final_centroids.select(
        "k", "cluster_id", *xyz("centroid"), "rounds", rounds_after_restart
    )


RESUME_SWEEP_JOB_SQL = f"""
{sql.lloyd(sql.POINTS, sql.INITIAL_CENTROIDS, 0.001)}
SELECT model AS k, cluster_id, {sql.xyz("centroid")}, rounds, greatest(rounds - 5, 0) AS rounds_after_restart
FROM fitted
"""


def warm_start_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the live model after each quarter on all readings to date, and keep every version."""
    quarter = F.trunc(F.to_date("received_at"), "quarter")
    points = inputs.points(spark, data_dir)
    live_model = inputs.model(spark, data_dir)
    versions = resumable.refit_by_period(
        points,
        live_model,
        quarter,
        output or new_scratch_path(spark, "refits"),
        LOOSE_STOP_RULE,
    )
    return versions.select(
        F.col("period").alias("quarter_start"),
        "cluster_id",
        *xyz("centroid"),
        "n",
        "rounds",
    )
