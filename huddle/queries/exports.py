"""Export cluster assignments and centroids for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.vectors import format_vector
from huddle.operators.assignment import assign_each
from huddle.operators.kmeans import fit, sweep
from huddle.operators.points import usable
from huddle.queries import inputs, sql
from huddle.queries.inputs import LOOSE_STOP_RULE, POINT_WIDTH, xyz
from huddle.runtime import new_scratch_path
from huddle.sources import reports
from huddle.sources.tables import write_table


def format_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid reading as text that round-trips to exactly the same vector."""
    points = usable(inputs.points(spark, data_dir), POINT_WIDTH)
    return points.select("point_id", format_vector(F.col("features")).alias("vector"))


def sink_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the live model's assignments partitioned by cluster, and return the written table."""
    rows = inputs.load_live_assignments(spark, data_dir).select(
        "cluster_id", "point_id", *xyz("features")
    )
    return write_table(
        rows, output or new_scratch_path(spark, "clusters"), ["cluster_id"]
    )


SINK_CLUSTERS_SQL = (
    f"SELECT cluster_id, point_id, {sql.xyz('features')} FROM ({sql.LIVE_ASSIGNMENTS})"
)


def sink_sweep_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the assignments for each set of initial centroids partitioned by k, and return the written table."""
    assignments = assign_each(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
    )
    rows = assignments.select("k", "cluster_id", "point_id", *xyz("features"))
    return write_table(rows, output or new_scratch_path(spark, "clusters-per-k"), ["k"])


_ASSIGNMENTS_PER_K = sql.nearest(sql.POINTS, sql.INITIAL_CENTROIDS)
SINK_SWEEP_CLUSTERS_SQL = f"SELECT model AS k, cluster_id, point_id, {sql.xyz('features')} FROM ({_ASSIGNMENTS_PER_K})"

_ID_RANGE = {"first_id": "first_point_id", "last_id": "last_point_id"}


def cluster_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the live model's cluster members as text, sorted by id with up to 1,000 per line."""
    lines = reports.build_member_lines(
        inputs.load_live_assignments(spark, data_dir), "point_id"
    )
    reports.write_member_lines(
        lines, output or new_scratch_path(spark, "members"), reports.format_arrow_line()
    )
    return (
        lines.withColumn("members", reports.format_members())
        .drop("vectors")
        .withColumnsRenamed(_ID_RANGE)
    )


def order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id range of each line in a sweep's member lists, ordered by k, cluster and line number."""
    assignments = assign_each(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
    )
    return reports.build_member_line_index(
        assignments, "point_id", ["k"]
    ).withColumnsRenamed(_ID_RANGE)


ORDER_CLUSTERS_SQL = f"""
SELECT model AS k, cluster_id, line_no, count(*) AS n, min(id) AS first_point_id, max(id) AS last_point_id
FROM (SELECT *, (row_number() OVER (PARTITION BY model, cluster_id ORDER BY id) - 1) // 1000 AS line_no FROM ({_ASSIGNMENTS_PER_K}))
GROUP BY ALL ORDER BY ALL
"""


def centroid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters, and report the final centroids as lines of text in id order."""
    clustering = fit(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids(spark, data_dir),
        LOOSE_STOP_RULE,
    )
    return reports.cluster_report(clustering.clusters())


def sweep_centroid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every k, and report the final centroids as lines of text with a heading per model."""
    clustering = sweep(
        inputs.points(spark, data_dir),
        inputs.load_initial_centroids_by_k(spark, data_dir),
        LOOSE_STOP_RULE,
    )
    return reports.sweep_report(clustering.clusters())
