"""Incremental maintenance of stored labels and cluster statistics after data corrections and model changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.plans.upkeep import IncrementalClusterStats, LabelTable
from huddle.queries import inputs, sql
from huddle.runtime import new_scratch_path
from huddle.sources.tables import read_table
from huddle.streaming.arrivals import split_by_range

NUM_MERGE_BATCHES = 3

_POINTS_AFTER_CHANGES = """(
SELECT point_id, if(is_deleted, NULL, features) AS features, change_id FROM point_changes
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT point_id, features, NULL FROM points ANTI JOIN point_changes USING (point_id))"""
_ASSIGNMENTS_AFTER_CHANGES = sql.nearest(
    sql.usable(_POINTS_AFTER_CHANGES), sql.LIVE_MODEL
)


def upsert_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the label table, merge batches of changes into it in arrival order, and return the result."""
    output = output or new_scratch_path(spark, "label-table")
    table = LabelTable.create(
        inputs.points(spark, data_dir), inputs.model(spark, data_dir), output
    )
    for batch in split_by_range(
        read_table(spark, data_dir, "point_changes"), "change_id", NUM_MERGE_BATCHES
    ):
        table.merge(batch)
    return table.read().select("point_id", "cluster_id", "sq_dist", "change_id")


UPSERT_ASSIGNMENTS_SQL = f"SELECT point_id, cluster_id, sq_dist, change_id FROM ({_ASSIGNMENTS_AFTER_CHANGES})"


def incremental_cluster_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-cluster counts and means, then update them incrementally from only the changed readings."""
    points = inputs.points(spark, data_dir)
    output = output or new_scratch_path(spark, "cluster-figures")
    stats = IncrementalClusterStats.create(
        points, inputs.model(spark, data_dir), output
    )
    stats.apply(read_table(spark, data_dir, "point_changes"), points)
    return stats.read().select(
        "cluster_id", "n_before", "n_left", "n_joined", "n_after", *inputs.xyz("mean")
    )


INCREMENTAL_CLUSTER_STATS_SQL = f"""
WITH figures AS (
    SELECT cluster_id, count(earlier.point_id) AS n_before, count(*) - count(later.point_id) AS n_left,
           count(*) - n_before AS n_joined, count(later.point_id) AS n_after,
           if(n_after > 0, {sql.per_axis("avg(later.features[#])")}, NULL) AS mean
    FROM ({sql.LIVE_ASSIGNMENTS}) earlier FULL JOIN ({_ASSIGNMENTS_AFTER_CHANGES}) later USING (id, cluster_id) GROUP BY cluster_id)
SELECT cluster_id, coalesce(n_before, 0) AS n_before, coalesce(n_left, 0) AS n_left, coalesce(n_joined, 0) AS n_joined,
       coalesce(n_after, 0) AS n_after, {sql.xyz("coalesce(mean, centroid)")}
FROM ({sql.LIVE_MODEL}) LEFT JOIN figures USING (cluster_id)
"""


def relabel_after_model_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the stored labels from the live model to the next one, and return the readings that change cluster."""
    models = inputs.load_models_by_name(spark, data_dir)
    output = output or new_scratch_path(spark, "label-table")
    reassigned = LabelTable.create(
        inputs.points(spark, data_dir), models["live"], output
    ).relabel(models["next"])
    new_label_cols = [
        F.col(name).alias(f"new_{name}") for name in ("cluster_id", "sq_dist")
    ]
    return reassigned.select(
        "point_id", "old_cluster_id", "old_sq_dist", *new_label_cols
    )


RELABEL_AFTER_MODEL_CHANGE_SQL = f"""
SELECT id AS point_id, a.cluster_id AS old_cluster_id, a.sq_dist AS old_sq_dist, b.cluster_id AS new_cluster_id,
       b.sq_dist AS new_sq_dist
FROM ({sql.LIVE_ASSIGNMENTS}) a JOIN ({sql.nearest(sql.POINTS, sql.NEXT_MODEL)}) b USING (id) WHERE a.cluster_id <> b.cluster_id
"""
