"""Map clusters to ground-truth labels, and classify points by their nearest label centroid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from huddle.centroids import MAX_MODEL_VALUES, Centroids
from huddle.functions.columns import most_frequent
from huddle.functions.vectors import mean_from_sum, vector_sum
from huddle.operators.assignment import assign_from_table, members
from huddle.operators.ordering import with_row_numbers
from huddle.operators.points import usable
from huddle.runtime import SMALL_TABLE_ROWS, broadcast_if_small, create_local_dataframe


def compute_label_purity(
    points: DataFrame, centroids: Centroids, label_col: str
) -> DataFrame:
    """Return ``n_labelled``, the modal ``top_label`` and its share, ``purity``, per cluster with labelled points."""
    counts = (
        members(points.filter(F.isnotnull(label_col)), centroids)
        .groupBy("cluster_id", label_col)
        .count()
    )
    return counts.groupBy("cluster_id").agg(
        F.sum("count").alias("n_labelled"),
        most_frequent(label_col, "count").alias("top_label"),
        (F.max("count") / F.sum("count")).alias("purity"),
    )


def fit_label_centroids(
    points: DataFrame, width: int, label_col: str, few_labels: int | None = None
) -> DataFrame:
    """Return one row per non-null ``label`` with the ``centroid`` of its ``n`` valid rows and a ``cluster_id``.

    Ids are zero-based and follow label order. They are assigned on the driver for up to ``few_labels`` labels, and
    by a distributed sort otherwise.
    """
    few_labels = few_labels or min(SMALL_TABLE_ROWS, MAX_MODEL_VALUES // width)
    means = (
        usable(points.filter(F.isnotnull(label_col)), width)
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count("*").alias("n"), vector_sum("features", width).alias("total"))
        .select("label", mean_from_sum("total", F.col("n")).alias("centroid"), "n")
    )
    collected_means = means.limit(few_labels + 1).toArrow()
    if collected_means.num_rows == 0:
        raise ValueError(f"no usable row has a {label_col}")
    if collected_means.num_rows > few_labels:
        return with_row_numbers(means, [], ["label"], "cluster_id")
    rows = [
        (*row.values(), cluster_id)
        for cluster_id, row in enumerate(collected_means.sort_by("label").to_pylist())
    ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        StructType([*means.schema, StructField("cluster_id", LongType())]),
    )


def classify(points: DataFrame, width: int, label_centroids: DataFrame) -> DataFrame:
    """Return valid rows with the ``predicted`` label of the nearest centroid (the first on a tie) and ``sq_dist``."""
    labels = broadcast_if_small(
        label_centroids.select("cluster_id", F.col("label").alias("predicted"))
    )
    return (
        assign_from_table(usable(points, width), label_centroids)
        .join(labels, "cluster_id")
        .drop("cluster_id")
    )
