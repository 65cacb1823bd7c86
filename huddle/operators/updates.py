"""DataFrame operators for a single centroid update step, for callers that store their models in tables."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.centroids import Centroids, get_common_width
from huddle.functions.vectors import mean_from_sum, squared_distance, vector_sum
from huddle.operators.blocks import PointBlocks
from huddle.operators.tallies import tally
from huddle.runtime import create_local_dataframe


def compute_cluster_stats(
    labelled_df: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``vector_sum`` and ``sse`` for each non-empty cluster. Supports streaming DataFrames."""
    return labelled_df.groupBy(*keys, "cluster_id").agg(
        F.count("*").alias("n"),
        vector_sum("features", width).alias("vector_sum"),
        F.sum("sq_dist").alias("sse"),
    )


def compute_stats_per_model(
    points_df: DataFrame,
    models: Mapping[Hashable, Centroids],
    key_schema: str = "k int",
) -> DataFrame:
    """Compute statistics for every cluster of several models in one pass, without a row per point and model."""
    aggregates = tally(
        PointBlocks(points_df, get_common_width(models.values())), models
    )
    rows = [
        (key, *cluster_stats)
        for key, model in models.items()
        for cluster_stats in zip(
            model.ids, aggregates[key].n, aggregates[key].sums, aggregates[key].sse
        )
    ]
    schema = f"{key_schema}, cluster_id bigint, n bigint, vector_sum array<double>, sse double"
    return create_local_dataframe(points_df.sparkSession, rows, schema)


def with_cluster_means(stats_df: DataFrame) -> DataFrame:
    """Add each cluster's ``mean`` to the output of ``compute_cluster_stats``."""
    return stats_df.withColumn("mean", mean_from_sum("vector_sum", F.col("n")))


def move_centroids(
    centroids_df: DataFrame, stats_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join centroids to their cluster statistics and add ``new_centroid`` and ``shift``, the squared distance moved.

    An empty cluster gets zero-valued statistics and keeps its centroid.
    """
    updated_df = centroids_df.join(
        with_cluster_means(stats_df), [*keys, "cluster_id"], "left"
    ).withColumns(
        {
            "n": F.coalesce("n", F.lit(0)),
            "sse": F.coalesce("sse", F.lit(0.0)),
            "vector_sum": F.coalesce(
                "vector_sum", F.array_repeat(F.lit(0.0), F.size("centroid"))
            ),
            "new_centroid": F.coalesce("mean", "centroid"),
        }
    )
    return updated_df.withColumn(
        "shift", squared_distance("centroid", "new_centroid")
    ).drop("mean")


def with_delta(updated_df: DataFrame, key_col: str = "k") -> DataFrame:
    """Add ``delta``, the sum of each model's shifts, which a fit compares with its convergence tolerance."""
    return updated_df.withColumn(
        "delta", F.sum("shift").over(Window.partitionBy(key_col))
    )
