"""Detection of outliers and ambiguous cluster assignments, and imputation of missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.columns import with_computed_columns
from huddle.functions.vectors import is_finite, is_valid_vector, squared_distance
from huddle.operators.assignment import assign_two_nearest, members
from huddle.operators.ordering import exact_percentiles


def with_radii(
    points: DataFrame, centroids: Centroids, percentile: int = 99
) -> DataFrame:
    """Return the centroid table with ``radius``, the exact ``percentile`` of the squared distances in each cluster.

    An empty cluster has a null radius.
    """
    stats = exact_percentiles(
        members(points.select("features"), centroids),
        ["cluster_id"],
        "sq_dist",
        [percentile],
    )
    radii = stats.select("cluster_id", F.col("value").alias("radius"))
    return centroids.to_table(points.sparkSession).join(radii, "cluster_id", "left")


def flag_novel(points: DataFrame, model: DataFrame) -> DataFrame:
    """Assign valid points to clusters using a table from ``with_radii``, and add an ``is_novel`` flag.

    A point is novel if it lies outside its cluster's radius, or if that radius is null.
    """
    centroids = Centroids.from_table(model)
    labelled = members(points, centroids).join(
        F.broadcast(model.select("cluster_id", "radius")), "cluster_id"
    )
    return labelled.withColumn(
        "is_novel", F.coalesce(F.col("sq_dist") > F.col("radius"), F.lit(True))
    )


def find_outliers(
    points: DataFrame, centroids: Centroids, percentile: int = 99
) -> DataFrame:
    """Return the labelled points that lie strictly outside the ``radius`` of their assigned cluster."""
    return (
        flag_novel(points, with_radii(points, centroids, percentile))
        .filter("is_novel")
        .drop("is_novel")
    )


def find_ambiguous_points(
    points: DataFrame, centroids: Centroids, min_ratio: float = 0.8
) -> DataFrame:
    """Return the points nearly equidistant from their two nearest centroids.

    A point qualifies if its ``sq_dist`` is at least ``min_ratio`` times its ``second_sq_dist``.
    """
    return assign_two_nearest(points, centroids).filter(
        F.col("sq_dist") >= min_ratio * F.col("second_sq_dist")
    )


def impute_missing_values(points: DataFrame, donors: Centroids) -> DataFrame:
    """Impute vectors of the expected width in which some, but not all, elements are null, NaN or infinite.

    Missing values are copied from the nearest donor centroid, measured over the finite elements. Returns only the
    imputed rows, with the completed ``features``, the donor's ``cluster_id`` and ``n_filled``.
    """

    def impute_from(donor: Column) -> Column:
        imputed = F.zip_with(
            "features",
            donor["centroid"],
            lambda x, fill: F.when(is_finite(x), x).otherwise(fill),
        )
        distance = squared_distance(imputed, donor["centroid"])
        return F.struct(
            distance, donor["cluster_id"].alias("cluster_id"), imputed.alias("features")
        )

    width = donors.width
    incomplete = points.filter(
        (F.size("features") == width) & ~is_valid_vector("features", width)
    )
    n_missing = F.size(F.filter("features", lambda value: ~is_finite(value)))
    return (
        with_computed_columns(
            incomplete,
            {
                "n_filled": n_missing,
                "_best": F.array_min(F.transform(donors.to_column(), impute_from)),
            },
        )
        .filter(F.col("n_filled") < width)
        .withColumns(
            {
                "features": F.col("_best.features"),
                "cluster_id": F.col("_best.cluster_id"),
            }
        )
        .drop("_best")
    )
