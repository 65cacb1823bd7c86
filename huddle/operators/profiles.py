"""Profiling statistics for points and their clusters. All use map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.columns import most_frequent
from huddle.functions.draws import DEFAULT_SEED, random_sort_key
from huddle.functions.vectors import coordinates, mean_from_sum, squared_distance
from huddle.operators.assignment import members
from huddle.operators.ordering import compute_bottom_k_bounds, exact_percentiles
from huddle.operators.points import require_points, usable
from huddle.operators.updates import compute_cluster_stats

_SKETCH_BITS = 14


def compute_coordinate_stats(
    points: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``min_value``, ``max_value``, ``mean`` and ``stddev`` per group and ``dim`` of valid points.

    ``stddev`` is the population standard deviation, and is exactly 0 for a constant coordinate.
    """
    dim_stats = [
        F.struct(
            F.lit(dim).alias("dim"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean"),
            F.when(F.min(value) == F.max(value), 0.0)
            .otherwise(F.stddev_pop(value))
            .alias("stddev"),
        )
        for dim, value in enumerate(coordinates("features", width))
    ]
    stats_df = points.groupBy(*keys).agg(
        F.count("*").alias("n"), F.array(*dim_stats).alias("dims")
    )
    return stats_df.select(*keys, "n", F.inline("dims"))


def collect_coordinate_stats(
    points: DataFrame, width: int, *stat_names: str
) -> list[np.ndarray]:
    """Collect the named ``compute_coordinate_stats`` columns over all valid points, one vector per statistic."""
    stats = (
        compute_coordinate_stats(usable(points, width), width).toArrow().sort_by("dim")
    )
    require_points(stats["n"][0].as_py())
    return [stats[name].to_numpy() for name in stat_names]


def compute_coordinate_percentiles(
    points: DataFrame, percentiles: Mapping[str, int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact percentiles per group and ``dim`` of valid points, one column per entry in ``percentiles``."""
    values_df = points.select(
        *keys, F.posexplode("features").alias("dim", "coordinate")
    )
    percentiles_df = exact_percentiles(
        values_df, [*keys, "dim"], "coordinate", list(percentiles.values())
    )
    pivot_exprs = [
        F.max(F.when(F.col("pct") == percent, F.col("value"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return percentiles_df.groupBy(*keys, "dim").agg(*pivot_exprs)


def profile_points(points: DataFrame, width: int) -> DataFrame:
    """Profile the input before fitting, returning one row per ``dim``.

    Extends ``compute_coordinate_stats`` with ``n_skipped``, ``distinct_vectors`` (the largest possible k), the exact
    ``median`` and ``p99``, and ``variance_share``, which shows how much the coordinate contributes to distances.
    """
    valid_df = usable(points, width)
    stats_df = compute_coordinate_stats(valid_df, width)
    arrow_stats = stats_df.toArrow()
    total_variance = sum(
        stddev * stddev for stddev in arrow_stats["stddev"].drop_null().to_pylist()
    )
    extra_columns = {
        "n_skipped": F.lit(points.count()) - F.col("n"),
        "distinct_vectors": F.lit(count_distinct_points(points, width)).cast("long"),
        "variance_share": F.try_divide(
            F.col("stddev") * F.col("stddev"), F.lit(float(total_variance))
        ),
    }
    percentiles_df = compute_coordinate_percentiles(valid_df, {"median": 50, "p99": 99})
    return (
        points.sparkSession.createDataFrame(arrow_stats, stats_df.schema)
        .withColumns(extra_columns)
        .join(percentiles_df, "dim", "left")
    )


def count_distinct_points(points: DataFrame, width: int) -> int:
    """Return the exact number of distinct valid vectors, treating 0 and -0 as equal."""
    return (
        usable(points, width).select(*coordinates("features", width)).distinct().count()
    )


def profile_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return coordinate stats and the exact ``median`` per ``cluster_id`` and ``dim``. Empty clusters have ``n`` 0."""
    labelled_df = members(points.select("features"), centroids)
    join_keys = ["cluster_id", "dim"]
    dims = F.explode(F.lit(list(range(centroids.width)))).alias("dim")
    return (
        centroids.to_table(points.sparkSession)
        .select("cluster_id", dims)
        .join(
            compute_coordinate_stats(labelled_df, centroids.width, ["cluster_id"]),
            join_keys,
            "left",
        )
        .join(
            compute_coordinate_percentiles(labelled_df, {"median": 50}, ["cluster_id"]),
            join_keys,
            "left",
        )
        .fillna({"n": 0})
    )


def find_exemplars(
    points: DataFrame, centroids: Centroids, id_col: str, per_cluster: int = 5
) -> DataFrame:
    """Return the distinct vectors nearest each centroid, with their 1-based ``place``, lowest id and ``copies`` count.

    An initial scan bounds the exemplar distance for each cluster, so only points within that bound are shuffled.
    """
    labelled_df = members(points, centroids)
    bounds_df = F.broadcast(
        compute_bottom_k_bounds(labelled_df, ["cluster_id"], "sq_dist", per_cluster)
    )
    return (
        labelled_df.join(bounds_df, "cluster_id")
        .filter(F.col("sq_dist") <= F.col("bound"))
        .groupBy("cluster_id", "sq_dist", F.col("features").alias("vector"))
        .agg(
            F.min(id_col).alias(id_col),
            F.min_by("features", id_col).alias("features"),
            F.count("*").alias("copies"),
        )
        .drop("vector")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("cluster_id").orderBy("sq_dist", id_col)
            ),
        )
        .filter(F.col("place") <= per_cluster)
    )


def sample_per_cluster(
    labelled_df: DataFrame, id_col: str, per_cluster: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample stratified by cluster, with a 1-based ``place``. Small clusters are kept in full."""
    # Spark applies the per-cluster limit within each task before shuffling for this window.
    row_number = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(random_sort_key(id_col, seed))
    )
    return labelled_df.withColumn("place", row_number).filter(
        F.col("place") <= per_cluster
    )


def compute_cluster_distribution(
    labelled_df: DataFrame, keys: Sequence[str], peak: Column | None = None
) -> DataFrame:
    """Summarize how each group's points are distributed across clusters.

    Returns ``n``, the number of ``clusters``, the ``main_cluster_id`` (lowest id on a tie), its ``main_share``,
    ``mean_sq_dist`` and ``peak``, the maximum of the given expression (the squared distance by default).
    """
    cluster_stats_df = labelled_df.groupBy(*keys, "cluster_id").agg(
        F.count("*").alias("members"),
        F.sum("sq_dist").alias("sse"),
        F.max("sq_dist" if peak is None else peak).alias("peak"),
    )
    return cluster_stats_df.groupBy(*keys).agg(
        F.sum("members").alias("n"),
        F.count("*").cast("int").alias("clusters"),
        most_frequent("cluster_id", "members").alias("main_cluster_id"),
        (F.max("members") / F.sum("members")).alias("main_share"),
        (F.sum("sse") / F.sum("members")).alias("mean_sq_dist"),
        F.max("peak").alias("peak"),
    )


def drift(points: DataFrame, centroids: Centroids, period: Column) -> DataFrame:
    """Compute drift metrics for every cluster in each non-empty ``period``.

    Returns ``n``, ``share``, the preceding period's ``previous_share``, the ``mean_sq_dist`` to the centroid, and
    ``drift``, the squared distance between the members' mean and the centroid.
    """
    stats_df = compute_cluster_stats(
        members(points, centroids).withColumn("period", period),
        centroids.width,
        ["period"],
    )
    map_entry = F.struct("cluster_id", F.struct("n", "vector_sum", "sse"))
    periods_df = stats_df.groupBy("period").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(map_entry)).alias("by_cluster"),
    )
    n = F.coalesce("own.n", F.lit(0))
    return (
        periods_df.select("*", F.inline(centroids.to_column()))
        .withColumn("own", F.try_element_at("by_cluster", F.col("cluster_id")))
        .select(
            "period",
            "cluster_id",
            n.alias("n"),
            (n / F.col("total")).alias("share"),
            (F.col("own.sse") / F.col("own.n")).alias("mean_sq_dist"),
            squared_distance(mean_from_sum("own.vector_sum", n), "centroid").alias(
                "drift"
            ),
        )
        .withColumn(
            "previous_share",
            F.lag("share").over(Window.partitionBy("cluster_id").orderBy("period")),
        )
    )


def estimate_distance_quantiles(
    labelled_df: DataFrame, percents: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate ``sq_dist`` per non-empty cluster and ``pct`` to within ``rank_error * n`` ranks. ``n`` is exact."""
    estimates = F.percentile_approx(
        "sq_dist", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    quantiles_df = labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
        "pct", "sq_dist"
    )
    return quantiles_df.select("cluster_id", "n", pairs)


def estimate_distinct_counts(
    labelled_df: DataFrame, width: int, source_col: str
) -> DataFrame:
    """Estimate the distinct ``vectors`` and non-null ``sources`` per non-empty cluster, alongside the exact ``n``.

    Theta sketches are exact up to 16,384 values and have a standard error of 0.8% above that. They retain the smallest
    hashes, so estimates are unaffected by duplicate rows or row order.
    """

    def estimate_cardinality(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_BITS))

    vector_hash = F.xxhash64(*[value + 0.0 for value in coordinates("features", width)])
    source_hash = F.when(F.isnotnull(source_col), F.xxhash64(source_col))
    return labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        estimate_cardinality(vector_hash).alias("vectors"),
        estimate_cardinality(source_hash).alias("sources"),
    )
