"""Queries for centroid initialization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import extremes, seeding, summaries
from huddle.operators.blocks import PointBlocks
from huddle.operators.cleaning import k_values
from huddle.operators.tallies import tally
from huddle.queries import inputs, sql
from huddle.queries.inputs import POINT_WIDTH, xyz
from huddle.runtime import create_local_dataframe
from huddle.sources.tables import read_table

NUM_SEEDS = 20


def seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 readings without replacement, deterministically across Spark clusters and partitionings."""
    seeds = seeding.draw_rows(
        inputs.points(spark, data_dir), POINT_WIDTH, NUM_SEEDS, "point_id"
    )
    return seeding.seeds_to_dataframe(spark, seeds, "point_id").select(
        "cluster_id", "point_id", *xyz("features")
    )


SEED_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.draw()}) - 1 AS cluster_id, point_id, {sql.xyz("features")}
FROM ({sql.POINTS}) QUALIFY cluster_id < 20
"""


def seed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample k distinct vectors per listed k, weighted by frequency. Each sample is a prefix of every larger one."""
    ks = k_values(read_table(spark, data_dir, "k_lines"))
    seeds = seeding.draw_distinct(
        inputs.points(spark, data_dir), POINT_WIDTH, max(ks), "point_id"
    )
    seeds_per_k = (
        seeding.seeds_to_dataframe(spark, seeds, "point_id")
        .withColumn("k", F.explode(F.lit(ks)))
        .filter("cluster_id < k")
    )
    return seeds_per_k.select("k", "cluster_id", "point_id", *xyz("features"))


_DISTINCT_SEEDS = f"""
SELECT * FROM ({sql.K_LIST}) JOIN (
    SELECT row_number() OVER (ORDER BY min({sql.draw()})) - 1 AS cluster_id, arg_min(id, {sql.draw()}) AS point_id,
           features
    FROM ({sql.POINTS}) GROUP BY features) ON cluster_id < k
"""
SEED_DISTINCT_SQL = (
    f"SELECT k, cluster_id, point_id, {sql.xyz('features')} FROM ({_DISTINCT_SEEDS})"
)


def number_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sweep's initial centroids and their cluster sizes, with 1-based ids to match the sweep reports."""
    points = inputs.points(spark, data_dir)
    ks = k_values(read_table(spark, data_dir, "k_lines"))
    initial_centroids_by_k = seeding.build_initial_centroids_by_k(
        seeding.draw_distinct(points, POINT_WIDTH, max(ks), "point_id"), ks, first_id=1
    )
    stats_by_k = tally(
        PointBlocks(points, POINT_WIDTH), initial_centroids_by_k, with_sse=False
    )
    rows = [
        (k, *cluster)
        for k, centroids in initial_centroids_by_k.items()
        for cluster in zip(centroids.ids, centroids.vectors, stats_by_k[k].n)
    ]
    seeds_df = create_local_dataframe(
        spark, rows, "k int, cluster_id bigint, centroid array<double>, n bigint"
    )
    return seeds_df.select("k", "cluster_id", *xyz("centroid"), "n")


NUMBER_SEEDS_SQL = f"""
WITH starts AS (SELECT k AS model, cluster_id + 1 AS cluster_id, features AS centroid FROM ({_DISTINCT_SEEDS}))
SELECT model AS k, cluster_id, {sql.xyz("centroid")}, count(*) AS n
FROM ({sql.nearest(sql.POINTS, "FROM starts")}) GROUP BY ALL
"""


def farthest_first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 seeds by deterministic farthest-first traversal.

    ``sq_gap`` is the squared distance to the nearest earlier seed, which shows how well those seeds cover the data.
    """
    seeds = extremes.farthest_first(
        inputs.points(spark, data_dir), POINT_WIDTH, NUM_SEEDS, "point_id"
    )
    seeds_df = seeding.seeds_to_dataframe(spark, seeds, "point_id")
    return seeds_df.select(
        "cluster_id", "point_id", *xyz("features"), F.col("score").alias("sq_gap")
    )


def spread_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 representative seeds and report their exact cost (SSE) alongside the live model's."""
    with inputs.load_point_blocks(spark, data_dir, id_col="point_id") as blocks:
        seeds = summaries.select_representative_seeds(blocks, NUM_SEEDS)
        stats_by_model = tally(
            blocks,
            {
                "cost": seeding.seeds_to_centroids(seeds),
                "live_cost": inputs.model(spark, data_dir),
            },
        )
    cost_cols = [
        F.lit(float(stats.sse.sum())).alias(name)
        for name, stats in stats_by_model.items()
    ]
    return seeding.seeds_to_dataframe(spark, seeds, "point_id").select(
        "cluster_id", "point_id", *xyz("features"), *cost_cols
    )
