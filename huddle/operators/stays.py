"""Sessionization of consecutive points in the same cluster (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.ordering import range_partition
from huddle.runtime import broadcast_if_small, materialize


def sessionize_by_cluster(
    labelled_df: DataFrame, source_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Group each source's points, ordered by time and id, into sessions: maximal runs in the same cluster.

    Returns one row per source and ``stay_no`` (1-based), with ``cluster_id``, ``n``, ``first_at``, ``last_at`` and
    ``next_cluster_id``. Rows with a missing source, time or cluster id are dropped.

    To avoid skew, runs are found within chunks of roughly equal size, which spreads a large source across tasks.
    Runs that cross chunk boundaries are then merged using one summary row per source and chunk.
    """
    events_df = labelled_df.dropna(subset=[source_col, time_col, "cluster_id"]).select(
        F.col(source_col).alias("source"),
        F.col(time_col).alias("at"),
        F.col(id_col).alias("id"),
        "cluster_id",
    )
    runs_df = materialize(
        _find_runs_within_chunks(range_partition(events_df, ["source", "at", "id"]))
    )
    numbered_df = runs_df.join(
        broadcast_if_small(_compute_chunk_boundaries(runs_df)),
        ["source", "_chunk"],
        "left",
    ).select(
        "source",
        (F.col("run") + F.coalesce("runs_before", F.lit(0))).alias("stay_no"),
        "cluster_id",
        "n",
        "first_at",
        "last_at",
        F.coalesce(
            "next_cluster_id", F.nullif(F.col("next_opener"), F.col("cluster_id"))
        ).alias("next_cluster_id"),
        (F.isnotnull("runs_before") & F.col("at_edge")).alias("may_be_cut"),
    )
    boundary_groups = numbered_df.filter("may_be_cut").groupBy(
        "source", "stay_no", "cluster_id"
    )
    merged_df = boundary_groups.agg(
        F.sum("n").alias("n"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("next_cluster_id").alias("next_cluster_id"),
    )
    complete_df = numbered_df.filter(~F.col("may_be_cut")).drop("may_be_cut")
    return complete_df.unionByName(merged_df).withColumnRenamed("source", source_col)


def _find_runs_within_chunks(chunked_df: DataFrame) -> DataFrame:
    chunk_window = Window.partitionBy("_chunk", "source")
    time_window = chunk_window.orderBy("at", "id")
    is_run_start = ~F.col("cluster_id").eqNullSafe(
        F.lag("cluster_id").over(time_window)
    )
    return (
        chunked_df.withColumn("opens_run", is_run_start.cast("int"))
        .withColumn(
            "run",
            F.sum("opens_run").over(
                time_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy("_chunk", "source", "run", "cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .withColumn(
            "next_cluster_id", F.lead("cluster_id").over(chunk_window.orderBy("run"))
        )
        .withColumn("at_edge", (F.col("run") == 1) | F.isnull("next_cluster_id"))
    )


def _compute_chunk_boundaries(runs_df: DataFrame) -> DataFrame:
    """Return the session number offset and the next chunk's first cluster for each chunk of a multi-chunk source.

    Only a chunk's first and last source can cross its boundaries, so there are at most two rows per chunk.
    """
    segments = runs_df.filter("at_edge").groupBy("source", "_chunk")
    segments = segments.agg(
        F.max("run").alias("runs"),
        F.min_by("cluster_id", "run").alias("opener"),
        F.max_by("cluster_id", "run").alias("closer"),
    )
    source_window = Window.partitionBy("source").orderBy("_chunk")
    boundaries_df = segments.withColumns(
        {
            "last_closer": F.lag("closer").over(source_window),
            "next_opener": F.lead("opener").over(source_window),
        }
    )
    new_session_count = F.col("runs") - F.col("opener").eqNullSafe(
        F.col("last_closer")
    ).cast("int")
    return boundaries_df.filter(
        F.isnotnull("last_closer") | F.isnotnull("next_opener")
    ).select(
        "source",
        "_chunk",
        "next_opener",
        (F.sum(new_session_count).over(source_window) - F.col("runs")).alias(
            "runs_before"
        ),
    )
