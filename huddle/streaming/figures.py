"""Running aggregates over a stream of labelled points, materialized in tables that can be queried between batches.

Each aggregate combines map-side and keeps one state row per key, so skewed sensor or cluster keys add no extra cost.
There is no watermark, so late data is never dropped. The aggregations also work on batch DataFrames.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from huddle.sources.versions import KeyedTable


def build_upsert_writer(agg_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the rows each micro-batch updates. They are totals, so replays are idempotent."""

    def upsert(batch_df: DataFrame, _: int) -> None:
        # The inline generator discards the state's sort order, which makes Spark 4.1 fail to read a cached batch.
        table.upsert(batch_df.select(F.inline(F.array(F.struct(*batch_df.columns)))))

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert)


def aggregate_daily_metrics(
    labelled: DataFrame, peak: Column, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute ``n``, ``n_late``, the maximum ``peak`` and ``mean_sq_dist`` per ``captured_day`` and ``cluster_id``."""
    is_late = F.col("received_at") > F.col("captured_at") + late_after
    return (
        labelled.filter(F.isnotnull("captured_at"))
        .groupBy(F.to_date("captured_at").alias("captured_day"), "cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_late).alias("n_late"),
            F.max(peak).alias("peak"),
            F.avg("sq_dist").alias("mean_sq_dist"),
        )
    )


def sensor_states(labelled: DataFrame) -> DataFrame:
    """Return the reading count ``n`` and the id, capture time and label of the latest reading per ``sensor_id``.

    Ties are broken by the highest ``point_id``. Readings with ``captured_at`` after ``received_at`` are excluded.
    """
    latest = F.max(F.struct("captured_at", "point_id", "cluster_id", "sq_dist"))
    return (
        labelled.filter(
            F.isnotnull("sensor_id") & (F.col("captured_at") <= F.col("received_at"))
        )
        .groupBy("sensor_id")
        .agg(F.count("*").alias("n"), latest.alias("latest"))
        .select(
            "sensor_id",
            "n",
            "latest.point_id",
            "latest.captured_at",
            "latest.cluster_id",
            "latest.sq_dist",
        )
    )
