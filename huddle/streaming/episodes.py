"""Anomaly episodes: periods in which a sensor's readings fit no cluster.

Spark's session windows drop data that arrives behind the watermark. Here an arbitrarily late reading may extend an
episode or merge two, so episodes are stored in a table, and each batch is merged with the stored episodes it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from huddle.runtime import cached
from huddle.sources.versions import KeyedTable
from huddle.streaming.arrivals import get_batch_key


class EpisodeTable:
    """Sessionizes each sensor's outlier readings into episodes, splitting on inactivity longer than ``gap``."""

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        if gap <= timedelta(0):
            raise ValueError(f"the gap must be positive, not {gap}")
        self._table = KeyedTable(
            spark, path, ["sensor_id", "started_at"], _to_epoch_seconds("started_at")
        )
        self._gap = gap

    def following(
        self, labelled_df: DataFrame, sq_dist_threshold: float
    ) -> DataStreamWriter:
        """Return a stream writer that merges points with ``sq_dist`` above ``sq_dist_threshold`` into the table."""
        outliers_df = labelled_df.filter(F.col("sq_dist") > sq_dist_threshold).select(
            "sensor_id", "captured_at", "sq_dist"
        )
        return outliers_df.writeStream.foreachBatch(self.merge)

    def read(self) -> DataFrame:
        """Return one row per episode: ``sensor_id``, ``started_at``, ``ended_at``, ``n`` and ``max_sq_dist``."""
        return _drop_absorbed(self._table.read())

    def merge(self, outliers_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of outlier readings into the table, skipping a replay of the last batch."""
        metadata = self._table.notes()
        batch_key = get_batch_key(outliers_df, batch_id)
        if metadata and metadata["batch"] == batch_key:
            return
        max_duration = metadata["longest_seconds"] if metadata else 0
        with cached(self._spans(outliers_df)) as new_spans_df:
            spans_df = (
                new_spans_df.unionByName(self._touched_by(new_spans_df, max_duration))
                if metadata
                else new_spans_df
            )
            with cached(self._changes(spans_df)) as changes_df:
                batch_max_duration = changes_df.agg(
                    F.max(
                        _to_epoch_seconds("ended_at") - _to_epoch_seconds("started_at")
                    )
                ).first()[0]
                self._table.upsert(
                    changes_df,
                    batch=batch_key,
                    longest_seconds=max(max_duration, batch_max_duration or 0),
                )

    def _touched_by(self, new_spans_df: DataFrame, longest: int) -> DataFrame:
        """Return the stored episodes within the session gap of a new span.

        The read is pruned to their possible start times using ``longest``, the maximum episode duration in seconds.
        """
        gap_seconds = self._gap // timedelta(seconds=1) + 2
        start_ranges_df = new_spans_df.select(
            _to_epoch_seconds("started_at") - gap_seconds - longest,
            _to_epoch_seconds("ended_at") + gap_seconds,
        )
        span_bounds_df = new_spans_df.select(
            "sensor_id", "started_at", "ended_at"
        ).toDF("sensor", "first", "last")
        is_within_gap = (F.col("started_at") <= F.col("last") + self._gap) & (
            F.col("first") <= F.col("ended_at") + self._gap
        )
        stored_df = _drop_absorbed(self._table.read(around=start_ranges_df)).withColumn(
            "is_new", F.lit(False)
        )
        return stored_df.join(
            span_bounds_df,
            (F.col("sensor_id") == F.col("sensor")) & is_within_gap,
            "left_semi",
        )

    def _spans(self, outliers_df: DataFrame) -> DataFrame:
        """Pre-aggregate readings into one span per sensor and gap-length tumbling window.

        Readings in the same window always share an episode, so they are combined map-side. A sensor's output row
        count is bounded by the time range it covers, regardless of how many readings it sends.
        """
        tumbling_window = F.window(
            "captured_at", f"{self._gap // timedelta(microseconds=1)} microseconds"
        )
        return (
            outliers_df.dropna(subset=["sensor_id", "captured_at"])
            .groupBy("sensor_id", tumbling_window)
            .agg(
                F.min("captured_at").alias("started_at"),
                F.max("captured_at").alias("ended_at"),
                F.count("*").alias("n"),
                F.max("sq_dist").alias("max_sq_dist"),
                F.lit(True).alias("is_new"),
            )
            .drop("window")
        )

    def _changes(self, spans_df: DataFrame) -> DataFrame:
        """Return episodes containing a new span, plus an ``absorbed`` tombstone per stored episode merged into them."""
        sensor_window = Window.partitionBy("sensor_id").orderBy("started_at", "is_new")
        session_cutoff = (
            F.max("ended_at").over(
                sensor_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + self._gap
        )
        flagged_df = spans_df.withColumn(
            "absorbed", F.coalesce(F.col("started_at") <= session_cutoff, F.lit(False))
        )
        sessionized_df = flagged_df.withColumn(
            "episode", F.count_if(~F.col("absorbed")).over(sensor_window)
        )
        episode_window = Window.partitionBy("sensor_id", "episode")
        merged_df = sessionized_df.select(
            "sensor_id",
            "started_at",
            F.max("ended_at").over(episode_window).alias("ended_at"),
            F.sum("n").over(episode_window).alias("n"),
            F.max("max_sq_dist").over(episode_window).alias("max_sq_dist"),
            "absorbed",
            (
                F.bool_or("is_new").over(episode_window)
                & ~(F.col("absorbed") & F.col("is_new"))
            ).alias("changes_table"),
        )
        return merged_df.filter("changes_table").drop("changes_table")


def _drop_absorbed(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(~F.col("absorbed")).drop("absorbed")


def _to_epoch_seconds(time_col: str) -> Column:
    return F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', CAST({time_col} AS TIMESTAMP_NTZ))"
    )
