"""Streaming queries, backfilled from the source tables.

Rows are replayed in ``received_at`` order in several batches, and the stream restarts from its checkpoint for each.
Every query returns the final contents of its sink table at ``<output>/table``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from huddle.centroids import Centroids
from huddle.operators import updates
from huddle.operators.assignment import members
from huddle.queries import inputs, sql
from huddle.queries.inputs import xyz
from huddle.runtime import new_scratch_path
from huddle.sources.tables import read_table
from huddle.sources.versions import KeyedTable
from huddle.streaming import figures, lines
from huddle.streaming.arrivals import run_backfill
from huddle.streaming.episodes import EpisodeTable
from huddle.streaming.online import OnlineModel

FAR_FROM = 900.0


def stream_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean a stream of raw lines, deduplicating redelivered lines and quarantining rejected ones."""
    output = output or new_scratch_path(spark, "stream-clean")
    cleaned_table = lines.CleanedLineTable(spark, f"{output}/table")
    run_backfill(
        read_table(spark, data_dir, "raw_lines"),
        "received_at",
        cleaned_table.following,
        output,
    )
    return cleaned_table.kept()


STREAM_CLEAN_SQL = f"SELECT DISTINCT line_id, cleaned FROM ({sql.NUMERIC_LINES})"


def stream_label_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse a stream of raw lines into a table of points labelled with the live model's clusters."""
    output = output or new_scratch_path(spark, "stream-labels")
    labelled_table = lines.LabelledLineTable(
        spark, f"{output}/table", inputs.model(spark, data_dir)
    )
    run_backfill(
        read_table(spark, data_dir, "raw_lines"),
        "received_at",
        labelled_table.following,
        output,
    )
    return labelled_table.read().select(
        "line_id", "sensor_id", *xyz("features"), "cluster_id", "sq_dist"
    )


_DELIVERED = f"SELECT DISTINCT line_id AS id, sensor_id, features FROM ({sql.CLASSIFIED_LINES}) WHERE outcome = 'kept'"
STREAM_LABEL_LINES_SQL = f"""
SELECT id AS line_id, sensor_id, {sql.xyz("features")}, cluster_id, sq_dist FROM ({sql.nearest(_DELIVERED, sql.LIVE_MODEL)})
"""


def _run_streaming_aggregation(
    points: DataFrame,
    model: Centroids,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key_cols: list[str],
    output: str | None,
    large_state: bool = False,
) -> DataFrame:
    """Upsert a streaming aggregation of the labelled readings into a table and return its contents.

    Set ``large_state`` when the first key column is an id with unbounded cardinality.
    """
    output = output or new_scratch_path(points.sparkSession, "stream-figures")
    table = KeyedTable(
        points.sparkSession,
        f"{output}/table",
        key_cols,
        F.col(key_cols[0]) if large_state else None,
    )

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return figures.build_upsert_writer(
            aggregate_fn(members(stream_df, model)), table
        )

    run_backfill(points, "received_at", build_writer, output, large_state=large_state)
    return table.read()


def stream_cluster_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts, means and SSE per cluster, so the next centroid update is always available."""
    points = inputs.points(spark, data_dir)
    model = inputs.model(spark, data_dir)
    stats = _run_streaming_aggregation(
        points,
        model,
        lambda df: updates.compute_cluster_stats(df, model.width),
        ["cluster_id"],
        output,
    )
    return updates.move_centroids(model.to_table(spark), stats).select(
        "cluster_id", "n", *xyz("new_centroid"), "sse"
    )


STREAM_CLUSTER_STATS_SQL = f"""
SELECT cluster_id, coalesce(n, 0) AS n, {sql.xyz("coalesce(mean, centroid)")}, coalesce(sse, 0) AS sse
FROM ({sql.LIVE_MODEL}) LEFT JOIN (
    SELECT cluster_id, count(*) AS n, {sql.per_axis("avg(features[#])")} AS mean, sum(sq_dist) AS sse
    FROM ({sql.LIVE_ASSIGNMENTS}) GROUP BY cluster_id) USING (cluster_id)
"""


def stream_daily_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings by capture date and cluster. Late data updates its day's metrics, however late it is."""
    points = inputs.points(spark, data_dir)
    model = inputs.model(spark, data_dir)
    level = F.get("features", 2)
    key_cols = ["captured_day", "cluster_id"]
    daily_metrics = _run_streaming_aggregation(
        points,
        model,
        lambda df: figures.aggregate_daily_metrics(df, level),
        key_cols,
        output,
    )
    return daily_metrics.withColumnRenamed("peak", "max_z")


STREAM_DAILY_CLUSTERS_SQL = f"""
SELECT captured_at::DATE AS captured_day, cluster_id, count(*) AS n,
       count(*) FILTER (received_at > captured_at + INTERVAL 24 HOURS) AS n_late, max(features[3]) AS max_z,
       avg(sq_dist) AS mean_sq_dist
FROM ({sql.LIVE_ASSIGNMENTS}) WHERE captured_at IS NOT NULL GROUP BY ALL
"""


def stream_sensor_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each sensor's latest cluster by event time, handling out-of-order readings."""
    points = inputs.points(spark, data_dir)
    model = inputs.model(spark, data_dir)
    return _run_streaming_aggregation(
        points, model, figures.sensor_states, ["sensor_id"], output, large_state=True
    )


STREAM_SENSOR_STATE_SQL = f"""
SELECT sensor_id, count(*) OVER (PARTITION BY sensor_id) AS n, point_id, captured_at, cluster_id, sq_dist
FROM ({sql.LIVE_ASSIGNMENTS}) WHERE sensor_id IS NOT NULL AND captured_at <= received_at
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY captured_at DESC, point_id DESC) = 1
"""


def stream_outlier_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each sensor's outliers into episodes, emitting one alert per episode rather than per reading."""
    output = output or new_scratch_path(spark, "stream-episodes")
    model = inputs.model(spark, data_dir)
    points = inputs.points(spark, data_dir)
    episodes = EpisodeTable(spark, f"{output}/table")
    run_backfill(
        points,
        "received_at",
        lambda df: episodes.following(members(df, model), FAR_FROM),
        output,
    )
    return episodes.read()


STREAM_OUTLIER_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, captured_at - lag(captured_at) OVER (PARTITION BY sensor_id ORDER BY captured_at) > INTERVAL 30 MINUTES
                  AS opens
    FROM ({sql.LIVE_ASSIGNMENTS}) WHERE sq_dist > 900 AND sensor_id IS NOT NULL AND captured_at IS NOT NULL)
SELECT sensor_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n,
       max(sq_dist) AS max_sq_dist
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY captured_at) AS episode FROM marked)
GROUP BY sensor_id, episode
"""


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live model monthly with online k-means, decaying the previous weights by half on each update."""
    output = output or new_scratch_path(spark, "stream-model")
    online_model = OnlineModel(spark, f"{output}/table", inputs.model(spark, data_dir))
    run_backfill(
        inputs.points(spark, data_dir), "received_at", online_model.following, output
    )
    return online_model.read().select(
        "month_start", "cluster_id", "n", *xyz("centroid"), "weight"
    )
