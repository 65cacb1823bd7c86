"""Helpers for reading file streams and for running and backfilling streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from huddle.runtime import default_settings
from huddle.sources.folders import Journal, exists, publish

# RocksDB keeps state off-heap, and changelog checkpointing writes only state changes to the checkpoint.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first. By default a micro-batch reads all available files."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. ``large_state`` uses RocksDB, for state that grows with data."""
    with default_settings(spark, _STATE_ON_DISK if large_state else {}):
        return writer.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    large_state: bool = False,
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint, large_state
    ).awaitTermination()


def get_batch_key(batch: DataFrame, number: int) -> str:
    """Return an idempotency key for a micro-batch, which repeats only if that batch is replayed after a restart.

    The key includes the query id because batch ids restart at 0 with every new checkpoint.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{number}"


def split_by_range(df: DataFrame, order_col: str, parts: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive, equal-width ranges of a time or numeric column. Nulls go in the first."""
    if parts < 1:
        raise ValueError(f"at least one part is needed, not {parts}")
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value == max_value:
        return [df]
    value = F.col(order_col)
    data_type = df.schema[order_col].dataType
    splits, remaining_df = [], df
    for part in range(1, parts):
        boundary = F.lit(str(min_value + (max_value - min_value) * part // parts)).cast(
            data_type
        )
        splits.append(remaining_df.filter(value.isNull() | (value <= boundary)))
        remaining_df = df.filter(value > boundary)
    return [*splits, remaining_df]


def run_backfill(
    df: DataFrame,
    order_col: str,
    job: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    deliveries: int = 3,
    large_state: bool = False,
) -> None:
    """Backfill a streaming job from a stored table.

    Rows are written to ``<folder>/inbox`` in ``deliveries`` batches, ordered by ``order_col``. After each batch, the
    job resumes from ``<folder>/checkpoint`` and runs until it has caught up, as a scheduled run on live data would.

    Each batch is published atomically under a deterministic name, so an interrupted or completed backfill can be rerun
    without duplicating rows. Rerunning it with a different table raises an error.

    Spark never coalesces state partitions, so there is one per core unless the session sets its shuffle partitions.
    """
    spark = df.sparkSession
    _validate_backfill_plan(df, order_col, folder, deliveries)
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        for index, batch_df in enumerate(split_by_range(df, order_col, deliveries)):
            staging_path, target_path = (
                f"{folder}/drafts/{uuid.uuid4().hex}",
                f"{folder}/inbox/delivery-{index}",
            )
            if not exists(spark, target_path):
                batch_df.write.parquet(staging_path)
                publish(spark, staging_path, target_path)
            stream_df = read_file_stream(spark, f"{folder}/inbox/*", df.schema)
            run_available_now(
                spark, job(stream_df), f"{folder}/checkpoint", large_state
            )


def _validate_backfill_plan(
    df: DataFrame, order_col: str, folder: str, deliveries: int
) -> None:
    stats = df.agg(
        F.count("*"), F.min(order_col).cast("string"), F.max(order_col).cast("string")
    ).first()
    plan = {"order": order_col, "deliveries": deliveries, "extent": list(stats)}
    journal = Journal(df.sparkSession, f"{folder}/plan")
    if journal.last() is None:
        journal.append(plan)
    elif journal.last() != plan:
        raise ValueError(
            f"{folder} holds the replay of another table, or in other deliveries"
        )
