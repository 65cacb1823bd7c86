"""Spark session helpers: scratch paths, scoped settings, and size-checked collects and broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 200_000
MAX_BROADCAST_KEYS = 2_500_000


def create_local_session(
    cores: int | str = "*", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode SparkSession. On a cluster, supply your own session instead."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(extra or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("huddle")
        .config(map=settings)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, as configured by ``spark.checkpoint.dir`` or on the SparkContext.

    Only local mode falls back to a temporary directory, because executors on a cluster would not share it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="huddle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/huddle/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, so every later action sees the same rows in the same order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. An already cached DataFrame is left as is."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, without overriding any already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a file scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has too few splits, otherwise return it unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert a small collection of Python rows to a local relation, which Spark reads without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(col) for col in columns], names=struct_type.names),
        struct_type,
    )


def collect_small(rows: DataFrame, description: str) -> list[dict]:
    """Collect a DataFrame to the driver, raising ``ValueError`` if it exceeds ``SMALL_TABLE_ROWS`` rows."""
    table = rows.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if table.num_rows > SMALL_TABLE_ROWS:
        raise ValueError(f"more than {SMALL_TABLE_ROWS:,} {description}")
    return table.to_pylist()


def broadcast_if_small(side: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast the narrow side of a join if it has at most ``max_rows`` rows, otherwise leave it to a shuffle join."""
    table = side.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(side.sparkSession.createDataFrame(table, side.schema))
        if table.num_rows <= max_rows
        else side
    )


def broadcast_keys(keys: DataFrame, at_most: int) -> DataFrame:
    """Like ``broadcast_if_small``, but for a single integer key column whose row count is bounded by ``at_most``."""
    return F.broadcast(keys) if at_most <= MAX_BROADCAST_KEYS else keys


def require_no_rows(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``ValueError`` with an example row if ``invalid_rows`` is not empty."""
    row = invalid_rows.first()
    if row is not None:
        raise ValueError(f"{message}: {row.asDict()}")
