"""Readers and writers for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write a DataFrame as Parquet.

    Partitioning by ``partition_cols`` enables partition pruning on read. It adds no shuffle: each task writes its own
    files to every partition directory, regardless of skew.
    """
    writer = rows.write.partitionBy(*partition_cols).options(
        **_dictionary_encoding_options(rows)
    )
    writer.parquet(path, mode="overwrite" if overwrite else "errorifexists")


def write_table(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write a DataFrame with ``write_parquet`` and read the table back."""
    write_parquet(rows, path, partition_cols, overwrite)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*[f"`{name}`" for name in rows.columns])


def to_single_partition(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame (about one row per centroid) so it is written as one file rather than one per core."""
    return df.coalesce(1)


def write_model(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a centroid table as a single Parquet file and read it back."""
    return write_table(to_single_partition(df), path, overwrite=overwrite)


def _dictionary_encoding_options(rows: DataFrame) -> dict[str, str]:
    """Return options that disable dictionary encoding for doubles and arrays of doubles.

    Coordinates and distances have too high a cardinality to benefit, and the encoding takes a third of the write time.
    """
    suffixes = {"double": "", "array<double>": ".list.element"}
    return {
        f"parquet.enable.dictionary#{name}{suffixes[dtype]}": "false"
        for name, dtype in rows.dtypes
        if dtype in suffixes
    }
