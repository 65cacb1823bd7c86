"""Readers and writers for directories of text files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.runtime import has_few_splits, repartition_if_few_splits
from huddle.sources.folders import Journal, exists, get_path_version

_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".lz4", ".snappy", ".deflate")
_BYTE_ORDER_MARK = "\N{BOM}"
_ROW_NUMBER_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a DataFrame with a single ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines_in_parallel(spark: SparkSession, path: str) -> DataFrame:
    """Read lines for CPU-heavy processing, repartitioning if unsplittable compressed files yield too few splits."""
    lines = read_lines(spark, path)
    if has_few_splits(lines) and any(
        name.endswith(_UNSPLITTABLE_EXTENSIONS) for name in lines.inputFiles()
    ):
        return repartition_if_few_splits(lines)
    return lines


def write_lines(
    lines: DataFrame,
    path: str,
    column: str = "line",
    *,
    single_file: bool = False,
    overwrite: bool = False,
) -> None:
    """Write one column as text. With ``single_file``, only the write runs in one task, and line order is undefined."""
    df = lines.select(column)
    (df.repartition(1) if single_file else df).write.mode(
        "overwrite" if overwrite else "errorifexists"
    ).text(path)


def export_lines(lines: DataFrame, path: str) -> str:
    """Write the ``line`` column so it round-trips exactly through ``read_lines``, and return the path."""
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) == 0
    write_lines(
        lines.withColumn("opens_file", is_first_line).select(
            escape_leading_bom(F.col("opens_file"))
        ),
        path,
    )
    return path


def export_lines_cached(spark: SparkSession, table_path: str, cache_dir: str) -> str:
    """Export a Parquet table with ``export_lines`` to a subdirectory of ``cache_dir``, and return its path.

    A completed export is reused as long as the table is unchanged. An interrupted export is never used.
    """
    journal = Journal(spark, f"{cache_dir}/journal")
    version = get_path_version(spark, table_path)
    entry = journal.last()
    if not (
        entry
        and entry["version"] == version
        and exists(spark, f"{cache_dir}/{entry['lines']}")
    ):
        entry = {"version": version, "lines": f"lines-{uuid.uuid4().hex}"}
        export_lines(spark.read.parquet(table_path), f"{cache_dir}/{entry['lines']}")
        journal.append(entry)
    return f"{cache_dir}/{entry['lines']}"


def escape_leading_bom(is_first_line: Column) -> Column:
    """Double a leading byte-order mark on a file's first ``line``, because readers strip one at the start of a file."""
    prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return F.concat(prefix, "line").alias("line")
