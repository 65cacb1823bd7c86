"""Exact per-group ranks and order statistics that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.runtime import (
    broadcast_if_small,
    collect_small,
    materialize,
    create_local_dataframe,
)

_BINS_PER_REFINEMENT = 4096
_MAX_SORT_VALUES = 1_000_000
_MAX_BROADCAST_PAGE_ROWS = 1_000_000
_ROW_IDS_PER_PARTITION = 1 << 33


def range_partition(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows into roughly equal partitions regardless of skew, adding the partition id as ``_chunk``.

    Partition boundaries are sampled, so materialize the result before using it more than once.
    """
    return rows.repartitionByRange(*order_cols).withColumn(
        "_chunk", F.spark_partition_id()
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_cols`` must uniquely identify a row in its group.

    Rows are numbered within sorted partitions, then offset by their group's row count in the preceding partitions.
    """
    return _assign_row_numbers(rows, keys, order_cols, output_col)[0]


def paginate(
    rows: DataFrame, keys: Sequence[str], order_col: str, page_size: int
) -> DataFrame:
    """Paginate each group by a unique column, returning the keys, a zero-based ``page`` and up to ``page_size`` ``rows``.

    Pages are returned in order. They are built within the sorted partitions, so only the overflow of a page that
    crosses a partition boundary is shuffled again.
    """
    if page_size < 1:
        raise ValueError(f"a page needs room for at least one row, not {page_size}")
    numbered_df, is_sorted = _assign_row_numbers(rows, keys, [order_col], "_place")
    entries_df = numbered_df.select(
        *keys, "_place", F.struct(*rows.drop(*keys).columns).alias("rows")
    )

    def get_fragments(df: DataFrame, starts_page: bool) -> DataFrame:
        def iter_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fragments in _build_page_fragments(batches, page_size):
                yield fragments.filter(
                    (fragments["_place"].to_numpy() % page_size == 0) == starts_page
                )

        fragments_df = df.mapInArrow(
            iter_fragments, df.withColumn("rows", F.array("rows")).schema.toNullable()
        )
        return fragments_df.withColumn("page", F.expr(f"_place div {page_size}"))

    merged_rows = F.flatten(
        F.sort_array(F.collect_list(F.struct("_place", "rows")))["rows"]
    )
    boundary_df = (
        entries_df.filter(
            F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION < page_size
        )
        if is_sorted
        else entries_df
    )
    overflow_df = (
        get_fragments(boundary_df, starts_page=False)
        .groupBy(*keys, "page")
        .agg(merged_rows.alias("rest"))
    )
    lookup_df = broadcast_if_small(overflow_df, _MAX_BROADCAST_PAGE_ROWS // page_size)
    page_rows = F.concat("rows", F.coalesce("rest", F.array())).alias("rows")
    pages_df = (
        get_fragments(entries_df, starts_page=True)
        .join(lookup_df, [*keys, "page"], "left")
        .select(*keys, "page", page_rows)
    )
    return (
        pages_df
        if is_sorted and lookup_df is not overflow_df
        else pages_df.orderBy(*keys, "page")
    )


def _assign_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, bool]:
    """Return the numbered rows and whether a broadcast join preserved their partitioning and sort order."""
    sorted_df = range_partition(rows, [*keys, *order_cols]).sortWithinPartitions(
        *keys, *order_cols
    )
    materialized_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    counts_df = materialized_df.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_chunk")
    ) - F.col("_size")
    offsets_df = counts_df.select(
        *keys, "_chunk", (preceding_count - F.col("_first")).alias("_shift")
    )
    lookup_df = broadcast_if_small(offsets_df)
    joined_df = materialized_df.join(lookup_df, [*keys, "_chunk"])
    return (
        joined_df.select(
            *rows.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
        ),
        lookup_df is not offsets_df,
    )


def _build_page_fragments(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Collapse each run of consecutive rows on the same page into a single row with a list column."""

    def collapse_runs(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays(offsets.astype(np.int32), rows["rows"])
        return (
            rows.drop_columns("rows")
            .take(offsets[:-1])
            .append_column("rows", list_array)
        )

    pending_run = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_run, batch])
        *keys, row_numbers = (
            column.to_numpy(zero_copy_only=False) for column in rows.columns[:-1]
        )
        same_run = [
            np.diff(row_numbers) == 1,
            row_numbers[1:] % page_size > 0,
            *(key[1:] == key[:-1] for key in keys),
        ]
        run_starts = np.flatnonzero(np.append(True, ~np.all(same_run, axis=0)))
        yield collapse_runs(rows, run_starts)
        pending_run = [rows[run_starts[-1] :]]
    for rows in pending_run:
        yield collapse_runs(rows, np.array([0, len(rows)]))


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    max_sort_values: int = _MAX_SORT_VALUES,
) -> DataFrame:
    """Return each group's value at rank ``ceil(pct * n / 100)`` as a local DataFrame of ``keys``, ``pct``, ``value``.

    The first scan builds a log-scale histogram. Each later scan refines only the bin containing the target rank, until
    at most ``max_sort_values`` values remain to sort. This takes two scans for millions of rows and three or four for
    trillions, and only counts are shuffled. Null values are ignored; keys must not be null.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must be above 0 and at most 100, not {percents}")
    value, pct_keys = F.col("value"), [*keys, "pct"]
    values_df = rows.select(
        *keys, F.col(value_col).cast("double").alias("value")
    ).filter(value.isNotNull())
    histogram_df = (
        _build_histogram(values_df, keys, _logarithmic_bin(value))
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*pct_keys)))
        .withColumn("rank", F.expr("(total * pct + 99) div 100"))
    )
    resolved = []
    while True:
        target_bins_df = _find_bins_containing_rank(histogram_df, pct_keys)
        target_bins = collect_small(
            target_bins_df.withColumn("single", F.col("low") == F.col("high")),
            "percentiles",
        )
        resolved += [
            [*(row[name] for name in pct_keys), row["low"]]
            for row in target_bins
            if row["single"]
        ]
        unresolved = [
            [row[name] for name in target_bins_df.columns]
            for row in target_bins
            if not row["single"]
        ]
        if not unresolved:
            return create_local_dataframe(
                rows.sparkSession,
                resolved,
                target_bins_df.select(*pct_keys, F.col("low").alias("value")).schema,
            )
        ranges_df = F.broadcast(
            create_local_dataframe(rows.sparkSession, unresolved, target_bins_df.schema)
        )
        in_range_df = values_df.join(ranges_df, list(keys)).filter(
            value.between(F.col("low"), F.col("high"))
        )
        fraction = (value - F.col("low")) / (F.col("high") - F.col("low"))
        refined_bin = F.when(F.col("n") <= max_sort_values, value).otherwise(
            F.rint(fraction * _BINS_PER_REFINEMENT)
        )
        histogram_df = _build_histogram(in_range_df, [*pct_keys, "rank"], refined_bin)


def compute_bottom_k_bounds(
    rows: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return an upper ``bound`` on each group's ``k`` smallest distinct values, in one scan without sorting rows."""
    histogram_df = _build_histogram(
        rows.select(*keys, F.col(value_col).alias("value")),
        keys,
        _logarithmic_bin(F.col("value")),
    )
    ranked_df = histogram_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy("bin"))
    )
    return (
        ranked_df.filter(F.col("place") <= k)
        .groupBy(*keys)
        .agg(F.max("high").alias("bound"))
    )


def _logarithmic_bin(value: Column) -> Column:
    """Map values to ascending bins, each 1.6% wide. The offset keeps the log of any positive double above 0."""
    return F.when(
        value != 0, F.signum(value) * F.rint(64 * (F.log(F.abs(value)) + 800))
    ).otherwise(0.0)


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values_df.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_bins_containing_rank(
    histogram_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    preceding_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("bin")) - F.col(
        "n"
    )
    ranked_df = histogram_df.select(
        *keys, "n", "low", "high", (F.col("rank") - preceding_count).alias("rank")
    )
    return ranked_df.filter(F.col("rank").between(1, F.col("n")))
