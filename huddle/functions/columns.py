"""General helpers for building projections and aggregates."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(
    rows: DataFrame, columns: Mapping[str, Column], dropping: Collection[str] = ()
) -> DataFrame:
    """Add or replace expensive columns, evaluating each once per row, and drop the columns in ``dropping``.

    With a plain ``withColumns``, predicate pushdown inlines the whole expression wherever a filter references a new
    column. A single-row generator blocks that rewrite and still runs in whole-stage codegen.
    """
    retained_cols = [
        f"`{name}`"
        for name in rows.columns
        if name not in columns and name not in dropping
    ]
    return rows.select(
        *retained_cols,
        F.inline(
            F.array(F.struct(*[col.alias(name) for name, col in columns.items()]))
        ),
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by the lowest value."""
    return F.min(
        F.struct((-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value"))
    )["value"]
