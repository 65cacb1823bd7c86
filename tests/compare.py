"""Test helpers for comparing result tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a table as tuples of Python values."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def is_close(left, right) -> bool:
    """Return whether two values are equal within floating-point tolerance."""
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def normalize_row(row: Sequence) -> tuple:
        return tuple(
            value.tolist() if hasattr(value, "tolist") else value for value in row
        )

    actual = sorted(
        map(
            normalize_row, rows_of(actual) if isinstance(actual, DataFrame) else actual
        ),
        key=sort_key,
    )
    expected = sorted(map(normalize_row, expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))


def read_part_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
