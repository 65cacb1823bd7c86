"""Column expressions for ``ARRAY<DOUBLE>`` vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str, width: Column | int) -> Column:
    """Check whether a vector consists of exactly ``width`` finite numbers. Never returns null.

    NaN sorts above infinity, so ``array_max`` detects both. ``array_contains`` returns null if an element is null.
    """
    all_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce((F.size(vector) == width) & all_finite, F.lit(False))


def is_finite(value: Column) -> Column:
    """Check whether a number is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def coordinates(vector: Column | str, width: int) -> list[Column]:
    """Return one column per vector element. Scalar columns aggregate and shuffle faster than an array."""
    return [F.get(vector, axis) for axis in range(width)]


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal from finite numbers."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance, summed left to right, or null if the widths differ."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def add(left: Column | str, right: Column | str) -> Column:
    """Add two vectors element-wise."""
    return F.zip_with(left, right, lambda a, b: a + b)


def scale(vector: Column | str, factor: Column | float) -> Column:
    """Multiply a vector by a scalar."""
    return F.transform(vector, lambda value: value * factor)


def mean_from_sum(total: Column | str, count: Column) -> Column:
    """Compute the mean of ``count`` vectors from their sum. Returns null if ``count`` is 0."""
    return F.when(count > 0, F.transform(total, lambda value: value / count))


def vector_sum(vector: Column | str, width: int) -> Column:
    """Sum vectors element-wise, using one ``sum`` per coordinate to allow partial aggregation before the shuffle."""
    return F.array(*[F.sum(value) for value in coordinates(vector, width)])


def format_vector(vector: Column) -> Column:
    """Format a vector as ``DenseVector(1.0, 2.5)``. Every value round-trips to exactly the same double."""
    return F.concat(
        F.lit("DenseVector("),
        F.array_join(vector.cast("array<string>"), ", "),
        F.lit(")"),
    )
