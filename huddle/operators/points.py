"""Assembly and validation of the ``features`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from huddle.functions.columns import most_frequent
from huddle.functions.vectors import is_valid_vector
from huddle.runtime import require_no_rows


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the given numeric columns into a ``features`` array, without scaling."""
    if not feature_cols:
        raise ValueError("at least one feature column is needed")
    column_types = {field.name: field.dataType for field in df.schema}
    for name in feature_cols:
        if name not in column_types:
            raise ValueError(
                f"feature column {name!r} is missing; the table has {list(column_types)}"
            )
        if not isinstance(column_types[name], NumericType):
            raise ValueError(
                f"feature column {name!r} is not numeric but {column_types[name].simpleString()}"
            )
    return df.withColumn(
        "features",
        F.array(*[F.col(f"`{name}`").cast("double") for name in feature_cols]),
    )


def infer_width(points: DataFrame) -> int:
    """Return the most frequent width among vectors with only finite values, choosing the smallest on a tie."""
    width = F.size("features")
    counts_df = (
        points.filter(is_valid_vector("features", width))
        .groupBy(width.alias("width"))
        .count()
    )
    inferred_width, num_widths = counts_df.agg(
        most_frequent("width", "count"), F.count("*")
    ).first()
    require_points(num_widths)
    return inferred_width


def usable(points: DataFrame, width: int, strict: bool = False) -> DataFrame:
    """Return the rows whose features are exactly ``width`` finite numbers. In strict mode, raise on any invalid row."""
    if strict:
        require_no_rows(unusable(points, width), "unusable vector")
    return points.filter(is_valid_vector("features", width))


def unusable(points: DataFrame, width: int) -> DataFrame:
    """Return the rows that ``usable`` rejects, with a ``fault`` of ``missing``, ``wrong_width`` or ``not_finite``."""
    reason = F.when(F.isnull("features"), "missing").when(
        F.size("features") != width, "wrong_width"
    )
    return points.filter(~is_valid_vector("features", width)).withColumn(
        "fault", reason.otherwise("not_finite")
    )


def require_points(count: int) -> None:
    """Raise ``ValueError`` if there are no valid points."""
    if count == 0:
        raise ValueError("there are no usable points")
