"""Parse delimited text into points. Every operator is a projection over a ``line`` column and keeps other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import with_computed_columns
from huddle.functions.text import is_blank, parse_number, split_line, split_fields
from huddle.functions.vectors import is_valid_vector
from huddle.runtime import collect_small

READING_FIELDS = (1, 2, 3)

_MAX_UNROLLED_FIELDS = 8
_MAX_INT32 = 2**31 - 1


def project_fields(
    fields: Column | str, positions: Sequence[int] = READING_FIELDS
) -> Column:
    """Join the selected fields with commas, preserving their original text and whitespace."""
    return F.concat_ws(",", *[F.get(fields, position) for position in positions])


def classify_lines(
    lines: DataFrame, positions: Sequence[int] = READING_FIELDS, separator: str = ","
) -> DataFrame:
    """Classify raw lines by validating the fields at the zero-based ``positions``.

    Adds ``cleaned`` (the raw text of those fields), ``features`` (their parsed values) and ``outcome``: ``blank``,
    ``short``, ``not_numeric``, ``kept_not_finite`` or ``kept``, whichever applies first.
    """
    if not positions or min(positions) < 0:
        raise ValueError(f"positions must be field numbers from 0, not {positions}")
    line = F.coalesce("line", F.lit(""))
    min_fields = max(positions) + 1
    parsed = lines.withColumn("_fields", split_line(line, separator, min_fields + 1))
    parsed = parsed.withColumn("_values", _parse_numeric_fields("_fields", positions))
    all_numeric = F.least(
        F.lit(True),
        *[F.get("_values", axis).isNotNull() for axis in range(len(positions))],
    )
    outcome = (
        F.when(is_valid_vector("_values", len(positions)), "kept")
        .when(all_numeric, "kept_not_finite")
        .when(is_blank(line), "blank")
        .when(F.size(split_fields(line, separator)) < min_fields, "short")
        .otherwise("not_numeric")
    )
    output_cols = {
        "outcome": outcome,
        "cleaned": project_fields("_fields", positions),
        "features": F.col("_values"),
    }
    return with_computed_columns(parsed, output_cols, dropping=["_fields", "_values"])


def is_valid_line(finite_only: bool = False) -> Column:
    """Return a predicate for valid classified lines. NaN and infinite values are accepted unless ``finite_only``."""
    return F.col("outcome").isin(
        ["kept"] if finite_only else ["kept", "kept_not_finite"]
    )


def clean_lines(
    lines: DataFrame,
    positions: Sequence[int] = READING_FIELDS,
    separator: str = ",",
    finite_only: bool = False,
) -> DataFrame:
    """Return the classified lines whose selected fields are all numeric, dropping headers, blank and short lines."""
    return classify_lines(lines, positions, separator).filter(
        is_valid_line(finite_only)
    )


def line_outcomes(
    lines: DataFrame, positions: Sequence[int] = READING_FIELDS, separator: str = ","
) -> DataFrame:
    """Add an ``outcome`` to every row. Only rejected rows keep their ``line``, so the result is cheap to cache."""
    classified = classify_lines(lines, positions, separator).drop("cleaned", "features")
    return classified.withColumn("line", F.when(~is_valid_line(), F.col("line")))


def outcome_report(
    classified: DataFrame, period: Column, sender_col: str, id_col: str
) -> DataFrame:
    """Aggregate classified lines by ``period`` and outcome: row count ``n``, distinct ``senders`` and ``first_id``."""
    return (
        classified.groupBy(period.alias("period"), "outcome", sender_col)
        .agg(F.count("*").alias("n"), F.min(id_col).alias("first_id"))
        .groupBy("period", "outcome")
        .agg(
            F.sum("n").alias("n"),
            F.count(sender_col).alias("senders"),
            F.min("first_id").alias("first_id"),
        )
    )


def parse_points(lines: DataFrame, width: int = 3, separator: str = ",") -> DataFrame:
    """Parse lines in which every field is a coordinate.

    Adds ``width`` (the line's field count), ``status`` (``empty``, ``not_numeric``, ``wrong_width``, ``not_finite``
    or ``ok``, whichever applies first) and ``features``, which is null unless the line is ``ok``.
    """
    field_count = F.size("_fields")
    is_valid = (field_count == width) & is_valid_vector("_values", width)
    status = (
        F.when(is_valid, "ok")
        .when(field_count == 0, "empty")
        .when(
            F.exists("_fields", lambda field: parse_number(field).isNull()),
            "not_numeric",
        )
        .when(field_count != width, "wrong_width")
        .otherwise("not_finite")
    )
    parsed = (
        lines.withColumn(
            "_fields", split_fields(F.coalesce("line", F.lit("")), separator)
        )
        .withColumn("_values", _parse_numeric_fields("_fields", range(width)))
        .withColumn("_status", status)
    )
    features = F.when(F.col("_status") == "ok", F.col("_values"))
    output_cols = {
        "status": F.col("_status"),
        "width": field_count,
        "features": features,
    }
    return with_computed_columns(
        parsed, output_cols, dropping=["_fields", "_values", "_status"]
    )


def vectorize(line: Column, separator: str = ",") -> Column:
    """Parse a line with any number of fields into a numeric array. Non-numeric fields become null."""
    return F.transform(split_fields(line, separator), parse_number)


def parse_k_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest as cluster counts. ``k`` is null unless the line is a positive integer.

    Values that overflow the column are clamped to the int32 maximum.
    """
    has_only_digits = F.col("line").rlike(r"^[\x00-\x20]*\+?[0-9]+[\x00-\x20]*$")
    k = F.coalesce(F.col("line").try_cast("int"), F.when(has_only_digits, _MAX_INT32))
    return lines.filter(~is_blank(F.col("line"))).withColumn("k", F.when(k > 0, k))


def k_values(lines: DataFrame) -> list[int]:
    """Return the distinct cluster counts in ascending order, skipping invalid lines."""
    counts = parse_k_lines(lines).filter(F.isnotnull("k")).select("k")
    ks = sorted({row["k"] for row in collect_small(counts, "cluster counts")})
    if not ks:
        raise ValueError("the list holds no cluster count")
    if ks[-1] == _MAX_INT32:
        raise ValueError(f"the list holds a cluster count of {_MAX_INT32:,} or more")
    return ks


def _parse_numeric_fields(fields_col: str, positions: Sequence[int]) -> Column:
    """Parse the selected fields as numbers. Short lists are unrolled because higher-order functions lack codegen."""
    if len(positions) <= _MAX_UNROLLED_FIELDS:
        return F.array(
            *[parse_number(F.get(fields_col, position)) for position in positions]
        )
    return F.transform(
        F.lit(list(positions)),
        lambda position: parse_number(F.get(fields_col, position)),
    )
