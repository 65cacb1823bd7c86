"""Column expressions for parsing delimited text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_line(line: Column, separator: str = ",", limit: int = -1) -> Column:
    """Split a line on ``separator`` with no quote handling. With a positive ``limit``, the last field has the rest."""
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    return F.split(line, re.escape(separator), limit)


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into fields, dropping trailing empty fields."""
    trimmed = F.rtrim(line, F.lit(separator))
    return (
        F.when((line != "") & ~line.endswith(separator), split_line(line, separator))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(split_line(trimmed, separator))
    )


def parse_number(token: Column) -> Column:
    """Parse a token using JVM double syntax, returning null if it is invalid.

    Spark's cast accepts that syntax, but also case-insensitive ``nan`` and ``inf``. These variants all contain the
    letter n, while the only valid tokens that do are ``NaN`` and ``Infinity``.
    """
    is_allowed = (
        ~(token.contains("n") | token.contains("N"))
        | token.contains("NaN")
        | token.contains("Infinity")
    )
    return F.when(is_allowed, token.try_cast("double"))


def is_blank(line: Column) -> Column:
    """Check whether a line has no character above U+0020."""
    return ~line.rlike(r"[^\x00-\x20]")
