"""Column expressions for locating, formatting and redacting text spans.

A span is a struct whose first fields are ``start``, ``rank``, ``end`` and ``kind``. Offsets are zero-based code point
positions, ends are exclusive, and ``rank`` orders the kinds, so spans sort by start and then by kind. All expressions
are projections of built-in functions, so they require no shuffle and run no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32
_SCAN_CHUNK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(
    text: Column, patterns: Sequence[str], conditions: Sequence[Column] = ()
) -> Column:
    """Find the leftmost non-overlapping matches of each pattern, skipping patterns whose condition is not met.

    Each match has its ``pattern`` index, ``start``, ``end`` and ``value``. ``before`` and ``after`` hold up to
    ``CONTEXT_CHARS`` characters of context, stopping at neighboring matches of the same pattern.
    """

    def search(index: int, pattern: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), 0)
        values = F.when(conditions[index], values) if conditions else values
        return F.struct(
            F.lit(index).alias("number"),
            F.lit(pattern).alias("pattern"),
            values.alias("values"),
        )

    def locate(result: Column, gaps: Column) -> Column:
        values = result["values"]
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _scan(strides, lambda acc, stride: acc + stride),
            lambda offset, i: F.struct(
                result["number"].alias("pattern"),
                (offset + F.length(gaps[i])).alias("start"),
                (offset + F.length(gaps[i]) + F.length(values[i])).alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    non_empty = F.filter(
        F.array(*starmap(search, enumerate(patterns))),
        lambda result: F.size(result["values"]) > 0,
    )
    matches = F.transform(
        non_empty,
        lambda result: bind(F.split(text, result["pattern"]), partial(locate, result)),
    )
    return F.flatten(matches)


def span(match: Column, rank: Column, kinds: Sequence[str]) -> Column:
    """Build a span struct from a match, with kind ``kinds[rank]``."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return F.struct(
        start, rank.alias("rank"), end, F.lit(list(kinds))[rank].alias("kind")
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def add_uncovered_spans(spans: Column, extra_spans: Column) -> Column:
    """Return all ``spans`` plus the ``extra_spans`` not contained in another span of either array, sorted."""

    def add_sort_keys(array: Column, optional: bool) -> Column:
        return F.transform(
            array,
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["end"]).alias("shortness"),
                F.lit(optional).alias("optional"),
                s.alias("span"),
            ),
        )

    def drop_covered(rows: Column) -> Column:
        return bind(
            _reach(rows["span"]),
            lambda max_ends: F.filter(
                rows,
                lambda row, i: ~row["optional"] | (row["span"]["end"] > max_ends[i]),
            ),
        )

    sorted_rows = F.sort_array(
        F.concat(add_sort_keys(spans, False), add_sort_keys(extra_spans, True))
    )
    return F.sort_array(bind(sorted_rows, drop_covered)["span"])


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(sorted_spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(s: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(
                s["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], s["start"]), placeholder),
            )

        trailing_text = slice_text(F.array_max(sorted_spans["end"]), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), trailing_text
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        redacted = bind(
            F.split(text, ""),
            lambda chars: bind(
                _reach(sorted_spans),
                lambda max_ends: replace_spans(sorted_spans, chars, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_needed)


def _reach(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans."""
    return _scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of ``values`` with ``combine``, starting from 0.

    Appending to an array copies it, so long arrays are scanned in chunks, each seeded with the preceding chunks' total.
    """

    def accumulate(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_from(initial: Column, chunk: Column) -> Column:
        return F.slice(
            F.aggregate(chunk, F.array(initial), accumulate), 1, F.size(chunk)
        )

    def split_into_chunks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(array, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(scan_from(F.lit(0), totals), chunks, scan_from))

    return bind(bind(values, split_into_chunks), scan_chunks)
