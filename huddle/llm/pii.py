"""PII detection: generate candidate spans, score them with boosted trees, and filter by calibrated thresholds.

The trees are compiled to SQL, so detection and redaction are projections of built-in functions, with no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.boosting import (
    Forest,
    Pattern,
    fit_boosted_trees,
    calibrate,
    find_precision_threshold,
)
from huddle.llm.pii_candidates import FEATURES, KINDS, generate_candidates, strict_spans
from huddle.llm.spans import add_uncovered_spans, redact
from huddle.llm.tables import select_texts, sanitized_text


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and, for each of ``KINDS``, the probability threshold above which a candidate is accepted."""

    forest: Forest
    thresholds: tuple[float, ...]


def fit_pii(
    examples: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> PiiModel:
    """Train a PII model on ``text`` and its ground-truth ``spans`` (structs of ``start``, ``end`` and ``kind``).

    A candidate is positive if it exactly matches a ground-truth span. Up to ``max_candidates`` are sampled by hash.
    Candidates from two thirds of the texts train the trees. The rest are held out to calibrate probabilities and tune
    each kind's threshold to reach ``precision``. Null ``spans`` are treated as empty, and a model trained on no
    candidates accepts none.
    """
    texts = examples.select(sanitized_text(), "spans")
    candidates = texts.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.inline_outer(generate_candidates(F.col("text"))),
    )
    span_key = F.struct("span.start", "span.end", "span.kind")
    is_positive = F.exists(
        "spans",
        lambda span: F.struct(span["start"], span["end"], span["kind"]) == span_key,
    )
    labeled = candidates.filter("span IS NOT NULL").select(
        "draw", "span", "features", is_positive.alias("right")
    )
    sample = labeled.orderBy(F.xxhash64("draw", "span")).limit(max_candidates)
    grouped = sample.groupBy(F.pmod("draw", F.lit(3)) == 0, "span.rank", "features")
    counts = sorted(grouped.agg(F.count("*"), F.count_if("right")).collect())
    held_out = [
        (rank, Pattern(*pattern))
        for is_held_out, rank, *pattern in counts
        if is_held_out
    ]
    forest = fit_boosted_trees(
        [Pattern(*pattern) for is_held_out, _, *pattern in counts if not is_held_out]
    )
    forest = calibrate(forest, [pattern for _, pattern in held_out])
    by_kind = (
        [pattern for rank, pattern in held_out if rank == kind]
        for kind in range(len(KINDS))
    )
    return PiiModel(
        forest,
        tuple(
            find_precision_threshold(forest, patterns, precision)
            for patterns in by_kind
        ),
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the sorted ``strict_spans`` and ``spans`` arrays for every row.

    ``strict_spans`` holds valid emails, IPv4 addresses, card numbers and international phone numbers. ``spans`` holds
    all of those, plus accepted candidates not contained in another span. Null or empty text has no spans.
    Duplicate rows and null ids are preserved.
    """
    return _with_spans(select_texts(docs), model, "text", "strict_spans", "spans").drop(
        "text"
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in ``text`` with ``[KIND]`` placeholders, preserving all rows and columns. Null text stays null."""
    text_col, strict_col, spans_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("text", "strict", "spans")
    )
    annotated = _with_spans(
        docs.withColumn(text_col, sanitized_text()),
        model,
        text_col,
        strict_col,
        spans_col,
    )
    redacted = F.when(
        F.col("text").isNotNull(), redact(F.col(text_col), F.col(spans_col))
    )
    return annotated.withColumn("text", redacted).drop(text_col, strict_col, spans_col)


def _with_spans(
    rows: DataFrame, model: PiiModel, text_col: str, strict_col: str, spans_col: str
) -> DataFrame:
    probability = model.forest.sql(
        [f"proposal.features[{i}]" for i in range(len(FEATURES))]
    )
    thresholds = ", ".join(f"{threshold}D" for threshold in model.thresholds)
    accepted = F.expr(
        f"filter({spans_col}, proposal -> {probability} > array({thresholds})[proposal.span.rank]).span"
    )
    candidates = rows.withColumns(
        {
            strict_col: strict_spans(F.col(text_col)),
            spans_col: generate_candidates(F.col(text_col)),
        }
    )
    return candidates.withColumn(
        spans_col, add_uncovered_spans(F.col(strict_col), accepted)
    )
