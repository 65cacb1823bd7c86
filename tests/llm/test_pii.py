"""All addresses and numbers in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from huddle.llm import queries
from huddle.llm.boosting import (
    Pattern,
    fit_boosted_trees,
    calibrate,
    find_precision_threshold,
)
from huddle.llm.pii import find_pii, fit_pii, redact_pii
from huddle.llm.pii_candidates import generate_candidates
from huddle.llm.pii_examples import generate_synthetic_examples
from huddle.runtime import create_local_dataframe
from tests.llm.plain import collect_by_doc_id, get_physical_plan


def strict_formats(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_regexes_and_are_always_retained(make_docs, model):
    rng = random.Random(10)
    fragments = ["a", "_b", "@", "x.org", ".", "1.2.", "255", "256", "007"]
    fragments += [" ", "-", "+1", "(55)", "4111 1111 1111 1111", "🙂", "٣"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "a@b" + ".c" * 2_000,
        "é 10.0.0.1, " * 600,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(400)]
    actual = collect_by_doc_id(
        find_pii(make_docs([*texts, "7" * 200_000 + "@", "1 " * 20_000]), model),
        "strict_spans",
        "spans",
    )
    assert {
        i: spans_to_tuples(strict_spans) for i, (strict_spans, _) in actual.items()
    } == dict(enumerate([*map(strict_formats, texts), [], []]))
    assert all(
        set(strict_spans) <= set(spans) for strict_spans, spans in actual.values()
    )


def test_redacts_pii_based_on_format_and_context(make_docs, model):
    pii_cases = {
        "🙂 mail jo.doe@mail.example.com or +1 (202) 555-0147!": "🙂 mail [EMAIL] or [PHONE]!",
        "jo [at] example [dot] com": "[EMAIL]",
        "Ring (202) 555-0147 soon": "Ring [PHONE] soon",
        "Her phone is 2025550147.": "Her phone is [PHONE].",
        "SSN 912-34-5678": "SSN [NATIONAL_ID]",
        "He was born 1984-03-17.": "He was born [BIRTH_DATE].",
        "from 2001:db8:85a3::8a2e:370:7334": "from [IP]",
        "pay DE00 1234 5678 9012 3456 78 now": "pay [IBAN] now",
        "card 4111 1111 1111 1123": "card [CARD]",
    }
    non_pii_texts = [None, "", "Order 2025550147 left on 2024-03-17 at 12:30:05"]
    non_pii_texts += ["ISBN 978-3-161-48410-0", "License 2.0", "1990-2020"]
    docs = make_docs(
        [
            *enumerate([*pii_cases, *non_pii_texts]),
            (99, "1.2.3.4"),
            (99, "1.2.3.4"),
            (None, "1.2.3.4"),
        ]
    )
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    expected = ["[IP]", *pii_cases.values(), *non_pii_texts, "[IP]", "[IP]"]
    assert [
        (row.text, row.spans) for row in redacted_df.orderBy("doc_id").collect()
    ] == [(text, "mine") for text in expected]


def test_each_email_variant_generates_one_candidate(make_docs):
    at_variants = ["@", " @ ", " at ", " AT ", " [At] ", "(aT)", "[at)"]
    dot_variants = [".", " Dot ", " [DOT] ", "(dot)"]
    texts = [f"jo{at}example{dot}com" for at in at_variants for dot in dot_variants]
    actual = collect_by_doc_id(
        make_docs(texts).withColumn(
            "found", generate_candidates(F.col("text"))["span"]
        ),
        "found",
    )
    assert [spans_to_tuples(actual[i]) for i in range(len(texts))] == [
        [("email", 0, len(text))] for text in texts
    ]


def test_context_distinguishes_obfuscated_emails_from_websites(make_docs, model):
    pii_cases = {
        "Email: jo at example.com": "Email: [EMAIL]",
        "jo [At] example.com": "[EMAIL]",
    }
    non_pii_texts = ["It is available at example.com", "have a look at www.example.org"]
    redacted = collect_by_doc_id(
        redact_pii(make_docs([*pii_cases, *non_pii_texts]), model), "text"
    )
    assert redacted == dict(enumerate([*pii_cases.values(), *non_pii_texts]))


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1_500, seed=1).withColumn(
        "doc_id", F.monotonically_increasing_id()
    )

    def collect_spans(df, column: str) -> set[tuple]:
        return {
            (doc_id, *span)
            for doc_id, spans in collect_by_doc_id(df, column).items()
            for span in spans_to_tuples(spans)
        }

    result_df = find_pii(examples_df, model)
    true_spans = collect_spans(examples_df, "spans")
    predicted_spans = collect_spans(result_df, "spans")
    classifier_spans = predicted_spans - collect_spans(result_df, "strict_spans")
    assert len(true_spans & predicted_spans) > 0.93 * len(true_spans)
    assert len(true_spans & classifier_spans) > 0.93 * len(classifier_spans)


def test_model_fit_on_empty_table_detects_only_strict_formats(spark, make_docs):
    empty_model = fit_pii(
        create_local_dataframe(
            spark,
            [],
            "text string, spans array<struct<start: int, end: int, kind: string>>",
        )
    )
    docs = make_docs(["call (202) 555-0147 or a@b.example"])
    result_df = find_pii(docs, empty_model)
    assert spans_to_tuples(result_df.first().spans) == [("email", 23, 34)]
    assert find_pii(docs.limit(0), empty_model).collect() == []


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    probs = {
        (a, b): 0.9 if (a > 1) != (b > 2) else 0.1 for a in range(4) for b in range(4)
    }
    patterns = [
        Pattern(features, 100, round(100 * prob)) for features, prob in probs.items()
    ]
    forest = calibrate(fit_boosted_trees(patterns, n_trees=3), patterns)
    assert [forest.probability(features) for features in probs] == pytest.approx(
        list(probs.values()), abs=0.02
    )
    sql_rows = (
        create_local_dataframe(spark, probs, "a int, b int")
        .selectExpr(forest.sql(["a", "b"]))
        .collect()
    )
    assert [row[0] for row in sql_rows] == pytest.approx(
        [forest.probability(features) for features in probs]
    )
    assert (
        find_precision_threshold(forest, patterns, 0.85) == 0.5
        and find_precision_threshold(forest, patterns, 0.95) > 0.88
    )


def test_pii_spans_query_matches_reference_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_texts
):
    def build_expected_row(text: str) -> tuple:
        spans = strict_formats(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            *(
                sum(span[0] == kind for span in spans)
                for kind in ("email", "ip", "card", "phone")
            ),
            digest,
        )

    result_df = queries.pii_spans(spark, sample_dir)
    columns = "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    assert collect_by_doc_id(result_df, *columns) == {
        doc_id: build_expected_row(text) for doc_id, text in sample_texts.items()
    }
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
