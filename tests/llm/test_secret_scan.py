"""All keys, tokens and passwords in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from huddle.llm import queries
from huddle.llm.secret_scan import (
    EntropyRule,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.plain import collect_by_doc_id, get_physical_plan

FAKE_SECRET_KEY = "q7Zp3XvB9tLm2RwK8cYd5HsN4gJf6TuE"


def known_formats(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans_by_id(docs, *rule) -> dict[int, list[tuple[str, int, int]]]:
    return {
        i: [(s.kind, s.start, s.end) for s in spans]
        for i, spans in collect_by_doc_id(find_secrets(docs, *rule), "spans").items()
    }


def test_known_formats_match_reference_regexes(make_docs):
    rng = random.Random(7)
    fragments = ["token", "API_key", "PassWd", "ſecret", "=", ": ", '"', " "]
    fragments += ["AKIA", "XY12345", "deadbeef", "0123", "é", "🙂", "\n"]
    texts = [
        None,
        "",
        "token=token: abcdefghijklmnop",
        "f" * 300_000,
        "🙂 0123456789abcdef " * 700,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(400)]
    actual = {
        i: [span for span in spans if span[0] != "entropy"]
        for i, spans in find_secret_spans_by_id(make_docs(texts)).items()
    }
    assert actual == dict(enumerate(map(known_formats, texts)))


def test_sliding_window_entropy_matches_brute_force(make_docs):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(8)
    texts = [
        "".join(
            rng.choices(
                string.ascii_letters[: rng.randint(1, 52)] + "=", k=rng.randint(8, 90)
            )
        )
        for _ in range(60)
    ]
    actual = collect_by_doc_id(
        make_docs([*texts, "short"]).withColumn(
            "peak", max_window_entropy(F.col("text"), 8)
        ),
        "peak",
    )
    expected = [
        pytest.approx(max(entropy(text[i : i + 8]) for i in range(len(text) - 7)))
        for text in texts
    ]
    assert actual == dict(enumerate([*expected, None]))


def test_detects_random_keys_in_each_character_set(make_docs):
    rng = random.Random(9)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ]
    actual = find_secret_spans_by_id(
        make_docs(
            [
                f"é {''.join(rng.choices(alphabet, k=40))}."
                for alphabet in alphabets * 60
            ]
        )
    )
    assert sum(spans == [("entropy", 2, 42)] for spans in actual.values()) >= 176


def test_detects_padded_key_and_ignores_non_secrets(make_docs):
    non_secrets = [
        "donaudampfschifffahrtsgesellschaft",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        f"sha256-{FAKE_SECRET_KEY}",
        f"EXAMPLE{FAKE_SECRET_KEY}",
        "src/main/java17/quickly/Box_2024",
        "buildQuickJumpVector256Handler",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "x1" * 30,
    ]
    actual = find_secret_spans_by_id(
        make_docs(["A" * 200 + FAKE_SECRET_KEY + "A" * 200, *non_secrets])
    )
    assert actual == {0: [("entropy", 0, 432)]} | {
        doc_id: [] for doc_id in range(1, len(non_secrets) + 1)
    }


def test_allow_list_does_not_suppress_known_formats(make_docs):
    actual = find_secret_spans_by_id(
        make_docs(
            [FAKE_SECRET_KEY, f"token: {FAKE_SECRET_KEY}", FAKE_SECRET_KEY[::-1]]
        ),
        EntropyRule(allow_list=["^q7Zp"]),
    )
    assert actual == {0: [], 1: [("assign", 0, 39)], 2: [("entropy", 0, 32)]}


def test_redaction_merges_overlapping_spans_and_preserves_other_data(make_docs):
    rows = [(1, f'🙂 token = "{"ab12" * 8}" é {FAKE_SECRET_KEY}'), (2, None), (3, "")]
    rows += [(4, "clean"), (4, "clean"), (None, f"{FAKE_SECRET_KEY} " * 600)]
    docs = make_docs(rows)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        "[ENTROPY] " * 600,
        '🙂 [ASSIGN]" é [ENTROPY]',
        None,
        "",
        "clean",
        "clean",
    ]
    assert redacted_df.orderBy("doc_id").select("text", "spans").collect() == [
        (text, "mine") for text in expected
    ]
    assert redact_secrets(make_docs([])).collect() == []


def test_secret_spans_query_matches_reference_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_texts
):
    def build_expected_row(text: str) -> tuple:
        spans = known_formats(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            *(
                sum(span[0] == kind for span in spans)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        )

    result_df = queries.secret_spans(spark, sample_dir)
    assert collect_by_doc_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256"
    ) == {doc_id: build_expected_row(text) for doc_id, text in sample_texts.items()}
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
