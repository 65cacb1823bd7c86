from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.llm import queries
from huddle.llm.difference_cover import suffix_array
from huddle.llm.repeats import remove_repeats
from huddle.llm.tables import stored
from tests.llm.plain import collect_by_doc_id, edited, prose


def brute_force_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[int, list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return results


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(3)
    passage = prose(rng, 70)
    long_text = prose(rng, 12_000)
    chars = "".join(rng.choices("abcdefghij", k=300))
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 101,
        "\0" * 40_000,
        "xyz" * 40,
        "ñé語" * 300,
        prose(rng, 11) * 3,
    ]
    texts += [
        chars[:99],
        chars[:99],
        chars[100:200],
        chars[100:200],
        chars[200:250],
        chars[250:],
        chars[200:],
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 30))} {passage} {prose(rng, rng.randint(0, 30))}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        edited(rng, long_text, 600),
        f"{chars[::-1]}|{chars[::-1]}",
        *[passage] * 40,
    ]
    texts += ["".join(rng.choices(["ab" * 20, "b" * 45, "a"], k=30)) for _ in range(10)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=80)
    | st.lists(st.sampled_from([1, 2**30]), max_size=30)
)
def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(np.array(symbols, np.int32)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(100, 1 << 20), (100, 600), (9, 1 << 20)]
)
def test_remove_repeats_matches_brute_force(make_docs, length, max_anchor_bytes):
    texts = make_edge_case_corpus()
    rows = [*texts.items(), *list(texts.items())[::9], (None, "a" * 200)]
    result_df = remove_repeats(make_docs(rows), length, max_anchor_bytes)
    assert collect_by_doc_id(
        result_df, "n_bytes", "removed", "kept"
    ) == brute_force_repeats(texts, length)


def test_results_are_independent_of_shard_and_batch_size(
    make_docs, monkeypatch, many_chunks
):
    for name in (
        "_BATCH_BYTES",
        "_CENSUS_SHARD_BYTES",
        "_SHARD_BYTES",
        "_SORTED_TOGETHER_BYTES",
    ):
        monkeypatch.setattr(f"huddle.llm.repeats.{name}", 9_000)
    monkeypatch.setattr("huddle.llm.parcels.FAN_OUT", 10)
    texts = make_edge_case_corpus()
    result_df = remove_repeats(make_docs(texts.items()), max_anchor_bytes=5_000)
    assert collect_by_doc_id(
        result_df, "n_bytes", "removed", "kept"
    ) == brute_force_repeats(texts, 100)


@pytest.mark.parametrize(
    "passage",
    ["to and fro " * 100, prose(random.Random(4), 200)],
    ids=["periodic", "prose"],
)
def test_frequent_passage_produces_bounded_spans_per_document(
    make_docs, monkeypatch, passage
):
    tables = {}

    def stored_spy(df, purpose):
        tables[purpose] = stored(df, purpose)
        return tables[purpose]

    monkeypatch.setattr("huddle.llm.repeats.stored", stored_spy)
    texts = {
        doc_id: f"{doc_id}: {passage[doc_id:]} ({doc_id})" for doc_id in range(100)
    }
    result_df = remove_repeats(make_docs(texts.items()), max_anchor_bytes=2_000)
    assert collect_by_doc_id(
        result_df, "n_bytes", "removed", "kept"
    ) == brute_force_repeats(texts, 100)
    assert max(len(row.spans) for row in tables["repeats"].collect()) <= 3


def test_repeated_passages_query_hashes_retained_bytes(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_repeats(
            sample_texts, 100
        ).items()
    }
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", "tiny"]])
def test_removes_nothing_from_empty_or_short_input(make_docs, texts):
    assert collect_by_doc_id(
        remove_repeats(make_docs(texts)), "n_bytes", "removed", "kept"
    ) == brute_force_repeats(dict(enumerate(texts)), 100)
