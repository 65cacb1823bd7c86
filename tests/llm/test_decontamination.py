from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from huddle.llm import queries
from huddle.llm.arrays import mix64, lengths_to_offsets
from huddle.llm.decontamination import find_contamination, split_last_sentence
from huddle.llm.wand import Bm25Index
from huddle.llm.words import Hashes
from huddle.runtime import create_local_dataframe
from tests.llm.plain import collect_by_doc_id, edited, prose

ITEMS_SCHEMA = "item_id long, question string, answer string"


def brute_force_bm25(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    normalized_scores = []
    for entry in entries:
        scores = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * count
            / (count + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            for term, count in Counter(entry).items()
        }
        normalized_scores.append(
            sum(score for term, score in scores.items() if term in query)
            / sum(scores.values())
        )
    return normalized_scores


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_wand_search_matches_brute_force_bm25(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [mix64(rng.zipf(1.4, rng.integers(1, 30)) % 300) for _ in range(200)]
    index = Bm25Index.of(
        Hashes(
            np.concatenate(entries),
            lengths_to_offsets([len(entry) for entry in entries]),
        ),
        block_size,
    )
    search_queries = [mix64(rng.zipf(1.3, 25) % 400) for _ in range(15)] + entries[:5]
    positions, terms = index.look_up(np.concatenate(search_queries))
    query_ids = np.repeat(
        np.arange(len(search_queries)), [len(query) for query in search_queries]
    )
    expected = [
        (query_id, entry_id, pytest.approx(score))
        for query_id, query in enumerate(search_queries)
        for entry_id, score in enumerate(
            brute_force_bm25([entry.tolist() for entry in entries], set(query.tolist()))
        )
        if score >= threshold
    ]
    assert list(index.search_many(query_ids[positions], terms, threshold)) == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 1_500])
def test_flags_only_contaminated_documents(spark, make_docs, index_bytes):
    rng = random.Random(4)
    question = prose(rng, 30)
    answer = prose(rng, 12)
    long_question = prose(rng, 400)
    short_question = prose(rng, 9)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "Yes"),
        (3, short_question, None),
    ]
    items += [(4, "too short", ""), (5, None, None), (None, question, answer)]
    texts = {
        "whole": f"{prose(rng, 50)} Q: {question}? A: {answer}.",
        "shouted": f"{question} {answer}".upper().replace(" ", "!! "),
        "question": f"{question} {prose(rng, 200)}",
        "edited": f"{edited(rng, question, 2)} {answer}",
        "long": f"{prose(rng, 50_000)} {long_question} - yes {prose(rng, 500)}",
        "shuffled": " ".join(rng.sample(question.split(), 30)),
        "fragment": " ".join(long_question.split()[:30]),
        "clean": f"{prose(rng, 300)} too short",
        "empty": "",
        "null": None,
    } | {
        offset: f"{prose(rng, offset)} {short_question} {prose(rng, offset % 3)}"
        for offset in range(135)
    }
    doc_ids = {name: i for i, name in enumerate(texts)}
    docs = make_docs(
        [*enumerate(texts.values()), (0, texts["whole"]), (None, texts["whole"])]
    )
    leaks_df = find_contamination(
        docs,
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    assert collect_by_doc_id(
        leaks_df, "item_id", "question_overlap", "answer_overlap"
    ) == {
        doc_ids["whole"]: (1, 1.0, 1.0),
        doc_ids["shouted"]: (1, 1.0, 1.0),
        doc_ids["question"]: (1, 1.0, 0.0),
        doc_ids["edited"]: (1, pytest.approx(0.85, abs=0.12), 1.0),
        doc_ids["long"]: (2, 1.0, 1.0),
        doc_ids["fragment"]: (2, 30 / 400, 0.0),
    } | {
        doc_ids[offset]: (3, 1.0, 0.0) for offset in range(135)
    }


def test_long_verbatim_overlap_matches_every_item_containing_it(spark, make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(460)]
    question = " ".join(words[:400])
    answer = " ".join(words[400:])
    items_df = create_local_dataframe(
        spark, [(1, question, answer), (2, question, None)], ITEMS_SCHEMA
    )
    starts = range(len(words) - 12)
    excerpts = [
        " ".join(words[start : start + size]) for size in (13, 12) for start in starts
    ]
    docs = make_docs(
        [
            f"{prose(rng, rng.randrange(140))} {excerpt} {prose(rng, 3)}"
            for excerpt in excerpts
        ]
    )
    leaks = find_contamination(docs, items_df).collect()
    expected = [(1, start) for start in starts] + [
        (2, start) for start in range(400 - 12)
    ]
    assert sorted((leak.item_id, leak.doc_id) for leak in leaks) == expected
    assert all(0.09 < leak.score < 0.3 for leak in leaks)


def test_empty_tables_have_no_leaks(spark, make_docs):
    text = prose(random.Random(0), 20)
    assert (
        find_contamination(
            make_docs([text]), create_local_dataframe(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_docs([]), create_local_dataframe(spark, [(1, text, "")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_splits_last_sentence_as_answer(spark):
    items_df = create_local_dataframe(
        spark,
        enumerate(["One. Two?\nIt is 3.5. ", "Only one.", "", None]),
        "item_id long, text string",
    )
    actual = [tuple(row)[1:] for row in split_last_sentence(items_df).collect()]
    assert actual == [
        ("One. Two?\n", "It is 3.5. "),
        ("Only one.", ""),
        ("", ""),
        (None, None),
    ]


def test_benchmark_leaks_query_flags_documents_containing_items(
    spark, sample_dir, sample_texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    }
    expected = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in expected.items()
    }
    assert any(expected.values())
    actual = collect_by_doc_id(
        queries.benchmark_leaks(spark, sample_dir), "contaminated", "item_ids"
    )
    assert actual == {
        doc_id: (bool(item_ids), item_ids) for doc_id, item_ids in expected.items()
    }
