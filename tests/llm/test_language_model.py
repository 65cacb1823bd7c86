from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from huddle.llm import elias_fano, language_model, queries
from huddle.llm.language_model import NgramSettings, fit_language_model
from huddle.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    Trie,
    build_trie,
    open_trie,
    quantize,
    write_trie,
)
from huddle.llm.parcels import unpack, unpack_all
from tests.llm.plain import tokenize_on_whitespace, collect_by_doc_id

END_TOKEN = " end "


class ReferenceModel:
    """Dict-based n-gram model with the same smoothing. ``rounded`` mimics the tries' one-byte quantization."""

    def __init__(
        self,
        texts,
        order=3,
        min_count=2,
        rounded=lambda prob: PROBABILITIES[quantize(prob)],
    ):
        self.order, self.rounded = order, rounded
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.grams(text)
            for n in range(1, len(ngram) + 1)
        )
        self.totals = Counter()
        self.taken = Counter()
        self.kept = {}
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            if count >= min_count:
                self.kept[ngram] = count - 0.75
                self.taken[ngram[:-1]] += count - 0.75
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = [END_TOKEN, *tokenize_on_whitespace(text), END_TOKEN]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (total + len(self.words) + 1)
        discounted_prob = (
            self.rounded(self.kept[ngram] / total) if ngram in self.kept else 0
        )
        backoff = (
            self.rounded(1 - self.taken[ngram[:-1]] / total)
            if ngram[:-1] in self.taken
            else 1
        )
        return discounted_prob + backoff * self.chance(ngram[1:])

    def score(self, text):
        ngrams = self.grams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(math.log10(self.chance(ngram[-n:])) for ngram in ngrams)
            for n in (1, self.order)
        )
        return len(ngrams), n_known, *map(pytest.approx, scores)


def make_edge_case_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in [20_000, *range(60)]
    ]
    return [None, "", " \n", "W1\tw1", "É é", *texts, *["the same again"] * 30]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50)).map(sorted),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_finds_values_and_successors(values, probes):
    values, probes = np.array(values, np.int64), np.array(probes + values, np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded.at(np.arange(len(encoded))).tolist() == values.tolist()
    assert (
        encoded.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )


@settings(deadline=None)
@given(st.sets(st.tuples(*[st.integers(0, 4)] * 3)).map(sorted))
def test_trie_lookup_matches_only_stored_ngrams_and_contexts(ngrams):
    probs = {ngram: 0.1 / (1 + sum(ngram)) for ngram in ngrams}
    trie = Trie(
        build_trie(
            list(np.array(ngrams, np.int64).reshape(-1, 3).T),
            np.array(list(probs.values())),
        )
    )
    probes = np.indices((6, 6, 6)).reshape(3, -1)
    for ngram, prob_code, backoff_code in zip(
        map(tuple, probes.T.tolist()), *trie.look_up(list(probes))
    ):
        context_mass = sum(
            prob for other, prob in probs.items() if other[:2] == ngram[:2]
        )
        assert prob_code == (quantize(probs[ngram]) if ngram in probs else IMPOSSIBLE)
        assert backoff_code == (quantize(1 - context_mass) if context_mass else CERTAIN)


def test_trie_searches_each_shared_prefix_once(monkeypatch):
    ngrams = np.indices((5, 5, 5)).reshape(3, -1)
    probs = np.linspace(0.001, 0.1, 125)
    trie = Trie(build_trie(list(ngrams), probs))
    original_successor = elias_fano.EliasFano.successor
    search_sizes = []

    def successor_spy(sequence, values, **bounds):
        search_sizes.append(len(values))
        return original_successor(sequence, values, **bounds)

    monkeypatch.setattr(elias_fano.EliasFano, "successor", successor_spy)
    probe_indices = np.random.default_rng(0).integers(0, 125, 10_000)
    codes, _ = trie.look_up(list(ngrams[:, probe_indices]))
    assert codes.tolist() == quantize(probs[probe_indices]).tolist()
    assert sum(search_sizes) == 5 + 25 + 125


def test_large_trie_with_large_word_ids_preserves_lookup_order():
    rng = np.random.default_rng(0)
    word_ids = np.append(rng.integers(0, 2**31 - 2, 59), 2**31 - 2).astype(np.int32)
    ngrams = np.unique(rng.choice(word_ids, (100_000, 3)), axis=0)
    probes = rng.choice(word_ids, (100_000, 3))
    probs = rng.uniform(1e-6, 0.01, len(ngrams))
    expected_codes = dict(zip(map(tuple, ngrams.tolist()), quantize(probs).tolist()))
    codes, _ = Trie(build_trie(list(ngrams.T), probs)).look_up(list(probes.T))
    assert codes.tolist() == [
        expected_codes.get(tuple(ngram), IMPOSSIBLE) for ngram in probes.tolist()
    ]


def test_serialized_trie_is_compact(tmp_path):
    ngrams = list(
        np.unique(np.random.default_rng(0).integers(0, 100, (100_000, 3)), axis=0).T
    )
    write_trie(
        build_trie(ngrams, np.full(len(ngrams[0]), 0.01)),
        str(tmp_path / "new" / "trie"),
    )
    assert (tmp_path / "new" / "trie").stat().st_size < 2 * len(ngrams[0])
    codes, _ = open_trie((tmp_path / "new" / "trie").as_uri()).look_up(ngrams)
    assert PROBABILITIES[codes] == pytest.approx(0.01, rel=0.05)


def test_smoothed_probabilities_sum_to_one_and_quantization_error_is_small():
    texts = make_edge_case_texts(0)
    exact = ReferenceModel(texts, rounded=float)
    for context in [(END_TOKEN,), (END_TOKEN, "w1"), ("w1", "w2"), ("never", "seen")]:
        assert sum(
            exact.chance((*context, word)) for word in [*exact.words, "unknown"]
        ) == pytest.approx(1)
    assert ReferenceModel(texts).score(texts[5])[3].expected == pytest.approx(
        exact.score(texts[5])[3].expected, rel=0.005
    )


@pytest.mark.parametrize("order, min_count, fan_out", [(3, 2, 512), (4, 1, 3)])
def test_scores_match_reference_model(
    make_docs, monkeypatch, order, min_count, fan_out
):
    monkeypatch.setattr("huddle.llm.parcels.FAN_OUT", fan_out)
    texts = make_edge_case_texts(1)
    small_shard_settings = NgramSettings(
        order, min_count, block_bytes=2_000, shard_tokens=4_000
    )
    model = fit_language_model(
        make_docs(texts), F.col("doc_id") % 4 != 0, small_shard_settings
    )
    reference = ReferenceModel(
        [text for i, text in enumerate(texts) if i % 4], order, min_count
    )
    columns = "n_tokens", "n_known", "unigram_score", "score"
    assert collect_by_doc_id(model.score(), *columns) == {
        i: reference.score(text) for i, text in enumerate(texts)
    }


def test_scoring_looks_up_only_ngrams_not_resolved_during_fit(make_docs, monkeypatch):
    lookup_sizes = []
    original_side_by_side = language_model.side_by_side

    def side_by_side_spy(requests_df):
        lookup_sizes.append(len(unpack_all(requests_df.toArrow()["parcel"])[0]))
        return original_side_by_side(requests_df)

    monkeypatch.setattr(language_model, "side_by_side", side_by_side_spy)
    texts = [" ".join(f"w{i}" for i in range(500)), "w9 w7 w5"]
    scores_df = fit_language_model(make_docs(texts), F.col("doc_id") == 0).score()
    reference = ReferenceModel(texts[:1], min_count=1)
    assert scores_df.orderBy("doc_id").collect() == [
        (i, *reference.score(text)) for i, text in enumerate(texts)
    ]
    assert lookup_sizes == [4, 3]


def test_skewed_context_is_preaggregated_before_trie_build(make_docs):
    texts = [" ".join(f"the w{i}" for i in range(100))] * 20 + ["the w1 " * 200]
    model = fit_language_model(
        make_docs(texts), settings=NgramSettings(block_bytes=500, shard_tokens=400)
    )
    records_per_shard = Counter()
    for shard, payload, _ in language_model._count_ngrams(
        model.corpus, model.tries, 2
    ).collect():
        records_per_shard[shard] += len(unpack(payload)[0])
    assert max(records_per_shard.values()) <= 400
    reference = ReferenceModel(texts, min_count=1)
    assert model.score().orderBy("doc_id").collect() == [
        (i, *reference.score(text)) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("block_bytes", [1, 1_000])
def test_scoring_preserves_null_duplicate_and_empty_rows(make_docs, block_bytes):
    rows = [
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, "a b d"),
        (3, "a b d"),
        (4, "b d a b"),
        (5, "a b news"),
    ]
    model = fit_language_model(
        make_docs(rows), F.col("doc_id") < 5, NgramSettings(block_bytes=block_bytes)
    )
    reference = ReferenceModel([text for _, text in rows[1:-1]], min_count=1)
    assert model.score().orderBy("doc_id").collect() == [
        (i, *reference.score(text)) for i, text in rows
    ]


def test_scoring_new_documents_preserves_null_ids_and_duplicates(make_docs):
    model = fit_language_model(make_docs(make_edge_case_texts(2)))
    reference = ReferenceModel(make_edge_case_texts(2), min_count=1)
    rows = [(None, "w1 w2 w1"), (7, "w1 news"), (7, "w1 news")]
    assert model.score(make_docs(rows)).orderBy("doc_id").collect() == [
        (i, *reference.score(text)) for i, text in rows
    ]


def test_singleton_ngrams_increase_score(make_docs):
    model = fit_language_model(make_docs(["one two three four"]))
    scores = collect_by_doc_id(model.score(), "unigram_score", "score")
    assert scores[0][1] > scores[0][0] + 1
    assert scores == {
        0: ReferenceModel(["one two three four"], min_count=1).score(
            "one two three four"
        )[2:]
    }


def test_model_fit_on_empty_corpus_scores_zero(make_docs):
    model = fit_language_model(make_docs([]))
    assert model.score().collect() == []
    assert model.score(make_docs(["two words"])).collect() == [(0, 3, 0, 0.0, 0.0)]


def test_language_model_scores_query_holds_out_one_seventh(
    spark, sample_dir, sample_texts
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_texts.items() if not held_out[doc_id]],
        min_count=1,
    )
    result_df = queries.language_model_scores(spark, sample_dir)
    assert collect_by_doc_id(
        result_df,
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ) == {
        doc_id: (held_out[doc_id], reference.totals[()], *reference.score(text))
        for doc_id, text in sample_texts.items()
    }
