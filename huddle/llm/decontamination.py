"""Detect benchmark contamination in training documents.

Each document passage is used to query a BM25 index of the benchmark items. Candidate items are then verified by the
n-gram overlap of their question and answer with the text around the passage. A long exact match can be too small a
fraction of its item to reach any useful BM25 threshold, so long n-grams are also looked up directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from huddle.llm.arrays import (
    row_change_mask,
    lengths_to_offsets,
    owners,
    ranges,
    rebatch_by_size,
)
from huddle.llm.tables import num_partitions_for, select_texts
from huddle.llm.wand import Bm25Index
from huddle.llm.words import Hashes, hash_normalized_words

_BATCH_BYTES = 1 << 20
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for contamination detection. Matching ignores case and punctuation.

    Each item's full text, question and answer are split into entries of up to ``entry_words`` words and indexed by
    bigram. Passages are twice as long and overlap by half, so every entry fits in one passage. An entry is retrieved
    if a passage reaches the fraction ``min_score`` of the entry's BM25 self-score. The overlap of a question or answer
    is the fraction of its words covered by n-grams of ``run_words`` words found in the document. A match requires
    ``min_words`` matching words across the fields that reach ``min_overlap``. Shorter items are indistinguishable
    from chance matches and are never reported.

    An exact match of ``long_run_words`` consecutive words is always reported, regardless of score and overlap.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    entry_words: int = 64
    long_run_words: int = 13


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``, using the last sentence as the answer if there are several."""
    answer = F.reverse(
        F.regexp_extract(F.reverse("text"), r"(?s)^(\s*+\S.*?)\s[.?!]", 1)
    )
    question = F.left("text", F.length("text") - F.length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per matching document and benchmark item: ``doc_id``, ``item_id``, and the maximum ``score``,
    ``question_overlap`` and ``answer_overlap``.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``, and is hash-partitioned into indexes of about
    ``index_bytes`` of text. Each index is broadcast and costs one scan of the documents, which are never shuffled.

    Null texts, questions and answers are treated as empty. Rows with a null id are dropped, and duplicates count once.
    """
    text_cols = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), *text_cols).dropna().distinct()
    n_indexes = num_partitions_for(
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 16)).first()[
            0
        ],
        index_bytes,
    )
    texts = select_texts(docs).dropna()
    partition_col = F.pmod(F.xxhash64(*items.columns), F.lit(n_indexes))
    indexes = (
        _BenchmarkIndex.of(items.filter(partition_col == index_id).toArrow(), rule)
        for index_id in range(n_indexes)
    )
    match_dfs = (_scan(texts, index) for index in indexes)
    max_metrics = (F.max(name).alias(name) for name in _MATCH_SCHEMA.names[2:])
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(*max_metrics)
    )


def _scan(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            matches = [
                (doc_ids[row], *rest)
                for row, *rest in index.leaks_in(hash_normalized_words(batch["text"]))
            ]
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)

    return texts.mapInArrow(scan_partition, from_arrow_schema(_MATCH_SCHEMA))


@dataclass(frozen=True)
class _BenchmarkIndex:
    rule: ContaminationRule
    item_ids: np.ndarray
    questions: Hashes
    answers: Hashes
    index: Bm25Index
    item_of_entry: np.ndarray
    long_runs: np.ndarray
    item_of_run: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, rule: ContaminationRule) -> _BenchmarkIndex:
        question_col, answer_col = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        questions = hash_normalized_words(question_col)
        answers = hash_normalized_words(answer_col)
        full_texts = hash_normalized_words(
            pc.binary_join_element_wise(question_col, answer_col, " ")
        )
        entries, item_of_entry = [np.empty(0, np.uint64)], []
        for words in (full_texts, questions, answers):
            for item in np.flatnonzero(words.lengths >= rule.min_words):
                chunks = np.array_split(
                    words.of(item),
                    num_partitions_for(len(words.of(item)), rule.entry_words),
                )
                entries += chunks
                item_of_entry += [item] * len(chunks)
        entry_hashes = Hashes(
            np.concatenate(entries),
            lengths_to_offsets(
                np.array([len(entry) for entry in entries[1:]], np.int64)
            ),
        )
        index = Bm25Index.of(entry_hashes.grams(0, 1))
        long_ngrams = full_texts.grams(*range(rule.long_run_words))
        hash_order = np.argsort(long_ngrams.values, stable=True)
        hashes = long_ngrams.values[hash_order]
        item_indices = owners(long_ngrams.offsets)[hash_order]
        long_ngram_columns = (
            column[row_change_mask(hashes, item_indices)]
            for column in (hashes, item_indices)
        )
        return cls(
            rule,
            items["item_id"].to_numpy(),
            questions,
            answers,
            index,
            np.array(item_of_entry),
            *long_ngram_columns,
        )

    def leaks_in(self, words: Hashes) -> Iterator[tuple[int, int, float, float, float]]:
        """Yield (text index, item id, score, question overlap, answer overlap) for each verified passage match."""
        stride, rule = self.rule.entry_words, self.rule
        scores = self._retrieve(words)
        exact_matches = self._with_long_run(words)
        for text, passage, item in exact_matches - scores.keys():
            scores[text, passage, item] = self._score(
                words.of(text)[passage * stride :][: 2 * stride + 1], item
            )
        for (text, passage, item), score in scores.items():
            fields = self.questions.of(item), self.answers.of(item)
            margin = sum(map(len, fields))
            context = words.of(text)[
                max(passage * stride - margin, 0) : (passage + 2) * stride + margin
            ]
            match_counts = [
                _count_matching_words(field, context, rule.run_words)
                for field in fields
            ]
            overlaps = [
                count / max(len(field), 1) for count, field in zip(match_counts, fields)
            ]
            n_matched_words = sum(
                count
                for count, overlap in zip(match_counts, overlaps)
                if overlap >= rule.min_overlap
            )
            if (
                n_matched_words >= rule.min_words
                or (text, passage, item) in exact_matches
            ):
                yield text, self.item_ids[item], score, *overlaps

    def _with_long_run(self, words: Hashes) -> set[tuple[int, int, int]]:
        """Return (text, passage, item) indices for long n-gram matches that start in the passage's first stride."""
        ngrams = words.grams(*range(self.rule.long_run_words))
        lower_bounds = np.searchsorted(self.long_runs, ngrams.values)
        positions = np.flatnonzero(lower_bounds < len(self.long_runs))
        positions = positions[
            self.long_runs[lower_bounds[positions]] == ngrams.values[positions]
        ]
        n_items = (
            np.searchsorted(self.long_runs, ngrams.values[positions], side="right")
            - lower_bounds[positions]
        )
        items = self.item_of_run[ranges(lower_bounds[positions], n_items)]
        positions = np.repeat(positions, n_items)
        texts = np.searchsorted(ngrams.offsets, positions, side="right") - 1
        passages = (positions - ngrams.offsets[texts]) // self.rule.entry_words
        return set(zip(texts.tolist(), passages.tolist(), items.tolist()))

    def _score(self, passage_words: np.ndarray, item: int) -> float:
        """Return the passage's highest score across the item's entries, without applying ``min_score``."""
        _, terms = self.index.look_up(
            Hashes(passage_words, np.array([0, len(passage_words)])).grams(0, 1).values
        )
        entries, scores = self.index.scores(np.unique(terms))
        return scores[self.item_of_entry[entries] == item].max(initial=0.0)

    def _retrieve(self, words: Hashes) -> dict[tuple[int, int, int], float]:
        """Return the highest score per (text, passage, item). Passage ``p`` spans strides ``p`` and ``p + 1``."""
        bigrams = words.grams(0, 1)
        passage_offsets = lengths_to_offsets(
            bigrams.lengths // self.rule.entry_words + 1
        )
        positions, terms = self.index.look_up(bigrams.values)
        texts = np.searchsorted(bigrams.offsets, positions, side="right") - 1
        strides = (positions - bigrams.offsets[texts]) // self.rule.entry_words
        passages = np.tile(passage_offsets[texts], 2) + np.concatenate(
            [strides, np.maximum(strides - 1, 0)]
        )
        best_scores = {}
        for passage, entry, score in self.index.search_many(
            passages, np.tile(terms, 2), self.rule.min_score
        ):
            text = np.searchsorted(passage_offsets, passage, side="right") - 1
            key = text, passage - passage_offsets[text], self.item_of_entry[entry]
            best_scores[key] = max(score, best_scores.get(key, 0.0))
        return best_scores


def _count_matching_words(field: np.ndarray, text: np.ndarray, ngram_size: int) -> int:
    """Count words in ``field`` covered by n-grams shared with ``text``. A field shorter than n must match in full."""
    size = min(ngram_size, len(field))
    if size == 0:
        return 0
    ngrams = Hashes(
        np.concatenate([field, text]),
        lengths_to_offsets(np.array([len(field), len(text)])),
    ).grams(*range(size))
    text_ngrams = set(ngrams.of(1).tolist())
    return np.count_nonzero(
        np.convolve(
            [ngram in text_ngrams for ngram in ngrams.of(0).tolist()], np.ones(size)
        )
    )
