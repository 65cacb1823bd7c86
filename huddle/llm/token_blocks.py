"""Build a vocabulary and encode a corpus as blocks of word ids.

The vocabulary is a DataFrame that is joined with each block's distinct words. It is never broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.arrays import (
    count_rows,
    dense_ranks,
    to_list_array,
    lengths_to_offsets,
    ranges,
    rebatch_by_size,
    sum_by_row,
)
from huddle.llm.parcels import pack, unpack
from huddle.llm.tables import stored, sanitized_text
from huddle.llm.words import hash_whitespace_tokens
from huddle.operators.ordering import with_row_numbers

_END_TOKEN = 0
_HASH_BATCH_BYTES = 1 << 19
_MAX_HASHED_WORDS = 1_000_000


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts by word id.

    Ids are ordered by descending count, so N tokens produce fewer than ``sqrt(2 N)`` runs. The last id, ``n_words``,
    is the unknown word.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def n_words(self) -> int:
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]


@dataclass(frozen=True)
class Block:
    """Dictionary-encoded documents: ``tokens`` index the sorted word ``ids``. Each document ends with the end token."""

    is_training: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def unpacked(cls, payload: pa.Scalar) -> Block:
        return cls(*unpack(payload.as_py()))

    def grams(self, order: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """For n from 2 to ``order``, yield the sorted distinct n-grams and the index of the one ending at each token.

        The end token also serves as each document's start token. Tokens with too little left context get index -1.
        """
        ngrams, ngram_indices = [self.ids], self.tokens
        for n in range(2, order + 1):
            mask = self._ends_gram(n)
            keys, ranks = dense_ranks(
                (
                    np.roll(ngram_indices, 1).astype(np.int64) * len(self.ids)
                    + self.tokens
                )[mask]
            )
            prefixes = keys // len(self.ids)
            ngrams = [
                *(column[prefixes] for column in ngrams),
                self.ids[keys - prefixes * len(self.ids)],
            ]
            ngram_indices = np.full(len(self.tokens), -1, np.int32)
            ngram_indices[mask] = ranks
            del keys, ranks, prefixes
            yield ngrams, ngram_indices

    def counted_grams(
        self, order: int, only_training: bool = False
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams of one order and their counts in the training documents.

        Unlike ``grams``, this does not compute the lower orders.
        """
        mask, training_mask = self._ends_gram(order), np.repeat(
            self.is_training, self.lengths
        )
        if only_training:
            mask &= training_mask
        columns = [np.roll(self.tokens, lag)[mask] for lag in reversed(range(order))]
        ngrams, counts = (
            count_rows(columns)
            if only_training
            else sum_by_row(columns, training_mask[mask])
        )
        return [self.ids.take(column) for column in ngrams], counts.astype(np.int32)

    def training_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count each n-gram in the training documents, given the per-token indices yielded by ``grams``."""
        training_mask = np.repeat(self.is_training, self.lengths)
        return np.bincount(
            ngram_indices[training_mask & (ngram_indices >= 0)],
            minlength=ngram_indices.max() + 1,
        )

    def _ends_gram(self, order: int) -> np.ndarray:
        mask = np.ones(len(self.tokens), bool)
        mask[
            ranges(
                lengths_to_offsets(self.lengths)[:-1],
                np.minimum(self.lengths, order - 2),
            )
        ] = False
        return mask


def build_hashed_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Build blocks whose tokens index the block's distinct hashed ``words``, with each word's training ``counts``."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, block_bytes):
            parts = [
                hash_whitespace_tokens(part["text"])
                for part in rebatch_by_size([batch], _HASH_BATCH_BYTES)
            ]
            hashes = np.concatenate(
                [np.insert(part.values, part.offsets[1:], _END_TOKEN) for part in parts]
            )
            lengths = np.concatenate([part.lengths for part in parts]) + 1
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            tokens = encoded.indices.to_numpy()
            training_mask = batch["is_training"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                tokens[np.repeat(training_mask, lengths)],
                minlength=len(encoded.dictionary),
            )
            columns = {
                "doc_ids": batch["doc_id"],
                "words": encoded.dictionary,
                "counts": counts,
            }
            list_columns = {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
            yield pa.record_batch(
                list_columns | {"tokens": [pack(training_mask, tokens, lengths)]}
            )

    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text(), training_flag)
    blocks = texts.mapInArrow(
        hash_blocks,
        "doc_ids array<long>, words array<long>, counts array<long>, tokens binary",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_words(hashed_blocks: DataFrame) -> tuple[DataFrame, WordCounts]:
    """Return the training vocabulary (``word``, ``id``) and the count for each id."""
    block_counts = hashed_blocks.select(
        F.inline(F.arrays_zip("words", "counts"))
    ).filter("counts > 0")
    word_counts = stored(
        block_counts.groupBy(F.col("words").alias("word")).agg(
            (-F.sum("counts")).alias("rarity")
        ),
        "words",
    )
    runs = word_counts.groupBy("rarity").count().toArrow().sort_by("rarity")
    first_ids = np.cumulative_sum(runs["count"].to_numpy(), include_initial=True)
    vocabulary = with_row_numbers(word_counts, [], ["rarity", "word"], "id").select(
        "word", "id"
    )
    return vocabulary, WordCounts(first_ids, np.append(-runs["rarity"].to_numpy(), 0))


def with_word_ids(
    hashed_blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Map word hashes to vocabulary ids, returning ``block``, ``doc_ids`` and ``content`` (a serialized ``Block``).

    ``unknown_id`` is one past the last word id. If a vocabulary partition is small enough for a hash table, a shuffle
    hash join is used to avoid the sort.
    """
    id_type = np.int32 if unknown_id < np.iinfo(np.int32).max else np.int64

    def remap_tokens(block: pa.Table, matched_words: pa.Table) -> pa.Table:
        is_training, tokens, lengths = unpack(block["tokens"][0].as_py())
        slot_to_id = np.full(tokens.max() + 1, unknown_id)
        slot_to_id[matched_words["slot"].to_numpy()] = matched_words["id"].to_numpy()
        ids, slot_to_index = dense_ranks(slot_to_id)
        content = pack(is_training, slot_to_index[tokens], lengths, ids.astype(id_type))
        return block.drop_columns("tokens").append_column("content", [[content]])

    slots = hashed_blocks.select(
        F.col("block").alias("owner"), F.posexplode("words").alias("slot", "word")
    )
    if unknown_id <= _MAX_HASHED_WORDS * int(
        hashed_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        vocabulary = vocabulary.hint("shuffle_hash")
    matched_words = (
        slots.join(vocabulary, "word").select("owner", "slot", "id").groupBy("owner")
    )
    blocks = hashed_blocks.select("block", "doc_ids", "tokens").groupBy("block")
    return blocks.cogroup(matched_words).applyInArrow(
        remap_tokens, "block long, doc_ids array<long>, content binary"
    )
