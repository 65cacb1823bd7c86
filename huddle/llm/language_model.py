"""Fit an n-gram language model on a corpus and score documents by log probability.

The model uses absolute discounting, interpolated down to add-one smoothed unigrams. It is stored as a directory of
Elias-Fano tries, sharded by context, and is never shuffled or broadcast. Instead, each text block sends its distinct
n-grams to the shards and receives two bytes per n-gram, so a task memory-maps one shard at a time regardless of model
size. Most training n-grams are shuffled only once, because the task that builds a trie also looks them up in it.
N-gram orders are counted and looked up sequentially, so only one order's shuffle files are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.arrays import (
    row_change_mask,
    lexical_order,
    lengths_to_offsets,
    sort_order,
    sum_by_row,
)
from huddle.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    build_trie,
    open_trie,
    write_trie,
)
from huddle.llm.parcels import ShardRouter, coalesce_payloads, side_by_side, unpack_all
from huddle.llm.tables import num_partitions_for, stored, stored_briefly
from huddle.llm.token_blocks import (
    Block,
    WordCounts,
    count_words,
    build_hashed_blocks,
    with_word_ids,
)
from huddle.runtime import new_scratch_path

_SORTED_TOGETHER_BYTES = 4 << 20
_MIN_CONTEXTS_PER_SHARD = 8
_NO_BLOCK = -1
_PARCELS = "shard long, parcel binary, order long"
_SCORES = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model configuration. All n-grams up to ``order`` are counted and stored. ``discount`` is subtracted from
    each count, and a context's remaining probability mass goes to the next lower order. A ``min_count`` above 1 prunes
    rarer n-grams, which are then scored as unseen. ``block_bytes`` and ``shard_tokens`` do not affect the scores.
    """

    order: int = 3
    min_count: int = 1
    discount: float = 0.75
    block_bytes: int = 8 << 20
    shard_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.min_count < 1 or not 0 < self.discount < 1:
            raise ValueError(
                "a model needs an order of 2 or more, a positive least count and a discount below 1"
            )


@dataclass(frozen=True)
class TrieMetadata:
    """Model metadata passed to tasks. ``folder`` contains one trie per order (starting at 2) and shard."""

    settings: NgramSettings
    words: WordCounts
    folder: str
    route: ShardRouter
    n_blocks: int

    def path(self, order: int, shard: int) -> str:
        return f"{self.folder}/{order}-grams-{shard:06d}.trie"

    def is_direct(self, ngrams: Sequence[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """Return a mask of a block's sorted n-grams that are routed directly to their trie during fitting.

        ``counts`` holds the training counts. A training n-gram is direct if its context has so few successors in the
        block that, even across all ``n_blocks``, the context could fill only a small fraction of a shard. A single
        successor always qualifies, since any common n-gram appears in every block.
        """
        max_successors = num_partitions_for(
            self.settings.shard_tokens, _MIN_CONTEXTS_PER_SHARD * max(self.n_blocks, 1)
        )
        context_ids = np.cumsum(row_change_mask(*ngrams[:-1])) - 1
        in_training = counts > 0
        return (
            in_training
            & (np.bincount(context_ids, in_training) <= max_successors)[context_ids]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with its input corpus blocks and the lookup results (``answers``) for their direct n-grams."""

    tries: TrieMetadata
    vocabulary: DataFrame
    corpus: DataFrame
    answers: Sequence[DataFrame]

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score every row of ``docs``, defaulting to the full DataFrame passed to ``fit_language_model``.

        Returns the columns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probabilities
        ``unigram_score`` (add-one unigrams, unquantized) and ``score`` (the full model). Null or empty text is scored
        as a single end token. Duplicate rows and null ids are preserved.
        """
        if docs is None:
            return _score_blocks(
                self.corpus, self.tries, ShardRouter(self.tries.n_blocks), self.answers
            )
        with stored_briefly(
            build_hashed_blocks(docs, F.lit(False), self.tries.settings.block_bytes),
            "hashed",
        ) as hashed_blocks:
            blocks = stored(
                with_word_ids(hashed_blocks, self.vocabulary, self.tries.words.n_words),
                "blocks",
            )
        return _score_blocks(blocks, self.tries, ShardRouter(blocks.count()))


def fit_language_model(
    docs: DataFrame,
    training_filter: Column | None = None,
    settings: NgramSettings = NgramSettings(),
) -> LanguageModel:
    """Fit a model on the rows matching ``training_filter`` (all by default). Duplicate rows are counted each time.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Words are identified by a
    64-bit hash. A model fitted on no data contains only the unknown word and gives every text a score of 0.
    """
    is_training = F.lit(True) if training_filter is None else training_filter
    with stored_briefly(
        build_hashed_blocks(docs, is_training, settings.block_bytes), "hashed"
    ) as hashed_blocks:
        vocabulary, word_counts = count_words(hashed_blocks)
        corpus = stored(
            with_word_ids(hashed_blocks, vocabulary, word_counts.n_words), "blocks"
        )
    trie_router = ShardRouter(
        num_partitions_for(word_counts.n_tokens, settings.shard_tokens)
    )
    metadata = TrieMetadata(
        settings,
        word_counts,
        new_scratch_path(docs.sparkSession, "ngrams"),
        trie_router,
        corpus.count(),
    )
    orders = range(2, settings.order + 1)
    responses = [
        _write_tries(_count_ngrams(corpus, metadata, order), metadata, order)
        for order in orders
    ]
    return LanguageModel(metadata, vocabulary, corpus, responses)


def _count_ngrams(corpus: DataFrame, metadata: TrieMetadata, order: int) -> DataFrame:
    """Count the n-grams of one order and route each, with its count and source block id, to its context's trie.

    Non-direct n-grams are pre-aggregated by a hash of the full n-gram, so that no context becomes a hot key.
    """
    router = metadata.route

    def count_per_block(
        batches: Iterator[pa.RecordBatch], direct: bool
    ) -> Iterator[pa.RecordBatch]:
        n_keys = order - 1 if direct else order
        for block_id, block in _iter_blocks(batches):
            ngrams, counts = block.counted_grams(order, only_training=True)
            *ngrams, counts = _filter_rows(
                metadata.is_direct(ngrams, counts) == direct, *ngrams, counts
            )
            yield router.deal(
                router.shard_of(*ngrams[:n_keys]),
                *ngrams,
                counts,
                np.full(len(counts), block_id),
                order=order,
            )

    def aggregate_counts(shard: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_all(shard["parcel"])[:-1]
        ngrams, counts = sum_by_row(ngrams, counts)
        totals = router.deal(
            router.shard_of(*ngrams[:-1]),
            *ngrams,
            counts,
            np.full(len(counts), _NO_BLOCK),
            order=order,
        )
        return pa.Table.from_batches([totals])

    blocks = corpus.select("block", "content")
    direct_counts = blocks.mapInArrow(
        lambda batches: count_per_block(batches, direct=True), _PARCELS
    )
    skewed_counts = router.deliver(
        blocks.mapInArrow(
            lambda batches: count_per_block(batches, direct=False), _PARCELS
        )
    )
    return router.deliver(
        direct_counts.union(
            skewed_counts.groupBy("shard").applyInArrow(aggregate_counts, _PARCELS)
        )
    )


def _write_tries(
    ngram_counts: DataFrame, metadata: TrieMetadata, order: int
) -> DataFrame:
    """Write the tries for one order and return the lookup results for direct n-grams, routed to their source blocks.

    A shard contains every n-gram of its contexts, so context totals can be computed locally. Empty tries are also
    written, so that a missing file is always an error.
    """
    block_router = ShardRouter(metadata.n_blocks)

    def build_shard_trie(payloads: pa.ChunkedArray) -> np.ndarray:
        *ngrams, counts = unpack_all(payloads)[:-1] or [np.empty(0, np.int64)] * (
            order + 1
        )
        ngrams, counts = sum_by_row(ngrams, counts)
        context_ids = np.cumsum(row_change_mask(*ngrams[:-1])) - 1
        probs = (counts - metadata.settings.discount) / np.bincount(
            context_ids, counts
        )[context_ids]
        if metadata.settings.min_count > 1:
            *ngrams, probs = _filter_rows(
                counts >= metadata.settings.min_count, *ngrams, probs
            )
        return build_trie(ngrams, probs)

    def write_and_query_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        shard_id = shard["shard"][0].as_py()
        shard = shard.drop_null()
        write_trie(build_shard_trie(shard["parcel"]), metadata.path(order, shard_id))
        trie = open_trie(metadata.path(order, shard_id))
        for _, (*ngrams, _, block_ids) in coalesce_payloads(
            shard.to_batches(), _SORTED_TOGETHER_BYTES
        ):
            *ngrams, block_ids = _filter_rows(
                block_ids != _NO_BLOCK, *ngrams, block_ids
            )
            sender_ids = np.full(
                len(block_ids), _sender_id(shard_id, is_direct=True), np.int32
            )
            yield block_router.deal(
                block_ids, *trie.look_up(ngrams), sender_ids, order=order
            )

    shard_ids = ngram_counts.sparkSession.range(
        metadata.route.n_shards, numPartitions=1
    ).toDF("shard")
    shards = ngram_counts.unionByName(shard_ids, allowMissingColumns=True).groupBy(
        "shard"
    )
    return stored(
        block_router.deliver(shards.applyInArrow(write_and_query_shard, _PARCELS)),
        "answers",
    )


def _score_blocks(
    blocks: DataFrame,
    metadata: TrieMetadata,
    block_router: ShardRouter,
    direct_responses: Sequence[DataFrame] = (),
) -> DataFrame:
    responses = [
        *direct_responses,
        *(
            _lookup_ngrams(blocks, metadata, block_router, order)
            for order in range(2, metadata.settings.order + 1)
        ),
    ]
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, responses).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: _interpolate(block, block_responses, metadata),
        _SCORES,
    )


def _lookup_ngrams(
    blocks: DataFrame, metadata: TrieMetadata, block_router: ShardRouter, order: int
) -> DataFrame:
    """Look up each block's non-direct n-grams in the tries for one order and route the results back to the block."""
    trie_router = metadata.route

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches):
            ngrams, counts = block.counted_grams(order)
            ngrams = _filter_rows(~metadata.is_direct(ngrams, counts), *ngrams)
            del counts
            yield trie_router.deal(
                trie_router.shard_of(*ngrams[:-1]),
                *ngrams,
                np.full(len(ngrams[0]), block_id),
                order=order,
            )

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, trie = None, None
        for trie_key, (*ngrams, block_ids) in coalesce_payloads(
            batches, _SORTED_TOGETHER_BYTES
        ):
            if trie_key != current_key:
                current_key = trie_key
                trie = open_trie(metadata.path(**trie_key))
            sender_ids = np.full(
                len(block_ids), _sender_id(trie_key["shard"], is_direct=False), np.int32
            )
            yield block_router.deal(
                block_ids, *trie.look_up(ngrams), sender_ids, order=trie_key["order"]
            )

    requests = trie_router.deliver(
        blocks.select("block", "content").mapInArrow(build_requests, _PARCELS)
    )
    return stored(
        block_router.deliver(
            side_by_side(requests).mapInArrow(handle_requests, _PARCELS)
        ),
        "answers",
    )


def _interpolate(
    row: pa.Table, responses: pa.Table, metadata: TrieMetadata
) -> pa.Table:
    """Score a block's documents by interpolating probabilities across n-gram orders.

    Each sender's responses arrive in request order, so they do not need to include the n-grams themselves.
    """
    block = Block.unpacked(row["content"][0])
    word_counts = metadata.words
    counts = word_counts.of(block.ids)
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    probs = ((counts + 1) / (word_counts.n_tokens + word_counts.n_words + 1))[
        block.tokens
    ]
    scores = {
        "doc_id": row["doc_ids"][0].values,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(
            (counts > 0)[block.tokens], doc_starts, dtype=np.int64
        ),
        "unigram_score": np.add.reduceat(np.log10(probs), doc_starts),
    }
    for ngrams, ngram_indices in block.grams(metadata.settings.order):
        if not len(ngrams[0]):
            break
        sender_ids = _sender_id(
            metadata.route.shard_of(*ngrams[:-1]),
            metadata.is_direct(ngrams, block.training_counts(ngram_indices)),
        )
        request_order = sort_order(sender_ids, stable=True)
        prob_codes, backoff_codes = (
            np.full(len(request_order) + 1, code, np.uint8)
            for code in (IMPOSSIBLE, CERTAIN)
        )
        *codes, sender_ids = unpack_all(
            responses["parcel"].filter(pc.equal(responses["order"], len(ngrams)))
        )
        prob_codes[request_order], backoff_codes[request_order] = np.take(
            codes, np.argsort(sender_ids, stable=True), axis=1
        )
        probs *= PROBABILITIES[backoff_codes[ngram_indices]]
        probs += PROBABILITIES[prob_codes[ngram_indices]]
    return pa.table(scores | {"score": np.add.reduceat(np.log10(probs), doc_starts)})


def _sender_id(
    shard: int | np.ndarray, is_direct: bool | np.ndarray
) -> int | np.ndarray:
    """Return a shard's sender id. Each shard has two: one for direct n-grams at fit time, one for later lookups."""
    return 2 * shard + is_direct


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        yield from zip(
            batch["block"].to_pylist(), map(Block.unpacked, batch["content"])
        )


def _filter_rows(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column[mask] for column in columns]
