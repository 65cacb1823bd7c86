"""A BM25 inverted index that uses block-max WAND to retrieve all documents that meet a score threshold.

The search follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with a
fixed threshold in place of the k-th best score.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import inf
from operator import attrgetter

import numpy as np

from huddle.llm.arrays import row_change_mask, lengths_to_offsets, owners, ranges
from huddle.llm.words import Hashes

_K1, _B = 1.2, 0.75
_FILTER_BITS = 22
_ZONES = 32
_ZONE_STEPS = 250
_ROUNDING = 1e-9


@dataclass(frozen=True)
class Bm25Index:
    """Concatenated posting lists: the postings of term ``t`` start at ``offsets[t]`` and its blocks at ``blocks[t]``.

    A posting's weight is its BM25 score divided by the document's score against its own terms, so one threshold
    works for documents of any length. Documents are also range-partitioned into a few zones, which act as blocks
    shared by all posting lists. ``entries`` holds document ids, and the ``*ceilings`` fields hold upper bounds on
    the weights.
    """

    terms: np.ndarray
    may_be_term: np.ndarray
    ceilings: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray
    block_ceilings: np.ndarray
    block_ends: np.ndarray
    zone_ceilings: np.ndarray

    @classmethod
    def of(cls, docs: Hashes, block_size: int = 32) -> Bm25Index:
        """Build an index from each document's term hashes, assigning sequential document ids from 0."""
        terms, token_term_ids = np.unique(docs.values, return_inverse=True)
        postings, tf = np.unique(
            token_term_ids * len(docs) + owners(docs.offsets), return_counts=True
        )
        term_ids, doc_ids = np.divmod(postings, len(docs))
        doc_freqs = np.bincount(term_ids, minlength=len(terms))
        idf = np.log1p((len(docs) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = docs.lengths[doc_ids] * len(docs) / len(docs.values)
        scores = (
            idf[term_ids]
            * tf
            * (_K1 + 1)
            / (tf + _K1 * (1 - _B + _B * relative_length))
        )
        weights = scores / np.bincount(doc_ids, scores)[doc_ids]

        offsets = lengths_to_offsets(doc_freqs)
        n_blocks = -(-doc_freqs // block_size)
        block_starts = np.repeat(offsets[:-1], n_blocks) + block_size * ranges(
            0, n_blocks
        )
        may_be_term = np.zeros(1 << _FILTER_BITS, bool)
        may_be_term[terms >> 64 - _FILTER_BITS] = True
        zone_upper_bounds = np.zeros((len(terms), _ZONES), np.uint8)
        quantized_weights = (weights * _ZONE_STEPS + 1).astype(np.uint8)
        np.maximum.at(
            zone_upper_bounds,
            (term_ids, doc_ids * _ZONES // len(docs)),
            quantized_weights,
        )
        return cls(
            terms=terms,
            may_be_term=may_be_term,
            ceilings=np.maximum.reduceat(weights, offsets[:-1]) + _ROUNDING,
            offsets=offsets,
            entries=doc_ids,
            weights=weights,
            blocks=lengths_to_offsets(n_blocks),
            block_ceilings=np.maximum.reduceat(weights, block_starts) + _ROUNDING,
            block_ends=np.maximum.reduceat(doc_ids, block_starts),
            zone_ceilings=zone_upper_bounds,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the index, and their term ids."""
        candidates = np.flatnonzero(
            self.may_be_term[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[candidates]), len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == hashes[candidates]
        return candidates[is_match], term_ids[is_match]

    def scores(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all documents that contain any of ``terms``, which must be distinct."""
        postings = ranges(
            self.offsets[terms], self.offsets[terms + 1] - self.offsets[terms]
        )
        doc_ids, inverse = np.unique(self.entries[postings], return_inverse=True)
        return doc_ids, np.bincount(inverse, self.weights[postings])

    def search_many(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the query id, document id and score of every hit, given parallel arrays of query and term ids.

        Most queries have no pivot, either globally or within any zone. Both checks are vectorized across all queries.
        """
        pairs = np.sort(queries * len(self.terms) + terms)
        queries, terms = np.divmod(pairs[row_change_mask(pairs)], len(self.terms))
        has_pivot = (np.bincount(queries, self.ceilings[terms]) >= threshold)[queries]
        queries = queries[has_pivot]
        terms = terms[has_pivot]
        offsets = lengths_to_offsets(np.bincount(queries))
        query_starts = np.flatnonzero(row_change_mask(queries))
        zone_upper_bounds = np.add.reduceat(
            self.zone_ceilings[terms], query_starts, dtype=np.int32
        )
        for query in queries[
            query_starts[zone_upper_bounds.max(axis=1) >= threshold * _ZONE_STEPS]
        ].tolist():
            for doc_id, score in self.search(
                terms[offsets[query] : offsets[query + 1]].tolist(), threshold
            ):
                yield query, doc_id, score

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield the id and score of every document that scores at least ``threshold``. ``terms`` must be distinct."""
        cursors = [_Cursor(self, term) for term in terms]
        while True:
            cursors.sort(key=attrgetter("entry"))
            pivot_idx = bisect_left(
                list(accumulate(cursor.ceiling for cursor in cursors)), threshold
            )
            if pivot_idx == len(cursors) or (pivot := cursors[pivot_idx].entry) == inf:
                return
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            upper_bounds, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in active)
            )
            if sum(upper_bounds) < threshold:
                target = min(
                    min(block_ends) + 1,
                    cursors[len(active)].entry if len(active) < len(cursors) else inf,
                )
            elif active[0].entry < pivot:
                target = pivot
            else:
                if (score := sum(cursor.weight() for cursor in active)) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active:
                cursor.seek(target)


class _Cursor:
    """A cursor over one posting list. ``entry`` is the current document id, or infinity once exhausted."""

    def __init__(self, index: Bm25Index, term: int):
        postings = slice(*index.offsets[term : term + 2])
        blocks = slice(*index.blocks[term : term + 2])
        self._entries = index.entries.data[postings]
        self._weights = index.weights.data[postings]
        self._block_ends = index.block_ends.data[blocks]
        self._block_ceilings = index.block_ceilings.data[blocks]
        self._at = 0
        self.entry = self._entries[0]
        self.ceiling = index.ceilings.data[term]

    def weight(self) -> float:
        return self._weights[self._at]

    def block_of(self, doc_id: int) -> tuple[float, float]:
        """Return the max weight and last document id of the block covering ``doc_id``, without moving the cursor."""
        block = bisect_left(self._block_ends, doc_id)
        return (
            (self._block_ceilings[block], self._block_ends[block])
            if block < len(self._block_ends)
            else (0.0, inf)
        )

    def seek(self, doc_id: float) -> None:
        self._at = bisect_left(self._entries, doc_id, self._at)
        self.entry = self._entries[self._at] if self._at < len(self._entries) else inf
