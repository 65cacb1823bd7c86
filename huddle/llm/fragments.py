"""Split text into fragments: runs of consecutive suffixes that belong to the same suffix array shard.

A suffix's window is its first ``length`` bytes, and its anchor is the window's minimizer: the minimum hash of the
short n-grams in it. Equal windows have equal anchors, so suffixes with different anchors never need to be compared.
Consecutive suffixes usually share an anchor, so they are shuffled together as a single span of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from huddle.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffers,
    row_change_mask,
    uint64_windows,
    hash_rows,
    mix64,
    lengths_to_offsets,
    ranges,
)

_SLICE_WINDOWS = 1 << 14


class Fragments(NamedTuple):
    """A table of fragments. A ``periodic`` fragment contains its anchor twice, so it may have duplicate windows."""

    texts: pa.Array
    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    periodic: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return pc.binary_length(self.texts).to_numpy()

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(*(column.take(rows) for column in self))

    def in_corpus_order(self) -> Fragments:
        return self.take(np.lexsort((self.starts, self.doc_ids)))

    def firsts_and_copies(self) -> tuple[Fragments, Fragments]:
        """Split into the first occurrence of each text and its duplicates. Fragments must be in corpus order."""
        text_codes = pc.dictionary_encode(self.texts).indices.to_numpy()
        is_first = row_change_mask(np.maximum.accumulate(text_codes))
        return self.take(np.flatnonzero(is_first)), self.take(np.flatnonzero(~is_first))

    def single_windows(self, length: int) -> Fragments:
        """Explode into one fragment per window, using the hash of the full window as its anchor."""
        data, offsets = to_byte_buffers(self.texts)
        window_counts = self.sizes - length + 1
        positions = ranges(offsets[:-1], window_counts)
        windows_u64 = uint64_windows(data)
        anchors = hash_rows(
            *(
                mix64(windows_u64[positions + shift])
                for shift in (length - 8, *range(0, length - 8, 8))
            )
        )
        locations = np.repeat(self.doc_ids, window_counts), ranges(
            self.starts, window_counts
        )
        windows = extract_byte_ranges(data, positions, np.full(len(positions), length))
        return Fragments(
            windows,
            anchors.view(np.int64),
            *locations,
            periodic=np.zeros(len(positions), bool),
        )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into an Arrow array."""
    views = pa.LargeListViewArray.from_arrays(starts, sizes, data)
    return to_binary_array(views.flatten().to_numpy(), lengths_to_offsets(sizes))


def find_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into fragments.

    Returns arrays of text index, start offset within the text, window count, anchor and periodic flag. The data is
    processed in slices that fit the CPU cache. Fragments also end at slice boundaries, which bounds their size.
    """
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    slice_results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    n_windows = max(len(data) - length + 1, 0)
    for slice_start in range(0, n_windows, _SLICE_WINDOWS):
        first_hashes, min_hashes = _gram_minima(
            data[slice_start : slice_start + _SLICE_WINDOWS + length - 1], length
        )
        is_start = (
            row_change_mask(min_hashes)
            | is_boundary[slice_start : slice_start + len(min_hashes)]
        )
        starts = np.flatnonzero(is_start)
        periodic = np.zeros(len(starts), bool)
        repeated_anchor_positions = np.flatnonzero(
            (first_hashes == min_hashes)[:-1] & ~is_start[1:]
        )
        periodic[
            np.searchsorted(starts, repeated_anchor_positions, side="right") - 1
        ] = True
        slice_results.append((slice_start + starts, min_hashes[starts], periodic))
    starts, anchors, periodic = map(np.concatenate, zip(*slice_results))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    columns = (
        text_indices,
        starts - offsets[text_indices],
        np.diff(starts, append=n_windows),
        anchors.view(np.int64),
        periodic,
    )
    return tuple(column[starts < start_limits[text_indices]] for column in columns)


def _gram_minima(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and minimum n-gram hash of each window. Hashes and sliding minima are computed by doubling."""
    hashes = mix64(uint64_windows(data)[:-7])
    ngram_size = 8
    while 6 * ngram_size <= length:
        hashes = (
            hashes[:-ngram_size] * (GOLDEN_GAMMA + np.uint64(ngram_size))
            + hashes[ngram_size:]
        )
        ngram_size = 2 * ngram_size
    min_hashes = hashes
    n_covered = 1
    ngrams_per_window = length - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return hashes[: len(min_hashes)], min_hashes
