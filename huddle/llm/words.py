"""Tokenization of text batches into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from huddle.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    uint64_windows,
    hash_rows,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
)

_BYTES = np.arange(256)
_NON_WHITESPACE = ~np.isin(_BYTES, list(string.whitespace.encode()))
_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
) | (_BYTES > 127)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Hashes:
    """A ragged array of hashes: those of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def of(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    def grams(self, *shifts: int) -> Hashes:
        """Hash the n-grams with words at relative positions ``shifts``: ``0, 1`` gives bigrams, ``0, 2`` skip-grams."""
        counts = np.maximum(self.lengths - shifts[-1], 0)
        n_windows = max(len(self.values) - shifts[-1], 0)
        window_hashes = hash_rows(
            *(self.values[shift : shift + n_windows] for shift in shifts)
        )
        return Hashes(
            window_hashes[ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    return _WordSpans.of(
        *to_byte_buffers(pc.ascii_lower(texts)), _NON_WHITESPACE
    ).whole()


def hash_normalized_words(texts: pa.Array) -> Hashes:
    """Hash each run of Unicode letters and digits, ignoring case and surrounding punctuation."""
    return _find_normalized_word_spans(texts).whole()


def hash_normalized_words_and_stems(
    texts: pa.Array, sizes: Sequence[int]
) -> tuple[Hashes, list[Hashes]]:
    """Return the result of ``hash_normalized_words``, plus word prefix hashes for each of ``sizes``.

    Sizes are in bytes, up to 8. Words shorter than a size are skipped for that size.
    """
    spans = _find_normalized_word_spans(texts)
    return spans.whole(), [spans.stems(size) for size in sizes]


def _find_normalized_word_spans(texts: pa.Array) -> _WordSpans:
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    return _WordSpans.of(_normalize_multibyte_chars(data), offsets, _ALPHANUMERIC)


def _normalize_multibyte_chars(data: np.ndarray) -> np.ndarray:
    """Normalize multibyte characters, preserving byte offsets and processing each distinct character only once."""
    starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    dict_encoded = pc.dictionary_encode(
        uint64_windows(data)[starts] & _LOW_BYTE_MASKS[widths]
    )
    distinct = dict_encoded.dictionary.to_numpy().view("S8")
    replacements = np.array(
        [_normalize_char(character) for character in distinct], "S4"
    ).view(np.uint8)
    normalized = data.copy()
    normalized[ranges(starts, widths)] = replacements[
        ranges(4 * dict_encoded.indices.to_numpy(), widths)
    ]
    return normalized


def _normalize_char(encoded: bytes) -> bytes:
    character = encoded.decode()
    if unicodedata.category(character)[0] not in "LMN":
        return b" " * len(encoded)
    casefolded = character.casefold().encode()
    return casefolded if len(casefolded) == len(encoded) else encoded


@dataclass(frozen=True)
class _WordSpans:
    """The byte spans of the words in a buffer of concatenated texts, which start at ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, word_byte_lookup: np.ndarray
    ) -> _WordSpans:
        is_word_byte = word_byte_lookup.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends - starts)

    def whole(self) -> Hashes:
        return Hashes(
            _hash_spans(self.data, self.starts, self.lengths),
            np.searchsorted(self.starts, self.offsets),
        )

    def stems(self, size: int) -> Hashes:
        starts = self.starts[self.lengths >= size]
        return Hashes(
            mix64(uint64_windows(self.data)[starts] & _LOW_BYTE_MASKS[size]),
            np.searchsorted(starts, self.offsets),
        )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte chunks. Most words fit in the first chunk."""
    windows = uint64_windows(data)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    idx = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * ranges(1, n_tail_chunks)
    tail_sums = segment_sums(
        hash_chunks(starts[idx] + offsets, lengths[idx] - offsets),
        lengths_to_offsets(n_tail_chunks),
    )
    hashes[long_spans] = mix64(hashes[long_spans] + tail_sums)
    return hashes
