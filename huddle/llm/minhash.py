"""Shingle sets and their circulant MinHash signatures.

Based on Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (ICML 2022).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from huddle.llm.arrays import (
    row_change_mask,
    hash_rows,
    mix64,
    lengths_to_offsets,
    owners,
    segment_sums,
)
from huddle.llm.words import Hashes, hash_whitespace_tokens

_FIRST_FACTOR = np.uint32(0x7FEB352D)
_SECOND_FACTOR = np.uint32(0x846CA68B)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces one shingle, and an empty text produces none.
    """
    words = hash_whitespace_tokens(texts)
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    if pad_lengths.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        words = Hashes(padded, lengths_to_offsets(words.lengths + pad_lengths))
    shingles = words.grams(*range(shingle_size))
    for text_index in range(len(shingles)):
        shingles.of(text_index).sort()
    is_first = row_change_mask(shingles.values, owners(shingles.offsets))
    return Hashes(
        shingles.values[is_first],
        lengths_to_offsets(segment_sums(is_first, shingles.offsets)),
    )


def signatures(shingles: Hashes, n_hashes: int) -> np.ndarray:
    """Compute the MinHash signature matrix (``n_hashes`` rows, one column per set) using only two permutations.

    The first permutation mixes the shingle hashes, whose upper bits are then used as positions modulo 2^32. Row ``k``
    is the minimum over those positions of the second permutation, circularly shifted by ``k``. That permutation is a
    multiply-xorshift-multiply, so each shift only requires a subtraction from its first product.
    """
    is_nonempty = shingles.lengths > 0
    starts = shingles.offsets[:-1][is_nonempty]
    products = (mix64(shingles.values) >> 32).astype(np.uint32) * _FIRST_FACTOR
    hashes = np.empty_like(products)
    signature_matrix = np.zeros((n_hashes, len(shingles)), np.uint64)
    for signature_row in signature_matrix:
        np.right_shift(products, 15, out=hashes)
        hashes ^= products
        hashes *= _SECOND_FACTOR
        signature_row[is_nonempty] = np.minimum.reduceat(hashes, starts)
        products -= _FIRST_FACTOR
    return signature_matrix


def band_keys(shingles: Hashes, bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per set and band by hashing the band index with its ``rows`` signature values."""
    banded_signatures = signatures(shingles, bands * rows).reshape(bands, rows, -1)
    band_ids = np.repeat(np.arange(bands), len(shingles))
    keys = hash_rows(
        mix64(band_ids),
        *(mix64(banded_signatures[:, row].ravel()) for row in range(rows)),
    )
    return keys.view(np.int64).reshape(bands, -1).T
