"""Suffix array construction using the difference cover {1, 2} modulo 3.

Implements DC3 from Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (JACM 2006).
"""

from __future__ import annotations

import numpy as np

from huddle.llm.arrays import row_change_mask, uint64_windows, lexical_keys, sort_order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes of a sequence of positive integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    padded = np.append(symbols, np.zeros(3, np.int32))
    return _merge_remaining(padded, _sort_sample(padded))


def find_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions whose next ``length`` bytes also occur at an earlier start.

    ``length`` must be at least 8. Suffixes with a common prefix are adjacent in the suffix array, so only adjacent
    entries are compared.
    """
    suffixes = suffix_array(data.astype(np.int32) + 1)
    suffixes = suffixes[is_start[suffixes]]
    windows_u64 = uint64_windows(data)
    match_indices = np.arange(1, len(suffixes))
    for shift in (length - 8, *range(0, length - 8, 8)):
        match_indices = match_indices[
            windows_u64[suffixes[match_indices] + shift]
            == windows_u64[suffixes[match_indices - 1] + shift]
        ]
    run_starts = np.delete(np.arange(len(suffixes)), match_indices)
    is_duplicate = is_start.copy()
    is_duplicate[np.minimum.reduceat(suffixes, run_starts)] = False
    return is_duplicate


def _sort_sample(padded: np.ndarray) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on the triple ranks to break ties.

    The empty suffix is included when its position is 1 modulo 3, so that the first half ends with a unique rank.
    """
    size = len(padded) - 3
    sample_slices = slice(1, size + 1, 3), slice(2, size, 3)
    triples = lexical_keys(
        *(
            np.concatenate(
                [padded[shift:][sample_slice] for sample_slice in sample_slices]
            )
            for shift in range(3)
        )
    )
    order = sort_order(triples)
    is_new_triple = row_change_mask(triples[order])
    if not is_new_triple.all():
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.cumsum(is_new_triple, dtype=np.int32)
        del triples, order, is_new_triple
        order = suffix_array(ranks)
    return np.r_[sample_slices][order]


def _merge_remaining(padded: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample.

    Advancing a mod-0 and a mod-1 suffix by one position puts both in the sample, as does advancing a mod-0 and a
    mod-2 suffix by two. Each comparison therefore needs at most two symbols and a rank.
    """
    size = len(padded) - 3
    ranks = np.zeros(len(padded), np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    sample = sample[size % 3 == 1 :]

    def build_sort_keys(starts: np.ndarray, prefix_length: int) -> np.ndarray:
        return lexical_keys(
            *(padded[shift:][starts] for shift in range(prefix_length)),
            ranks[prefix_length:][starts],
        )

    remaining = 3 * sort_order(build_sort_keys(np.arange(0, size, 3), 1))
    positions = np.arange(len(remaining))
    is_mod1 = sample - sample // 3 * 3 == 1
    for prefix_length, subset in (1, np.compress(is_mod1, sample)), (
        2,
        np.compress(~is_mod1, sample),
    ):
        keys = build_sort_keys(np.concatenate([subset, remaining]), prefix_length)
        positions += np.searchsorted(keys[: len(subset)], keys[len(subset) :])
    merged = np.empty(size, np.int64)
    is_free = np.ones(size, bool)
    merged[positions], is_free[positions] = remaining, False
    merged[np.flatnonzero(is_free)] = sample
    return merged
