"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_CACHE_SLICE_ROWS = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a permutation of the 64-bit integers in which every bit depends on every other."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of several 64-bit columns."""
    combined = columns[0].view(np.uint64) + np.uint64(len(columns))
    for column in columns[1:]:
        combined *= GOLDEN_GAMMA
        combined += column.view(np.uint64)
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of adjoining runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers. An empty run sums to 0."""
    totals = np.cumulative_sum(values, include_initial=True)
    return totals[offsets[1:]] - totals[offsets[:-1]]


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them. The first one does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def cache_slices(count: int) -> Iterator[slice]:
    """``count`` rows in slices so short that the intermediate results for one stay in the processor's cache.

    All but the last hold a multiple of 8 rows, so that their packed bits can be joined.
    """
    return (
        slice(start, start + _CACHE_SLICE_ROWS)
        for start in range(0, count, _CACHE_SLICE_ROWS)
    )


def sort_order(keys: np.ndarray, stable: bool = False) -> np.ndarray:
    """``argsort`` of non-negative integers. It is fastest if a key and its index fit in 63 bits."""
    bits = len(keys).bit_length()
    if _width(keys) + bits > 63:
        return np.argsort(keys, stable=stable)
    tagged = _pack_and_sort_rows([keys, _indices(keys)], bits)
    tagged &= (1 << bits) - 1
    return tagged


def sort_with_indices(
    keys: np.ndarray, stable: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and their ``sort_order``."""
    bits = len(keys).bit_length()
    if _width(keys) + bits > 63:
        order = np.argsort(keys, stable=stable)
        return keys[order], order
    tagged = _pack_and_sort_rows([keys, _indices(keys)], bits)
    order = tagged & (1 << bits) - 1
    tagged >>= bits
    return tagged, order


def lexical_order(*columns: np.ndarray) -> np.ndarray:
    """The order of rows of non-negative integers. Rows too wide for one key are sorted from their last columns on."""
    if sum(map(_width, columns)) <= 63:
        return sort_order(lexical_keys(*columns))
    order = lexical_order(*columns[1:])
    return order.take(sort_order(columns[0].take(order), stable=True))


def sum_by_row(
    columns: Sequence[np.ndarray], values: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative integers in ascending order, and the total value of each."""
    order = lexical_order(*columns)
    columns = [column.take(order) for column in columns]
    starts = np.flatnonzero(row_change_mask(*columns))
    return [column[starts] for column in columns], np.add.reduceat(
        values.take(order), starts, dtype=np.int64
    )


def count_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative integers in ascending order, and how often each occurs."""
    bits = max(map(_width, columns))
    if bits * len(columns) > 63:
        return sum_by_row(columns, np.ones(len(columns[0]), np.int8))
    rows = _pack_and_sort_rows(columns, bits)
    starts = np.flatnonzero(row_change_mask(rows))
    distinct = rows[starts]
    counts = np.diff(starts, append=len(rows))
    return [
        distinct >> bits * place & (1 << bits) - 1
        for place in reversed(range(len(columns)))
    ], counts


def _pack_and_sort_rows(columns: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Each row as one integer, with ``bits`` for every column after the first, in ascending order."""
    rows = np.empty(len(columns[0]), np.int64)
    for some in cache_slices(len(rows)):
        rows[some] = columns[0][some]
        for column in columns[1:]:
            rows[some] <<= bits
            rows[some] |= column[some]
    rows.sort()
    return rows


def _indices(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values), dtype=np.min_scalar_type(-len(values) - 1))


def _width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of non-negative integers in ascending order, and each key's place among them."""
    ordered, order = sort_with_indices(keys)
    is_new = row_change_mask(ordered)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], ranks


def lexical_keys(*columns: np.ndarray) -> np.ndarray:
    """One integer for each row of non-negative integers, such that the integers compare as the rows do."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >> 63:
            keys = dense_ranks(keys)[1].astype(np.int64)
        keys *= radix
        keys += column
    return keys


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array of strings or binaries without nulls, and the offsets of its values in them."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Adjoining runs of values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position in a byte array, the eight bytes from there as one integer, with zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the row at which they reach ``size`` bytes, however they came."""
    waiting, room = [], size
    release_memory()
    for batch in batches:
        filled = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 16)
        start = 0
        while (end := np.searchsorted(filled, filled[start] + room)) <= len(batch):
            full = (
                pa.concat_batches([*waiting, batch[start:end]])
                if waiting
                else batch[start:end]
            )
            waiting, room, start = [], size, end
            yield full
        if start < len(batch):
            waiting.append(batch[start:])
            room -= filled[-1] - filled[start]
    if waiting:
        yield pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would otherwise hold on to it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
