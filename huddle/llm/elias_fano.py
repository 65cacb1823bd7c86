"""Elias-Fano encoding of sorted integers, with vectorized search directly on the encoded data."""

from __future__ import annotations

import numpy as np

from huddle.llm.arrays import cache_slices

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing integers as bytes, using about ``2 + log2(max / count)`` bits per value.

    The low bits are packed contiguously. The high bits are stored in a bit vector: value ``i`` sets bit ``high + i``.
    """
    max_value = int(values[-1]) if len(values) else 0
    width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    low_bits = []
    high_bits = np.zeros((max_value >> width) + len(values) + 1, bool)
    for chunk in cache_slices(len(values)):
        value_bytes = values[chunk].astype("<i8").view(np.uint8).reshape(-1, 8)
        if width:
            low_bits.append(
                np.packbits(
                    np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
                    bitorder="little",
                )
            )
        high_bits[chunk.start :][
            (values[chunk] >> width) + np.arange(len(value_bytes))
        ] = True
    header = np.array([len(values), width], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *low_bits, np.zeros(8, np.uint8), np.packbits(high_bits)]
    )


class EliasFano:
    """A view over the output of ``encode``, which may be memory-mapped. Only the select tables are built in memory."""

    def __init__(self, data: np.ndarray):
        self._count, self._width = np.frombuffer(data, "<i8", 2).tolist()
        n_low_bytes = -(-self._count * self._width // 8)
        self._lows = np.ndarray(
            n_low_bytes + 1, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        high_bits = np.unpackbits(data[_HEADER_BYTES + n_low_bytes + 8 :]).view(bool)
        position_dtype = np.min_scalar_type(-len(high_bits) - 1)
        self._ones = np.flatnonzero(high_bits).astype(position_dtype)
        self._zeros = np.append(-1, np.flatnonzero(~high_bits)).astype(position_dtype)

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._ones[indices] - indices) << self._width | self._low(indices)

    def successor(
        self, values: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the index of the first element >= each non-negative value, or ``len(self)`` if there is none.

        Elements with the same high bits form a bucket delimited by two zeros, which is binary searched by low bits.
        ``within`` clips each result to a lower and an upper index, and skips searching outside those bounds.
        """
        high_bits = np.minimum(values >> self._width, len(self._zeros) - 2)
        low_bits = values - (high_bits << self._width)
        starts, ends = (
            self._zeros[high_bits] + 1 - high_bits,
            self._zeros[high_bits + 1] - high_bits,
        )
        if within:
            starts, ends = (
                np.minimum(np.maximum(bound, within[0]), within[1])
                for bound in (starts, ends)
            )
        active = np.flatnonzero(starts < ends)
        while len(active):
            start, end = starts[active], ends[active]
            middle = (start + end) >> 1
            is_below = self._low(middle) < low_bits[active]
            starts[active] = start = start + is_below * (middle + 1 - start)
            ends[active] = end = middle + is_below * (end - middle)
            active = np.compress(start < end, active)
        return starts

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )
