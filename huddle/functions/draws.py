"""Deterministic random sampling keyed by row id, so results are stable across retries, reruns and repartitioning."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_POISSON_BITS = 13


def random_sort_key(id_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom sort key: the MD5 digest of ``<seed>:<id>``, which any engine can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def uniform(ids: np.ndarray, *stream: int) -> np.ndarray:
    """Return one uniform sample in the open interval (0, 1) per id. Each ``stream`` gives independent samples."""
    return (_random_bits(ids, stream, 52) + 0.5) * 2.0**-52


def poisson_weights(ids: np.ndarray, *stream: int) -> np.ndarray:
    """Return a bootstrap weight for each id: a Poisson count with mean 1, as a float."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    quantiles = np.arange(12.0).repeat(
        np.diff(np.rint(cdf * 2**_POISSON_BITS).astype(int), prepend=0)
    )
    return quantiles.take(_random_bits(ids, stream, _POISSON_BITS))


def _random_bits(ids: np.ndarray, stream: tuple[int, ...], n_bits: int) -> np.ndarray:
    # The constants and shifts come from the SplitMix64 generator (Steele, Lea and Flood, 2014).
    bits = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits += np.random.SeedSequence(
        [len(stream), *(part % 2**64 for part in stream)]
    ).generate_state(1, np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits >>= 64 - n_bits
    return bits.view(np.int64)
