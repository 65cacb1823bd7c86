"""Trimmed k-means (Cuesta-Albertos, Gordaliza and Matrán, 1997), with an exact threshold and no global sort.

The threshold is found by radix select on the key (squared distance, id), read as eight 16-bit digits. Each pass builds
a histogram of the next digit over the border points, those matching the current prefix, until few remain. This takes
one pass for millions of points and two for trillions, unless very many distances are tied.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.geometry import sums_by_position, to_matrix, to_vectors
from huddle.functions.vectors import vector_sum
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.lloyd import FitState, StopRule
from huddle.operators.points import require_points
from huddle.operators.tallies import ClusterAggregates
from huddle.runtime import create_local_dataframe

MAX_BORDER_VALUES = 200_000

_DIGITS = 8
_DIGIT_VALUES = 1 << 16
_KEPT, _BORDER, _TRIMMED = range(3)


class _TrimThreshold(NamedTuple):
    """A cutoff that keeps points whose key prefix is below ``prefix``, plus the first ``keep`` that match it."""

    prefix: tuple[int, ...]
    keep: int


def fit_trimmed(
    points_df: DataFrame,
    initial_centroids: Centroids,
    id_col: str,
    stop: StopRule = StopRule(),
    percent: int = 1,
    max_border_values: int = MAX_BORDER_VALUES,
) -> DataFrame:
    """Fit k-means while excluding exactly the farthest ``percent`` of the points, reselected in each iteration.

    Distance ties are broken by trimming the highest ids first; ids must be unique. Returns one row per ``cluster_id``
    with its ``centroid``, the ``n`` and ``sse`` of its untrimmed members, ``n_trimmed``, and the iteration count
    ``rounds``.
    """
    if not 0 <= percent < 100:
        raise ValueError(f"percent must be at least 0 and below 100, not {percent}")
    max_border_points = max(1, max_border_values // initial_centroids.width)
    state = FitState.starting_at(initial_centroids)
    with PointBlocks(points_df, initial_centroids.width, id_col=id_col) as blocks:
        while True:
            threshold = _find_trim_threshold(
                blocks, state.centroids.vectors, percent, max_border_points
            )
            aggregates, trimmed_counts = _aggregate_with_trimming(
                blocks, state.centroids.vectors, threshold
            )
            if stop.finished(state):
                break
            state = state.advance(aggregates, aggregates.means(state.centroids))
    rows = zip(
        initial_centroids.ids,
        state.centroids.vectors,
        aggregates.n,
        aggregates.sse,
        trimmed_counts,
        repeat(len(state.steps)),
    )
    schema = "cluster_id bigint, centroid array<double>, n bigint, sse double, n_trimmed bigint, rounds int"
    return create_local_dataframe(points_df.sparkSession, rows, schema)


def _key_digit(distances: np.ndarray, ids: np.ndarray, digit_index: int) -> np.ndarray:
    """Extract one 16-bit digit of each point's sort key.

    Non-negative doubles sort in the same order as their bit patterns, as do integers with the sign bit flipped.
    """
    word = (
        distances.view(np.uint64)
        if digit_index < _DIGITS // 2
        else ids.view(np.uint64) ^ np.uint64(1 << 63)
    )
    return (word >> (48 - 16 * (digit_index % 4))).astype(np.uint16)


def _sides(
    distances: np.ndarray, ids: np.ndarray, prefix: tuple[int, ...]
) -> np.ndarray:
    """Classify each point as kept, border or trimmed: its key prefix is below, equal to or above ``prefix``."""
    sides = np.full(len(ids), _BORDER, np.int8)
    for digit_index, prefix_digit in enumerate(prefix):
        digits = _key_digit(distances, ids, digit_index)
        on_border = sides == _BORDER
        sides -= on_border & (digits < prefix_digit)
        sides += on_border & (digits > prefix_digit)
    return sides


def _count_next_digits(
    blocks: PointBlocks, centroids: np.ndarray, prefix: tuple[int, ...]
) -> np.ndarray:
    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        _, distances = block.locate(centroids)
        on_border = _sides(distances, block.ids, prefix) == _BORDER
        totals[0] += np.bincount(
            _key_digit(distances, block.ids, len(prefix))[on_border],
            minlength=_DIGIT_VALUES,
        )

    return blocks.add_up(accumulate_block, [(_DIGIT_VALUES,)])[0].astype(np.int64)


def _find_trim_threshold(
    blocks: PointBlocks, centroids: np.ndarray, percent: int, max_border_points: int
) -> _TrimThreshold:
    counts = _count_next_digits(blocks, centroids, ())
    total = int(counts.sum())
    require_points(total)
    threshold = _TrimThreshold((), total - total * percent // 100)
    while True:
        digit = int(np.searchsorted(counts.cumsum(), threshold.keep))
        threshold = _TrimThreshold(
            (*threshold.prefix, digit), threshold.keep - int(counts[:digit].sum())
        )
        if counts[digit] <= max_border_points:
            return threshold
        if len(threshold.prefix) == _DIGITS:
            raise ValueError("the point ids are not unique")
        counts = _count_next_digits(blocks, centroids, threshold.prefix)


def _aggregate_with_trimming(
    blocks: PointBlocks, centroids: np.ndarray, threshold: _TrimThreshold
) -> tuple[ClusterAggregates, np.ndarray]:
    """Return the aggregates of the kept points and the trimmed count per cluster.

    The driver collects rows of statistics (count, SSE, coordinate sums): one per cluster for points below the
    threshold prefix, one per cluster for points above it, and one for each border point.
    """
    k, num_stats = len(centroids), 2 + blocks.width

    def aggregate_partition(partition_blocks: Iterator[Block]) -> Iterator[list]:
        totals = np.zeros((3, k, num_stats))
        for block in partition_blocks:
            assignments, distances = block.locate(centroids)
            sides = _sides(distances, block.ids, threshold.prefix).astype(np.int64)
            stats = [np.ones(block.size), distances, *block.points]
            totals += sums_by_position(stats, sides * k + assignments, 3 * k).reshape(
                totals.shape
            )
            border_rows = np.flatnonzero(sides == _BORDER)
            yield [
                sides[border_rows],
                assignments[border_rows],
                block.ids[border_rows],
                to_vectors(np.array([stat[border_rows] for stat in stats])),
            ]
        for side in (_KEPT, _TRIMMED):
            yield [
                np.full(k, side),
                np.arange(k),
                np.zeros(k, np.int64),
                to_vectors(totals[side].T),
            ]

    arrow_table = (
        blocks.to_rows(
            aggregate_partition,
            "side long, position long, id long, figures array<double>",
        )
        .groupBy("side", "position", "id")
        .agg(vector_sum("figures", num_stats).alias("figures"))
        .toArrow()
    )
    sides, assignments, ids = (
        arrow_table[name].to_numpy() for name in ("side", "position", "id")
    )
    stats = to_matrix(arrow_table["figures"].combine_chunks(), num_stats)
    kept_rows, trimmed_rows = np.split(
        np.lexsort((ids, stats[1], sides)), [k + threshold.keep]
    )
    totals = sums_by_position(stats[:, kept_rows], assignments[kept_rows], k)
    aggregates = ClusterAggregates(
        n=totals[:, 0].astype(np.int64),
        weight=totals[:, 0],
        sums=totals[:, 2:],
        sse=totals[:, 1],
    )
    return aggregates, np.bincount(
        assignments[trimmed_rows], stats[0, trimmed_rows], k
    ).astype(np.int64)
