"""Compact weighted summaries of large point sets, used for seeding and approximate fits.

Sampling follows k-means|| (Bahmani et al., 2012). The summary size is bounded in advance,
so the centroid search can run on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.draws import DEFAULT_SEED, uniform
from huddle.functions.geometry import (
    pairwise_squared_distances,
    locate,
    nearest,
    sums_by_position,
)
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.extremes import top_points
from huddle.operators.kmeans import Clustering, fit_sweep_on_blocks
from huddle.operators.lloyd import StopRule
from huddle.operators.points import require_points
from huddle.operators.seeding import Seed, seeds_to_centroids
from huddle.runtime import create_local_dataframe

_SAMPLING_PASSES = 5
_CELLS_PER_CLUSTER = 15
_MIN_SWEEP_CELLS = 300
_RESTARTS = 6


class MicroClusters(NamedTuple):
    """The count (or weight), mean and per-coordinate standard deviation of the points nearest each anchor."""

    anchors: list[Seed]
    n: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def sample_by_distance(
    blocks: PointBlocks, anchors: list[Seed], count: int, seed: int
) -> list[Seed]:
    """Sample up to ``count`` new vectors, weighted by squared distance to the nearest anchor, if there is one.

    Dividing each weight by an exponential variate and taking the top scores avoids normalization, so one pass suffices.
    """
    centroids = seeds_to_centroids(anchors).vectors if anchors else None
    stream = (seed, len(anchors))

    def compute_sampling_scores(block: Block) -> np.ndarray:
        weights = 1.0 if centroids is None else block.locate(centroids)[1]
        return block.weigh(weights) / -np.log(uniform(block.ids, *stream))

    return [
        candidate
        for candidate in top_points(blocks, compute_sampling_scores, count)
        if candidate.score > 0
    ]


def build_micro_clusters(
    blocks: PointBlocks, size: int, seed: int = DEFAULT_SEED
) -> MicroClusters:
    """Group the points into at most ``size`` micro-clusters around anchors sampled to favour poorly covered regions.

    An extreme outlier almost always gets its own micro-cluster. Fewer than ``size`` are returned only if the data
    has fewer distinct vectors.
    """
    anchors: list[Seed] = []
    for remaining_passes in range(_SAMPLING_PASSES, 0, -1):
        sample_size = math.ceil((size - len(anchors)) / remaining_passes)
        samples = sample_by_distance(blocks, anchors, sample_size, seed)
        anchors += samples
        if len(samples) < sample_size or len(anchors) == size:
            break
    require_points(len(anchors))
    centres = seeds_to_centroids(anchors).vectors

    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        assignments = block.nearest(centres)
        offsets = block.points - centres.T.take(assignments, axis=1)
        moments = [
            block.weigh(values)
            for values in (np.ones(block.size), *offsets, *np.square(offsets))
        ]
        totals[0] += sums_by_position(moments, assignments, len(centres))

    (totals,) = blocks.add_up(accumulate_block, [(len(centres), 1 + 2 * blocks.width)])
    mean_offsets, mean_squares = np.hsplit(
        totals[:, 1:] / np.maximum(totals[:, :1], 1), 2
    )
    std_devs = np.sqrt(np.maximum(mean_squares - np.square(mean_offsets), 0))
    return MicroClusters(anchors, totals[:, 0], centres + mean_offsets, std_devs)


def build_coreset(
    points_df: DataFrame,
    width: int,
    id_col: str,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return at most ``size`` distinct ``features`` with a ``weight``, approximately preserving a model's SSE.

    Each micro-cluster becomes two points, one standard deviation either side of its mean. These preserve its count,
    mean and variance, so its SSE is exact under any model that does not split it across clusters.
    """
    if size < 2:
        raise ValueError(f"a summary needs room for at least 2 points, not {size}")
    with PointBlocks(points_df, width, id_col=id_col) as blocks:
        summary = build_micro_clusters(blocks, size // 2, seed)
    pairs = np.concatenate(
        [summary.means - summary.deviations, summary.means + summary.deviations]
    )
    vectors, inverse_indices = np.unique(pairs, axis=0, return_inverse=True)
    weights = np.bincount(inverse_indices, np.tile(summary.n / 2, 2))
    rows = [(vector, weight) for vector, weight in zip(vectors, weights) if weight > 0]
    return create_local_dataframe(
        points_df.sparkSession, rows, "features array<double>, weight double"
    )


def select_representative_seeds(
    blocks: PointBlocks, k: int, seed: int = DEFAULT_SEED
) -> list[Seed]:
    """Select k input points with distinct vectors that lie near the centroids fitted on a summary."""
    summary = build_micro_clusters(blocks, _CELLS_PER_CLUSTER * k, seed)
    if len(summary.anchors) < k:
        raise ValueError(
            f"k={k} is more than the {len(summary.anchors)} distinct points"
        )
    centroids = search_centroids(summary.means.T, summary.n, k, seed)
    selected_indices = []
    for distances in pairwise_squared_distances(
        seeds_to_centroids(summary.anchors).vectors.T, centroids
    ):
        selected_indices.append(
            next(
                index
                for index in distances.argsort(stable=True)
                if index not in selected_indices
            )
        )
    return [summary.anchors[index] for index in selected_indices]


def approximate_sweep(
    blocks: PointBlocks,
    ks: Sequence[int],
    hints: Mapping[int, Centroids] | None = None,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Fit an approximate model for every k in eight passes, with exact cluster sizes and SSE.

    Models are fitted on a summary, with any ``hints`` as extra warm starts, then refined by one full-data iteration.
    """
    return fit_sweep_on_blocks(
        blocks,
        init_centroids_from_summary(blocks, ks, hints, seed),
        StopRule(max_iterations=1),
    )


def init_centroids_from_summary(
    blocks: PointBlocks,
    ks: Sequence[int],
    hints: Mapping[int, Centroids] | None = None,
    seed: int = DEFAULT_SEED,
) -> dict[int, Centroids]:
    """Return the best centroids found for each k on one shared summary of the points."""
    summary = build_summary_for_k(blocks, max(ks), seed)
    return {
        k: Centroids.of(
            search_centroids(summary.means.T, summary.n, k, seed, (hints or {}).get(k))
        )
        for k in ks
    }


def build_summary_for_k(
    blocks: PointBlocks, k: int, seed: int = DEFAULT_SEED
) -> MicroClusters:
    """Build a summary with enough micro-clusters to fit up to k centroids."""
    return build_micro_clusters(
        blocks, max(_MIN_SWEEP_CELLS, _CELLS_PER_CLUSTER * k), seed
    )


def search_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    hint: Centroids | None = None,
    restarts: int = _RESTARTS,
) -> np.ndarray:
    """Return the k centroids with the lowest SSE across restarts, for a summary or sample as a width x n matrix."""
    points = np.ascontiguousarray(points)
    rng = np.random.default_rng([seed % 2**64, k])
    inits = [_init_greedy_kmeans_pp(points, weights, k, rng) for _ in range(restarts)]
    if hint is not None and len(hint) == k:
        inits.append(hint.vectors)
    return min(
        (_run_local_lloyd(points, weights, init) for init in inits),
        key=lambda c: weights @ locate(points, c)[1],
    )


def _init_greedy_kmeans_pp(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample candidates by squared error and add the one that reduces SSE most."""
    selected_indices = []
    min_distances = np.full(len(weights), np.inf)
    for _ in range(k):
        sampling_weights = weights * min_distances if selected_indices else weights
        candidates = np.argsort(
            sampling_weights / np.log(rng.random(len(sampling_weights)))
        )[:8]
        candidate_distances = np.minimum(
            min_distances, pairwise_squared_distances(points, points.T[candidates])
        )
        best_index = (candidate_distances @ weights).argmin()
        selected_indices.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
    return points.T[selected_indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until the centroids repeat, at a fixed point or in a cycle caused by rounding."""
    seen = set()
    while (state_hash := hash(centroids.tobytes())) not in seen:
        seen.add(state_hash)
        totals = sums_by_position(
            [weights, *(points * weights)], nearest(points, centroids), len(centroids)
        )
        centroids = np.divide(
            totals[:, 1:], totals[:, :1], out=centroids.copy(), where=totals[:, :1] > 0
        )
    return centroids
