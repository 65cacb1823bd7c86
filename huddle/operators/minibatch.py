"""Mini-batch k-means (Sculley, 2010), whose cost per iteration is independent of the table size.

Uniform sampling would miss rare outliers that can account for most of the error, so batches use importance sampling
with inverse-probability weights (Bachem, Lucic and Krause, 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.draws import DEFAULT_SEED, uniform
from huddle.functions.geometry import to_vectors
from huddle.operators.blocks import BLOCK_VALUES, Block, PointBlocks
from huddle.operators.kmeans import Clustering
from huddle.operators.lloyd import FitState, StopRule
from huddle.operators.points import require_points
from huddle.operators.seeding import seeds_to_centroids, require_valid_k
from huddle.operators.summaries import (
    sample_by_distance,
    search_centroids,
    build_summary_for_k,
)
from huddle.operators.tallies import (
    ClusterAggregates,
    BlockTransform,
    tally,
    aggregate_single_model,
)

_BLOCKS_PER_POOL_TASK = 4
_POOL, _BATCHES = range(2)


@dataclass(frozen=True, eq=False)
class _ImportanceSampler:
    """Oversamples points that are far from the anchors (approximate centroids) or belong to a small anchor cluster."""

    anchors: np.ndarray
    found: ClusterAggregates
    seed: int

    @classmethod
    def measure(cls, blocks: PointBlocks, k: int, seed: int) -> _ImportanceSampler:
        initial_seeds = sample_by_distance(blocks, [], math.ceil(k / 2), seed)
        require_points(len(initial_seeds))
        anchors = seeds_to_centroids(
            initial_seeds + sample_by_distance(blocks, initial_seeds, k, seed)
        )
        return cls(anchors.vectors, aggregate_single_model(blocks, anchors), seed)

    def view(
        self,
        rows: int,
        stream_id: int,
        batch_index: int = 0,
        pool_rows: float = math.inf,
    ) -> BlockTransform:
        """Return a transform that samples about ``rows`` weighted points from all points or a pool of ``pool_rows``."""
        return partial(
            self._draw,
            rows=min(rows, pool_rows),
            pool_rows=pool_rows,
            stream=(self.seed, stream_id, batch_index),
        )

    def _draw(
        self, block: Block, rows: int, pool_rows: float, stream: tuple[int, ...]
    ) -> Block:
        positions, distances = block.locate(self.anchors)
        sizes = np.maximum(self.found.n, 1)
        importance = (
            1 / sizes.sum()
            + 1 / (len(sizes) * sizes[positions])
            + distances / (self.found.sse.sum() or 1)
        ) / 3
        inclusion_probs = np.minimum(1, rows * importance)
        is_sampled = (
            uniform(block.ids, *stream) * np.minimum(1, pool_rows * importance)
            < inclusion_probs
        )
        return Block(block.points, block.ids, 1 / inclusion_probs).take(
            np.flatnonzero(is_sampled)
        )


def fit_minibatch(
    points: DataFrame,
    width: int,
    k: int,
    id_col: str,
    *,
    batch_rows: int = 8192,
    batches: int = 6,
    tries: int = 3,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Fit k centroids on random mini-batches, then evaluate them exactly on the full dataset.

    Makes five full passes: three to compute importance scores, one to sample the pool that the batches come from, and
    one to evaluate. Runs k-means|| on the whole pool to get ``tries`` initializations, trains them all on the same
    batches, and returns the model with the lowest error.
    """
    require_valid_k(k, width)
    stop = StopRule(max_iterations=batches)
    pool_rows = batch_rows * batches
    num_partitions = math.ceil(
        pool_rows * width / (_BLOCKS_PER_POOL_TASK * BLOCK_VALUES)
    )
    with PointBlocks(points, width, id_col=id_col) as blocks:
        sampler = _ImportanceSampler.measure(blocks, k, seed)
        pool_df = _blocks_to_weighted_rows(
            blocks, sampler.view(pool_rows, _POOL)
        ).repartition(num_partitions, "id")
        with PointBlocks(pool_df, width, id_col="id", weight_col="weight") as pool:
            initial_centroids = _init_candidate_centroids(pool, k, tries, seed)
            fits = _learn(
                pool,
                initial_centroids,
                [
                    sampler.view(batch_rows, _BATCHES, i, pool_rows)
                    for i in range(batches)
                ],
            )
        aggregates = tally(
            blocks, {run_id: fit.centroids for run_id, fit in fits.items()}
        )
    best_run = Clustering(points.sparkSession, fits, aggregates, stop).best()
    return Clustering(
        points.sparkSession, {k: fits[best_run]}, {k: aggregates[best_run]}, stop
    )


def _blocks_to_weighted_rows(
    blocks: PointBlocks, transform: BlockTransform
) -> DataFrame:
    def unpack_blocks(task_blocks: Iterator[Block]) -> Iterator[list]:
        for block in map(transform, task_blocks):
            yield [block.ids, to_vectors(block.points), block.weights]

    return blocks.to_rows(
        unpack_blocks, "id long, features array<double>, weight double"
    )


def _init_candidate_centroids(
    pool: PointBlocks, k: int, num_runs: int, seed: int
) -> list[Centroids]:
    summary = build_summary_for_k(pool, k, seed)
    return [
        Centroids.of(
            search_centroids(summary.means.T, summary.n, k, seed + i, restarts=1)
        )
        for i in range(num_runs)
    ]


def _learn(
    pool: PointBlocks, initial_centroids: list[Centroids], batches: list[BlockTransform]
) -> dict[int, FitState]:
    """After each batch, update every centroid to the weighted mean of all points assigned to it so far."""
    fits = {
        run_id: FitState.starting_at(centroids)
        for run_id, centroids in enumerate(initial_centroids)
    }
    cumulative_weights = np.zeros((len(initial_centroids), len(initial_centroids[0])))
    for batch in batches:
        models = {run_id: fit.centroids for run_id, fit in fits.items()}
        for run_id, stats in tally(
            pool, models, with_sse=False, views=dict.fromkeys(models, batch)
        ).items():
            fits[run_id] = fits[run_id].advance(
                stats, stats.means(models[run_id], prior=cumulative_weights[run_id])
            )
            cumulative_weights[run_id] += stats.weight
    return fits
