"""Top-N point selection by a score, such as distance to the nearest centroid, and farthest-first seeding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.geometry import pairwise_squared_distances, to_vectors
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.seeding import Seed, seeds_to_centroids, require_valid_k
from huddle.operators.tallies import count_and_mean

SHORTLIST_LENGTH = 2048


def top_points(
    blocks: PointBlocks, score: Callable[[Block], np.ndarray], count: int
) -> list[Seed]:
    """Return the top ``count`` distinct vectors in descending score order, breaking ties by lowest id.

    Each task keeps only its local top ``count``, so the shuffle size does not grow with the partition size.
    """
    width = blocks.width

    def select_partition_top(partition_blocks: Iterator[Block]) -> Iterator[list]:
        top = Block(np.empty((width, 0)), np.empty(0, np.int64))
        top_scores = np.empty(0)
        for block in partition_blocks:
            scores = score(block)
            rows = np.flatnonzero(
                scores >= (top_scores[-1] if top.size == count else -np.inf)
            )
            merged = Block(
                np.hstack([top.points, block.points[:, rows]]),
                np.hstack([top.ids, block.ids[rows]]),
            )
            merged_scores = np.hstack([top_scores, scores[rows]])
            top_indices = _top_distinct_indices(merged, merged_scores, count)
            top = merged.take(top_indices)
            top_scores = merged_scores[top_indices]
        yield [top.ids, to_vectors(top.points), top_scores]

    candidates = blocks.to_rows(
        select_partition_top, "id long, features array<double>, score double"
    )
    best_row = F.min_by(
        F.struct("id", "features", "score"), F.struct(-F.col("score"), "id")
    )
    deduplicated = (
        candidates.groupBy(F.col("features").alias("vector"))
        .agg(best_row.alias("best"))
        .select("best.*")
    )
    return [
        Seed(**row)
        for row in deduplicated.orderBy(F.desc("score"), "id")
        .limit(count)
        .toArrow()
        .to_pylist()
    ]


def farthest_points(
    blocks: PointBlocks, centroids: np.ndarray, count: int
) -> list[Seed]:
    """Return the ``count`` distinct vectors farthest from their nearest centroid, scored by squared distance."""
    return top_points(blocks, lambda block: block.locate(centroids)[1], count)


def farthest_first(points: DataFrame, width: int, k: int, id_col: str) -> list[Seed]:
    """Select up to k seeds by deterministic farthest-first traversal, starting at the point farthest from the mean.

    A seed's score is its squared distance to the nearest earlier seed. These distances never increase as seeds are
    added, so each pass collects the farthest points as candidates and selects from them for as long as one is
    farther than every point that was not collected.
    """
    require_valid_k(k, width)
    with PointBlocks(points, width, id_col=id_col) as blocks:
        _, mean = count_and_mean(blocks)
        seeds = [farthest_points(blocks, mean[None], 1)[0]._replace(score=None)]
        while len(seeds) < k:
            candidates = farthest_points(
                blocks, seeds_to_centroids(seeds).vectors, SHORTLIST_LENGTH
            )
            if candidates[0].score == 0:
                break
            cutoff_sq_dist = (
                candidates[-1].score if len(candidates) == SHORTLIST_LENGTH else 0.0
            )
            seeds += _select_farthest(candidates, k - len(seeds), cutoff_sq_dist)
    return seeds


def _top_distinct_indices(block: Block, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the row indices of the top ``count`` distinct vectors, sorting only as many rows as needed."""
    num_candidates = 2 * count
    while True:
        cutoff = (
            np.partition(scores, -num_candidates)[-num_candidates]
            if num_candidates < len(scores)
            else -np.inf
        )
        rows = np.flatnonzero(scores >= cutoff)
        rows = rows[np.lexsort((block.ids[rows], -scores[rows]))]
        vector_order = np.lexsort(block.points[:, rows])
        is_first = np.diff(block.points[:, rows[vector_order]], prepend=np.inf).any(
            axis=0
        )
        if is_first.sum() >= count or len(rows) == len(scores):
            return rows[np.sort(vector_order[is_first])[:count]]
        num_candidates = 4 * len(rows)


def _select_farthest(
    candidates: list[Seed], max_seeds: int, cutoff_sq_dist: float
) -> list[Seed]:
    candidates = sorted(candidates, key=lambda seed: seed.id)
    vectors = np.array([seed.features for seed in candidates])
    min_sq_dists = np.array([seed.score for seed in candidates])
    selected = []
    while len(selected) < max_seeds and (
        not selected or min_sq_dists.max() > cutoff_sq_dist
    ):
        farthest = min_sq_dists.argmax()
        selected.append(
            candidates[farthest]._replace(score=float(min_sq_dists[farthest]))
        )
        min_sq_dists = np.minimum(
            min_sq_dists,
            pairwise_squared_distances(vectors.T, vectors[None, farthest])[0],
        )
    return selected
