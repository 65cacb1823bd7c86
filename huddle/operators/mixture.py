"""Diagonal-covariance Gaussian mixtures, initialized from k-means and fitted by expectation-maximization (EM).

Each iteration is one pass over cached blocks that scores the current mixture and accumulates the moments for the
next one, so responsibilities are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from huddle.centroids import Centroids
from huddle.functions.geometry import nearest, iter_point_slices
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.points import require_points

_MAX_CANCELLATION = 1e4

ResponsibilityFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps a width x n matrix of points to their k x n responsibilities and their log densities."""


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    """The mean, weight and per-coordinate variance of each component after ``rounds`` EM iterations."""

    means: Centroids
    weights: np.ndarray
    variances: np.ndarray
    rounds: int

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's posterior probability per component and its natural log density."""
        with np.errstate(divide="ignore"):
            log_probs = (
                np.log(self.weights)
                - 0.5 * np.log(2 * np.pi * self.variances).sum(axis=1)
            )[:, None]
        for values, means, variances in zip(
            points, self.means.vectors.T, self.variances.T
        ):
            log_probs = log_probs - np.square(values - means[:, None]) / (
                2 * variances[:, None]
            )
        max_log_probs = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_probs)
        totals = scaled_probs.sum(axis=0)
        return scaled_probs / totals, max_log_probs + np.log(totals)


def fit_mixture(
    points: DataFrame,
    initial_centroids: Centroids,
    tolerance: float = 0.001,
    max_iterations: int = 300,
    floor: float = 0.001,
) -> GaussianMixture:
    """Fit a mixture to the valid points, starting from hard assignments to the nearest of ``initial_centroids``.

    ``floor`` is added to every variance, and components whose responsibilities sum to 0 are dropped. The fit converges
    once an iteration changes the mean log density by at most ``tolerance``.
    """
    if not (tolerance >= 0 and max_iterations >= 1 and floor > 0):
        raise ValueError(
            "the tolerance must not be negative, and the iterations and the floor must be positive"
        )

    def assign_to_nearest(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return 1.0 * (
            nearest(matrix, initial_centroids.vectors)
            == np.arange(len(initial_centroids))[:, None]
        ), np.zeros(matrix.shape[1])

    with PointBlocks(points, initial_centroids.width) as blocks:
        next_mixture, prev_score = (
            _estimate_parameters(
                blocks, assign_to_nearest, initial_centroids, floor, 1
            )[0],
            np.inf,
        )
        while True:
            mixture = next_mixture
            next_mixture, score = _estimate_parameters(
                blocks, mixture.memberships, mixture.means, floor, mixture.rounds + 1
            )
            if abs(score - prev_score) <= tolerance or mixture.rounds == max_iterations:
                return mixture
            prev_score = score


def predict_soft_labels(
    points: DataFrame, mixture: GaussianMixture, id_col: str
) -> DataFrame:
    """Return each valid point's id, most probable ``cluster_id`` with its ``probability``, and ``log_density``."""

    def predict_blocks(blocks: Iterator[Block]) -> Iterator[list]:
        for block in blocks:
            for chunk in iter_point_slices(block.size, len(mixture.means)):
                probs, log_densities = mixture.memberships(block.points[:, chunk])
                yield [
                    block.ids[chunk],
                    mixture.means.ids[probs.argmax(axis=0)],
                    probs.max(axis=0),
                    log_densities,
                ]

    schema = (
        f"`{id_col}` bigint, cluster_id bigint, probability double, log_density double"
    )
    return PointBlocks(points, mixture.means.width, id_col=id_col).to_rows(
        predict_blocks, schema
    )


def _estimate_parameters(
    blocks: PointBlocks,
    responsibility_fn: ResponsibilityFn,
    centers: Centroids,
    floor: float,
    iteration: int,
) -> tuple[GaussianMixture, float]:
    """Run one EM step and return the updated mixture and the mean log density given by ``responsibility_fn``.

    Moments are computed about ``centers``. If a mean is so far from its center that catastrophic cancellation would
    corrupt the variance, they are recomputed once about the new means.
    """
    for _ in range(2):
        soft_counts, (offsets, squares), (count, log_likelihood) = _compute_moments(
            blocks, responsibility_fn, centers.vectors
        )
        require_points(count)
        non_empty = soft_counts > 0
        shifts, mean_squares = (
            sums / np.where(non_empty, soft_counts, 1)[:, None]
            for sums in (offsets, squares)
        )
        variances = np.maximum(mean_squares - np.square(shifts), 0) + floor
        centers = centers.moved_to(centers.vectors + shifts)
        if (mean_squares <= _MAX_CANCELLATION * variances).all():
            break
    means = Centroids.of(centers.vectors[non_empty], centers.ids[non_empty])
    return (
        GaussianMixture(
            means, soft_counts[non_empty] / count, variances[non_empty], iteration
        ),
        log_likelihood / count,
    )


def _compute_moments(
    blocks: PointBlocks, responsibility_fn: ResponsibilityFn, centers: np.ndarray
) -> list[np.ndarray]:
    def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
        soft_counts, (offsets, squares), global_totals = totals
        for chunk in iter_point_slices(block.size, len(centers)):
            responsibilities, log_densities = responsibility_fn(block.points[:, chunk])
            soft_counts += responsibilities.sum(axis=1)
            global_totals += len(log_densities), log_densities.sum()
            for dim, values in enumerate(block.points[:, chunk]):
                diffs = values - centers[:, dim, None]
                weighted_diffs = responsibilities * diffs
                offsets[:, dim] += weighted_diffs.sum(axis=1)
                squares[:, dim] += np.einsum("kn,kn->k", weighted_diffs, diffs)

    return blocks.add_up(accumulate_block, [(len(centers),), (2, *centers.shape), (2,)])
