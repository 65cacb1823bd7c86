"""Model selection metrics for choosing k and assessing cluster stability."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids, get_common_width
from huddle.functions.draws import DEFAULT_SEED, poisson_weights, uniform
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.kmeans import Clustering, sweep, fit_sweep_on_blocks
from huddle.operators.lloyd import StopRule, fit_until_converged
from huddle.operators.points import require_points
from huddle.operators.profiles import collect_coordinate_stats
from huddle.operators.summaries import search_centroids, init_centroids_from_summary
from huddle.operators.tallies import tally
from huddle.runtime import create_local_dataframe

# Inclusive Jaccard similarity thresholds for classifying a cluster as recovered or dissolved (Hennig, 2007).
RECOVERY_THRESHOLD = 0.75
DISSOLUTION_THRESHOLD = 0.5

_REFERENCE_INIT_ROWS_PER_CLUSTER = 200


def compute_elbow_curve(clustering: Clustering) -> DataFrame:
    """Return the sweep summary with ``sse_ratio``: each k's SSE divided by the previous k's, if that is positive."""
    ks = sorted(clustering.fits)
    prev_sse = [
        (k, clustering.tallies[prev_k].sse.sum()) for prev_k, k in zip(ks, ks[1:])
    ]
    curve_df = clustering.summary().join(
        create_local_dataframe(clustering.spark, prev_sse, "k int, earlier_sse double"),
        "k",
        "left",
    )
    return curve_df.withColumn("sse_ratio", F.try_divide("sse", "earlier_sse")).drop(
        "earlier_sse"
    )


def compute_holdout_errors(
    train_df: DataFrame,
    test_df: DataFrame,
    initial_centroids: Mapping[int, Centroids],
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Fit each ``k`` on ``train_df`` only and return its ``n_train``, ``n_test``, ``train_mse`` and ``test_mse``."""
    clustering = sweep(train_df, initial_centroids, stop, allow_no_points=True)
    test_aggregates = tally(
        PointBlocks(test_df, get_common_width(initial_centroids.values())),
        clustering.models(),
    )
    rows = []
    for k in initial_centroids:
        splits = (clustering.tallies[k], test_aggregates[k])
        mse_values = [
            split.sse.sum() / split.n.sum() if split.n.any() else None
            for split in splits
        ]
        rows.append((k, *[split.n.sum() for split in splits], *mse_values))
    return create_local_dataframe(
        train_df.sparkSession,
        rows,
        "k int, n_train long, n_test long, train_mse double, test_mse double",
    )


def compute_gap_statistic(
    points_df: DataFrame,
    width: int,
    ks: Sequence[int],
    id_col: str,
    stop: StopRule = StopRule(),
    noise_sets: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare each k's SSE with its SSE on uniform reference data (Tibshirani, Walther and Hastie, 2001).

    Each of the ``noise_sets`` reference datasets has one uniform point in the data's bounding box per input point.
    They are generated from the ids on each pass and never stored. The input and all reference datasets are fitted in
    full, in shared passes, until ``stop`` is met; ``converged`` is true if every fit for a k met the tolerance.

    Returns one row per ``k``: ``log_sse``, the mean ``noise_log_sse``, their difference ``gap`` and its ``gap_error``.
    ``is_chosen`` marks the smallest k whose gap is at least the next k's ``gap - gap_error``, or else the largest k.
    A k with zero SSE has a null gap, and no larger k is chosen.
    """
    ks = sorted(set(ks))
    low, high = collect_coordinate_stats(points_df, width, "min_value", "max_value")
    reference_views = [
        partial(_generate_reference_block, low=low, high=high, stream=(seed, i))
        for i in range(noise_sets)
    ]
    views = {(i, k): view for i, view in enumerate(reference_views) for k in ks}
    uniform_init = {k: _init_uniform_centroids(low, high, k, seed) for k in ks}
    with PointBlocks(points_df, width, id_col=id_col) as blocks:
        observed_init = {
            ("real", k): centroids
            for k, centroids in init_centroids_from_summary(
                blocks, ks, seed=seed
            ).items()
        }
        clustering = fit_sweep_on_blocks(
            blocks,
            observed_init | {(i, k): uniform_init[k] for i, k in views},
            stop,
            views=views,
        )
    datasets = ["real", *range(noise_sets)]
    observed_sse, *reference_sse = (
        [clustering.tallies[dataset, k].sse.sum() for k in ks] for dataset in datasets
    )
    converged = {
        k: all(stop.converged(clustering.fits[dataset, k]) for dataset in datasets)
        for k in ks
    }
    with np.errstate(divide="ignore", invalid="ignore"):
        observed_log_sse = np.log(observed_sse)
        reference_log_sse = np.log(reference_sse)
        gaps = reference_log_sse.mean(axis=0) - observed_log_sse
        gap_errors = reference_log_sse.std(axis=0) * np.sqrt(1 + 1 / noise_sets)
        meets_criterion = np.append(
            gaps[:-1] >= gaps[1:] - gap_errors[1:], True
        ) | np.isneginf(observed_log_sse)
    metrics = np.column_stack(
        [observed_log_sse, reference_log_sse.mean(axis=0), gaps, gap_errors]
    )
    rows = [
        (
            k,
            *[value if np.isfinite(value) else None for value in row],
            k == ks[meets_criterion.argmax()],
            converged[k],
        )
        for k, row in zip(ks, metrics)
    ]
    schema = "k int, log_sse double, noise_log_sse double, gap double, gap_error double, is_chosen boolean"
    return create_local_dataframe(
        points_df.sparkSession, rows, f"{schema}, converged boolean"
    )


def compute_bootstrap_stability(
    points_df: DataFrame,
    initial_centroids: Centroids,
    id_col: str,
    stop: StopRule = StopRule(),
    resamples: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how well each cluster of the full-data fit is recovered on bootstrap resamples (Hennig, 2007).

    A resample is a Poisson weight per point, generated from the ids on each pass, so all refits share their passes
    and no data is copied. A cluster's score in a resample is its highest Jaccard similarity with a refitted cluster,
    over the sampled points. Returns one row per ``cluster_id``: its ``centroid``, ``n``, the number of ``resamples``
    containing a member, and the ``mean_jaccard``, ``min_jaccard``, ``recovered_share`` and ``dissolved_share`` over
    those resamples.
    """
    k = len(initial_centroids)
    samplers = [partial(_resample, stream=(seed, i)) for i in range(resamples)]
    with PointBlocks(points_df, initial_centroids.width, id_col=id_col) as blocks:
        fits = fit_until_converged(
            blocks,
            dict.fromkeys(["all", *range(resamples)], initial_centroids),
            stop,
            views=dict(enumerate(samplers)),
        )
        baseline_centroids = fits["all"].centroids.vectors
        bootstrap_centroids = [fits[i].centroids.vectors for i in range(resamples)]

        def accumulate_block(block: Block, totals: list[np.ndarray]) -> None:
            assignments = block.nearest(baseline_centroids)
            totals[0] += np.bincount(assignments, minlength=k)
            for sampler, centroids, intersections in zip(
                samplers, bootstrap_centroids, totals[1]
            ):
                intersections += np.bincount(
                    assignments * k + block.nearest(centroids),
                    sampler(block).weights,
                    k * k,
                )

        sizes, intersections = blocks.add_up(
            accumulate_block, [(k,), (resamples, k * k)]
        )
    require_points(sizes.sum())
    intersections = intersections.reshape(resamples, k, k)
    unions = (
        intersections.sum(axis=2, keepdims=True)
        + intersections.sum(axis=1, keepdims=True)
        - intersections
    )
    best_jaccard = (intersections / np.maximum(unions, 1)).max(axis=2)
    is_sampled = intersections.any(axis=2)
    rows = []
    for index, cluster_id in enumerate(initial_centroids.ids):
        scores = best_jaccard[is_sampled[:, index], index]
        rows.append(
            (
                cluster_id,
                baseline_centroids[index],
                int(sizes[index]),
                len(scores),
                *_summarize_stability(scores),
            )
        )
    schema = (
        "cluster_id bigint, centroid array<double>, n bigint, resamples int, "
        "mean_jaccard double, min_jaccard double, recovered_share double, dissolved_share double"
    )
    return create_local_dataframe(points_df.sparkSession, rows, schema)


def _init_uniform_centroids(
    low: np.ndarray, high: np.ndarray, k: int, seed: int
) -> Centroids:
    """Spread centroids evenly over a bounding box, so fits on uniform data within it converge quickly."""
    samples = np.random.default_rng(seed % 2**64).uniform(
        low, high, (_REFERENCE_INIT_ROWS_PER_CLUSTER * k, len(low))
    )
    return Centroids.of(
        search_centroids(samples.T, np.ones(len(samples)), k, seed, restarts=3)
    )


def _summarize_stability(scores: np.ndarray) -> list[float | None]:
    if not len(scores):
        return [None] * 4
    return [
        scores.mean(),
        scores.min(),
        (scores >= RECOVERY_THRESHOLD).mean(),
        (scores <= DISSOLUTION_THRESHOLD).mean(),
    ]


def _generate_reference_block(
    block: Block, low: np.ndarray, high: np.ndarray, stream: tuple[int, ...]
) -> Block:
    coordinates = [
        low[axis] + (high[axis] - low[axis]) * uniform(block.ids, *stream, axis)
        for axis in range(len(low))
    ]
    return Block(np.array(coordinates)).in_spatial_order()


def _resample(block: Block, stream: tuple[int, ...]) -> Block:
    return block.with_weights(poisson_weights(block.ids, *stream))
