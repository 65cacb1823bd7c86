from __future__ import annotations

import numpy as np
import pytest

from huddle import Centroids, StopRule, sweep
from huddle.functions.draws import DEFAULT_SEED, uniform
from huddle.functions.vectors import coordinates
from huddle.operators import comparison, scores, selection, summaries
from huddle.operators.bisecting import bisect
from huddle.operators.blocks import PointBlocks
from huddle.operators.merging import merge_clusters
from huddle.operators.minibatch import fit_minibatch
from huddle.operators.profiles import estimate_distance_quantiles, profile_points
from huddle.operators.reseeding import fit_with_reseeding
from huddle.operators.scaling import fit_standardized
from huddle.operators.sphere import fit_geo_clusters, to_direction
from tests import brute_force as brute
from tests.compare import assert_same_rows, rows_of

CENTRES = np.array([(0.0, 0.0), (30.0, 5.0), (100.0, 60.0)])
THREE_BLOBS = CENTRES.repeat(150, axis=0) + np.random.default_rng(6).normal(
    size=(450, 2)
)


def _choose_k(points) -> int:
    return (
        selection.compute_gap_statistic(points, 2, range(1, 7), "point_id")
        .where("is_chosen")
        .first()
        .k
    )


def test_gap_statistic_selects_number_of_blobs(make_points):
    assert _choose_k(make_points(THREE_BLOBS)) == 3


def test_gap_statistic_selects_one_cluster_for_single_blob(make_points):
    assert _choose_k(make_points(THREE_BLOBS[:150])) == 1


def test_gap_statistic_stops_at_zero_sse(make_points):
    assert _choose_k(make_points([(0, 0), (4, 4)] * 20)) == 2


def test_gap_statistic_fits_observed_and_noise_data_to_convergence(make_points):
    vectors = np.random.default_rng(1).normal(size=(900, 2)) * 1e4
    points = make_points(vectors)
    low = vectors.min(axis=0)
    high = vectors.max(axis=0)
    result = selection.compute_gap_statistic(
        points, 2, [5], "point_id", StopRule(0.5), noise_sets=2
    ).first()

    def compute_log_sse(data: np.ndarray, initial_centroids: Centroids) -> float:
        fitted = brute.fit_lloyd(data, initial_centroids.vectors, 0.5)
        assert fitted.iterations > 2
        return np.log(brute.cost(data, fitted.centroids))

    observed_init = summaries.init_centroids_from_summary(
        PointBlocks(points, 2, id_col="point_id"), [5]
    )[5]
    samples = [
        [uniform(np.arange(900), DEFAULT_SEED, noise_set, axis) for axis in (0, 1)]
        for noise_set in (0, 1)
    ]
    noise_init = selection._init_uniform_centroids(low, high, 5, DEFAULT_SEED)
    noise_log_sses = [
        compute_log_sse(low + (high - low) * np.transpose(sample), noise_init)
        for sample in samples
    ]
    assert (result.log_sse, result.noise_log_sse) == pytest.approx(
        (compute_log_sse(vectors, observed_init), np.mean(noise_log_sses))
    )
    assert result.converged


def test_merge_clusters_breaks_ties_by_lowest_ids(make_points):
    merged = merge_clusters(
        make_points([0.1, 0.2, 0.3, 0.4]),
        Centroids.of([[0.4], [0.1], [9], [0.3], [0.2]]),
        3,
    )
    assert sorted(rows_of(merged.select("cluster_id", "group_id"))) == [
        (0, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (4, 4),
    ]


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(300_000).selectExpr(
        "0L AS cluster_id", "double(id * 7919 % 300000 + 1) AS sq_dist"
    )
    rank_errors = [
        abs(rank - 3000 * percent)
        for _, _, percent, rank in rows_of(
            estimate_distance_quantiles(df, [50, 90, 99])
        )
    ]
    assert 0 < max(rank_errors) <= 0.001 * 300_000


def test_bootstrap_stability_distinguishes_true_clusters_from_split_blob(make_points):
    initial_centroids = Centroids.of([*CENTRES[1:], *THREE_BLOBS[:4], (1e6, 1e6)])
    result = (
        selection.compute_bootstrap_stability(
            make_points(THREE_BLOBS), initial_centroids, "point_id"
        )
        .orderBy("cluster_id")
        .collect()
    )
    assert [
        (row.mean_jaccard, row.recovered_share, row.resamples) for row in result[:2]
    ] == [(1, 1, 20)] * 2
    assert all(row.min_jaccard < row.mean_jaccard < 0.95 for row in result[2:6])
    assert (result[6].n, result[6].resamples, result[6].mean_jaccard) == (0, 0, None)


def test_agreement_metrics_are_invariant_to_label_permutation(make_points):
    models = {"a": Centroids.of(CENTRES), "b": Centroids.of(CENTRES[::-1] + 1)}
    models |= {"c": Centroids.of(CENTRES[:1]), "d": Centroids.of(CENTRES[1:2])}
    agreement = comparison.compute_agreement_metrics(
        PointBlocks(make_points(THREE_BLOBS), 2), models
    )
    expected_scores = {"ab": 1.0, "ac": 0.0, "ad": 0.0, "bc": 0.0, "bd": 0.0, "cd": 1.0}
    assert_same_rows(
        agreement,
        [(*pair, 450, score, score) for pair, score in expected_scores.items()],
    )


def test_comparisons_handle_no_model_pairs_or_no_points(make_points):
    model = Centroids.of(CENTRES)
    assert (
        comparison.compute_cluster_transitions(
            PointBlocks(make_points(THREE_BLOBS), 2), {1: model, 3: model}
        ).count()
        == 0
    )
    assert (
        comparison.compute_agreement_metrics(
            PointBlocks(make_points(THREE_BLOBS), 2), {"a": model}
        ).count()
        == 0
    )
    empty_blocks = PointBlocks(make_points([None]), 2)
    assert rows_of(
        comparison.compute_agreement_metrics(empty_blocks, {"a": model, "b": model})
    ) == [("a", "b", 0, 1.0, 1.0)]


def test_scores_handle_degenerate_models(make_points):
    models = {1: Centroids.of([[0]]), 2: Centroids.of([[0], [1]])}
    with PointBlocks(make_points([0.1] * 3 + [0.7] * 7).coalesce(1), 1) as blocks:
        validity = scores.compute_validity_scores(blocks, models)
        silhouettes = scores.compute_silhouette_scores(blocks, models)
    assert_same_rows(
        validity, [(1, 1, 0.756, 0.0, None, None), (2, 2, 0.0, 0.756, None, 0.0)]
    )
    assert_same_rows(silhouettes, [(1, 1, None), (2, 2, 1.0)])


def test_elbow_ratio_and_holdout_error_are_null_for_zero_denominator(make_points):
    points = make_points([0, 4])
    initial_models = {k: Centroids.of([[0], [4], [9]][:k]) for k in (1, 2, 3)}
    curve = selection.compute_elbow_curve(sweep(points, initial_models))
    assert_same_rows(curve.select("k", "sse_ratio"), [(1, None), (2, 0.0), (3, None)])
    assert rows_of(
        selection.compute_holdout_errors(
            points, points.limit(0), {1: initial_models[1]}
        )
    ) == [(1, 2, 0, 4.0, None)]
    assert rows_of(
        selection.compute_holdout_errors(
            points.limit(0), points, {1: initial_models[1]}
        )
    ) == [(1, 0, 2, None, 8.0)]


def test_bisecting_stops_when_no_leaf_has_two_distinct_vectors(make_points):
    tree = bisect(make_points([0.0, -0.0, 6, 6]), 1, 10)
    assert rows_of(tree) == [
        (0, None, 4, [3], 36, False),
        (1, 0, 2, [0], 0, True),
        (2, 0, 2, [6], 0, True),
    ]


def test_reseeding_keeps_empty_clusters_when_candidates_are_exhausted(make_points):
    initial_centroids = Centroids.of([[0], [50], [60], [70]])
    clusters = fit_with_reseeding(
        make_points([1, 1, 4]),
        initial_centroids,
        "point_id",
        StopRule(max_iterations=1),
    )
    assert rows_of(clusters.select("centroid", "n", "jumps")) == [
        ([2], 0, 0),
        ([4], 1, 1),
        ([1], 2, 1),
        ([70], 0, 0),
    ]


def test_constant_feature_is_not_scaled(make_points):
    cluster = fit_standardized(
        make_points([(0.1, 0), (0.1, 4), (0.1, 0), (0.1, 4)]), Centroids.of([(5, 5)])
    ).first()
    assert (
        cluster.deviations == [1, 2]
        and cluster.centroid == pytest.approx([0.1, 2])
        and cluster.sse == 4
    )


def test_profile_has_null_stats_without_valid_points(make_points):
    profile = profile_points(make_points([None, (1, 2, 3)]), 2)
    stats = profile.select(
        "dim",
        "n",
        "n_skipped",
        "distinct_vectors",
        "mean",
        "stddev",
        "p99",
        "variance_share",
    )
    assert_same_rows(stats, [(dim, 0, 2, 0, None, None, None, None) for dim in (0, 1)])


def test_geo_clusters_span_antimeridian_and_pole(make_points):
    locations = make_points([(0, 179), (0, -179), (89, 0), (89, 120), (89, -120)])
    unit_vectors = locations.withColumn(
        "features", to_direction(*coordinates("features", 2))
    )
    equator, pole = fit_geo_clusters(unit_vectors, 2, "point_id").orderBy("n").collect()
    assert (equator.n, equator.latitude, abs(equator.longitude)) == pytest.approx(
        (2, 0, 180)
    )
    assert (pole.n, pole.latitude, pole.spread_km) == pytest.approx(
        (3, 90, 111.19), abs=0.01
    )


def test_minibatch_isolates_rare_outliers_of_different_magnitudes(make_points):
    inliers = CENTRES.repeat(10_000, axis=0) + np.random.default_rng(9).normal(
        size=(30_000, 2)
    )
    points = make_points([*inliers, (1e9, 0), (0, -1e9), (5000, 5000)])
    clusters = (
        fit_minibatch(points, 2, 6, "point_id", batch_rows=200).clusters().toPandas()
    )
    assert sorted(clusters.n) == [1, 1, 1, 10_000, 10_000, 10_000]
    assert clusters.sse.sum() == pytest.approx(2 * 30_000, rel=0.05)
