"""Check queries that cannot be expressed in SQL against brute-force implementations or their guaranteed bounds."""

from __future__ import annotations

import math
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from huddle.operators import blocks
from huddle.queries import (
    exports,
    jobs,
    profiles,
    quality,
    seeds,
    streams,
    text,
    variants,
)
from huddle.runtime import default_settings
from tests import brute_force as brute
from tests.compare import assert_same_rows, is_close, rows_of, run_sql, read_part_lines

XYZ = ["x", "y", "z"]
START_COLUMNS = ["start_x", "start_y", "start_z"]


def _load_text_points(data_dir: str) -> np.ndarray:
    return (
        run_sql(text.SCAN_POINTS_SQL, data_dir)
        .to_pandas()
        .query("status == 'ok'")[XYZ]
        .to_numpy()
    )


def _assign_to_live_centroids(data_dir: str):
    pdf, points = brute.load(data_dir)
    ids, centroids = brute.load_centroid_sets(data_dir, "model_centroids")["live"]
    labels, sq_dists = brute.assign(points, centroids)
    return pdf.assign(cluster_id=ids[labels], sq_dist=sq_dists)


def test_cluster_job_matches_lloyd_from_same_initial_centroids(spark, data_dir):
    result = jobs.cluster_job(spark, data_dir)
    points = _load_text_points(data_dir)
    initial_centroids = (
        result.toPandas().sort_values("cluster_id")[START_COLUMNS].to_numpy()
    )
    for centroid in initial_centroids:
        assert (
            1
            <= (initial_centroids == centroid).all(axis=1).sum()
            <= (points == centroid).all(axis=1).sum()
        )
    fitted = brute.fit_lloyd(points, initial_centroids, 0.5)
    clusters = zip(
        initial_centroids,
        fitted.centroids,
        *brute.cluster_sizes_and_sse(points, fitted.centroids),
    )
    expected = [
        (j, *initial, *final, n, sse, fitted.iterations, len(points))
        for j, (initial, final, n, sse) in enumerate(clusters)
    ]
    assert len(expected) == 20
    assert_same_rows(result, expected)


def test_sweep_job_matches_lloyd_from_nested_initial_centroids(spark, data_dir):
    result = jobs.sweep_job(spark, data_dir)
    points = _load_text_points(data_dir)
    result_pdf = result.toPandas().sort_values("cluster_id")
    initial_centroids = result_pdf[result_pdf.k == result_pdf.k.max()][
        START_COLUMNS
    ].to_numpy()
    assert len(set(map(tuple, initial_centroids)) & set(map(tuple, points))) == len(
        initial_centroids
    )
    expected = []
    for k in run_sql(text.SCAN_K_VALUES_SQL, data_dir)["k"].to_pylist():
        fitted = brute.fit_lloyd(points, initial_centroids[:k], 0.001)
        model_stats = (
            fitted.iterations,
            brute.cost(points, fitted.centroids),
            len(points),
        )
        for j, centroid in enumerate(fitted.centroids):
            expected.append(
                (
                    k,
                    j + 1,
                    *initial_centroids[j],
                    *centroid,
                    (fitted.last_labels == j).sum(),
                    *model_stats,
                )
            )
    assert_same_rows(result, expected)


def test_warm_start_refit(spark, data_dir):
    pdf, points = brute.load(data_dir)
    ids, centroids = brute.load_centroid_sets(data_dir, "model_centroids")["live"]
    quarters = pdf.received_at.dt.to_period("Q")
    expected = []
    for quarter in sorted(set(quarters)):
        cumulative_points = points[quarters <= quarter]
        centroids, _, iterations = brute.fit_lloyd(cumulative_points, centroids, 0.5)
        clusters = zip(
            ids, centroids, brute.cluster_sizes_and_sse(cumulative_points, centroids)[0]
        )
        expected += [
            (quarter.start_time.date(), j, *centroid, n, iterations)
            for j, centroid, n in clusters
        ]
    assert_same_rows(jobs.warm_start_refit(spark, data_dir), expected)


def test_trimmed_kmeans(spark, data_dir):
    ids, initial_centroids = brute.load_centroid_sets(data_dir, "start_centroids")[10]
    expected = [
        (j, *row)
        for j, row in zip(
            ids,
            brute.fit_trimmed_kmeans(brute.load(data_dir)[1], initial_centroids, 0.5),
        )
    ]
    assert_same_rows(variants.trimmed_kmeans(spark, data_dir), expected)


def test_reseed_empty_clusters(spark, data_dir):
    ids, initial_centroids = brute.load_centroid_sets(data_dir, "model_centroids")[
        "stale"
    ]
    expected = [
        (j, *row)
        for j, row in zip(
            ids,
            brute.fit_reseeded_kmeans(brute.load(data_dir)[1], initial_centroids, 0.5),
        )
    ]
    assert_same_rows(variants.reseed_empty_clusters(spark, data_dir), expected)


def test_bisecting_kmeans(spark, data_dir):
    assert_same_rows(
        variants.bisecting_kmeans(spark, data_dir),
        brute.fit_bisecting_kmeans(brute.load(data_dir)[1], 10, 0.5),
    )


def test_kmeans_per_sensor(spark, data_dir):
    expected = []
    for sensor_id, readings in brute.load(data_dir)[0].groupby("sensor_id"):
        points = np.stack(readings.features)[brute.argsort_by_hash(readings.point_id)]
        fitted = brute.fit_lloyd(
            points, brute.first_distinct_points(points, 3), 0, tie=1e-9
        )
        expected += [
            (sensor_id, j, *c, (fitted.last_labels == j).sum())
            for j, c in enumerate(fitted.centroids)
        ]
    assert_same_rows(variants.kmeans_per_sensor(spark, data_dir), expected)


def test_cluster_places_assigns_nearest_region_and_converges(spark, data_dir):
    def to_unit_vectors(degrees: np.ndarray) -> np.ndarray:
        lat, lon = np.radians(degrees).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    regions = (
        variants.cluster_places(spark, data_dir).toPandas().sort_values("cluster_id")
    )
    locations = brute.load(data_dir)[1][:, :2]
    points = to_unit_vectors(
        locations[locations.any(axis=1) & (np.abs(locations) <= (90, 180)).all(axis=1)]
    )
    centroids = to_unit_vectors(regions[["latitude", "longitude"]].to_numpy())
    assert (
        len(regions) == 12
        and (regions.n == brute.cluster_sizes_and_sse(points, centroids)[0]).all()
    )
    means = brute.means(points, brute.assign(points, centroids)[0], centroids)
    assert np.allclose(
        means / np.linalg.norm(means, axis=1, keepdims=True), centroids, atol=2 / 6371
    )


def test_farthest_first_seeds(spark, data_dir):
    pdf, points = brute.load(data_dir)
    selected = brute.farthest_first(points, 20)
    expected = [
        (rank, pdf.point_id[index], *points[index], sq_dist)
        for rank, (index, sq_dist) in enumerate(selected)
    ]
    assert_same_rows(seeds.farthest_first_seeds(spark, data_dir), expected)


def test_silhouette_by_k(spark, data_dir):
    points, expected = brute.load(data_dir)[1], []
    for k, (_, initial_centroids) in brute.load_centroid_sets(
        data_dir, "start_centroids"
    ).items():
        labels = brute.assign(
            points, brute.fit_lloyd(points, initial_centroids, 0.001).centroids
        )[0]
        expected.append((k, len(set(labels)), brute.silhouette(points, labels)))
    assert_same_rows(quality.silhouette_by_k(spark, data_dir), expected)


def test_stream_online_kmeans(spark, data_dir):
    pdf = brute.load(data_dir)[0]
    ids, centroids = brute.load_centroid_sets(data_dir, "model_centroids")["live"]
    weights, expected = np.zeros(len(ids)), []
    for month, batch in pdf.groupby(pdf.received_at.dt.to_period("M")):
        points = np.stack(batch.features)
        labels = brute.assign(points, centroids)[0]
        weights = weights / 2
        for j, cluster_id in enumerate(ids):
            members = points[labels == j]
            if len(members):
                centroids[j] = (weights[j] * centroids[j] + members.sum(axis=0)) / (
                    weights[j] + len(members)
                )
                weights[j] += len(members)
            expected.append(
                (
                    month.start_time.date(),
                    cluster_id,
                    len(members),
                    *centroids[j],
                    weights[j],
                )
            )
    assert_same_rows(streams.stream_online_kmeans(spark, data_dir), expected)


def test_spread_seeds_are_distinct_points_with_low_cost(spark, data_dir):
    result = seeds.spread_seeds(spark, data_dir).toPandas()
    pdf, points = brute.load(data_dir)
    seed_vectors = result[XYZ].to_numpy()
    live_centroids = brute.load_centroid_sets(data_dir, "model_centroids")["live"][1]
    assert (
        sorted(result.cluster_id) == list(range(20))
        and len(set(map(tuple, seed_vectors))) == 20
    )
    assert (
        np.stack(pdf.set_index("point_id").features[result.point_id]) == seed_vectors
    ).all()
    assert np.allclose(
        result[["cost", "live_cost"]],
        [brute.cost(points, seed_vectors), brute.cost(points, live_centroids)],
        rtol=1e-9,
    )
    assert result.cost[0] <= 2 * result.live_cost[0]


def test_approx_sweep_sse_is_close_to_exact_fit(spark, data_dir):
    result = variants.approx_sweep(spark, data_dir).toPandas()
    points = brute.load(data_dir)[1]
    for k, (_, initial_centroids) in brute.load_centroid_sets(
        data_dir, "start_centroids"
    ).items():
        model = result[result.k == k].sort_values("cluster_id")
        assert list(model.cluster_id) == list(range(k)) and set(model.total_points) == {
            len(points)
        }
        assert np.allclose(
            [model.n, model.sse],
            brute.cluster_sizes_and_sse(points, model[XYZ].to_numpy()),
            rtol=1e-9,
        )
        assert model.sse.sum() <= 1.1 * brute.cost(
            points, brute.fit_lloyd(points, initial_centroids, 0.001).centroids
        )


def test_minibatch_kmeans_sse_is_close_to_exact_fit(spark, data_dir):
    result = (
        variants.minibatch_kmeans(spark, data_dir)
        .toPandas()
        .sort_values(["cluster_id", "dim"])
    )
    pdf, points = brute.load(data_dir, "spectra", 32)
    centroids = result.coordinate.to_numpy().reshape(20, 32)
    clusters = result[result.dim == 0]
    assert np.allclose(
        [clusters.n, clusters.sse],
        brute.cluster_sizes_and_sse(points, centroids),
        rtol=1e-9,
    )
    assert set(result.total_points) == {len(points)}
    exact_fit = brute.fit_lloyd(
        points, points[brute.argsort_by_hash(pdf.spectrum_id)[:20]], 0.5
    )
    assert clusters.sse.sum() <= 1.1 * brute.cost(points, exact_fit.centroids)


def test_weighted_summary_approximates_full_dataset_cost(spark, data_dir):
    coreset = variants.weighted_summary(spark, data_dir).toPandas()
    points = brute.load(data_dir)[1]
    vectors = coreset[XYZ].to_numpy()
    assert len(set(map(tuple, vectors))) == len(coreset) <= 1000
    assert (coreset.weight > 0).all() and coreset.weight.sum() == len(points)
    models = brute.load_centroid_sets(data_dir, "model_centroids")
    for _, centroids in [
        *brute.load_centroid_sets(data_dir, "start_centroids").values(),
        models["live"],
        models["next"],
    ]:
        estimate = coreset.weight @ brute.assign(vectors, centroids)[1]
        assert estimate == pytest.approx(brute.cost(points, centroids), rel=0.02)


def test_distance_quantiles_are_within_rank_error(spark, data_dir):
    labelled = _assign_to_live_centroids(data_dir)
    estimates = rows_of(profiles.cluster_distance_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        product(set(labelled.cluster_id), (50, 90, 99))
    )
    for cluster_id, percent, n, estimate in estimates:
        sorted_sq_dists = np.sort(labelled.sq_dist[labelled.cluster_id == cluster_id])
        rank_bounds = np.clip(
            [
                math.floor((percent / 100 - 0.001) * n),
                math.ceil((percent / 100 + 0.001) * n),
            ],
            1,
            n,
        )
        assert (
            n == len(sorted_sq_dists)
            and sorted_sq_dists[rank_bounds[0] - 1]
            <= estimate
            <= sorted_sq_dists[rank_bounds[1] - 1]
        )


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = {
        row[0]: row[1:]
        for row in rows_of(profiles.cluster_distinct_counts(spark, data_dir))
    }
    for cluster_id, members in _assign_to_live_centroids(data_dir).groupby(
        "cluster_id"
    ):
        n, *counts = estimates.pop(cluster_id)
        assert n == len(members)
        assert counts == pytest.approx(
            [len(set(map(tuple, members.features))), members.sensor_id.nunique()],
            rel=0.04,
        )
    assert not estimates


@pytest.mark.parametrize(
    "check",
    [
        test_trimmed_kmeans,
        test_reseed_empty_clusters,
        test_bisecting_kmeans,
        test_farthest_first_seeds,
    ],
)
def test_results_match_with_multiple_tiled_blocks_per_task(
    spark, sample_dir, monkeypatch, check
):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 3 * 4000)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    ):
        check(spark, str(Path(sample_dir).with_name("sf0.01")))


def test_formatted_vectors_round_trip_exactly(spark, data_dir):
    pdf, points = brute.load(data_dir)
    formatted = rows_of(exports.format_vectors(spark, data_dir))
    parsed = {
        point_id: brute.parse_vectors(vector)[0] for point_id, vector in formatted
    }
    assert parsed == dict(zip(pdf.point_id, points.tolist()))


def test_cluster_members_exports_all_members_in_order(spark, data_dir, tmp_path):
    result = sorted(
        rows_of(exports.cluster_members(spark, data_dir, f"{tmp_path}/members"))
    )
    expected = []
    for cluster_id, members in _assign_to_live_centroids(data_dir).groupby(
        "cluster_id"
    ):
        for line_no, page in members.groupby(np.arange(len(members)) // 1000):
            vectors = np.stack(page.features).tolist()
            expected.append(
                (
                    cluster_id,
                    line_no,
                    len(page),
                    page.point_id.min(),
                    page.point_id.max(),
                    vectors,
                )
            )
    assert [(*row[:-1], brute.parse_vectors(row[-1])) for row in result] == expected
    assert read_part_lines(Path(tmp_path, "members")) == [
        f"{row[0]} -> {row[-1]}" for row in result
    ]


def test_centroid_reports_contain_fitted_centroids(spark, odd_dir):
    points = brute.load(odd_dir)[1]
    initial_models = brute.load_centroid_sets(odd_dir, "start_centroids")
    fitted = {
        k: brute.fit_lloyd(points, initial, 0.5).centroids.tolist()
        for k, (_, initial) in initial_models.items()
    }
    header, *lines = [
        line for _, line in sorted(rows_of(exports.centroid_report(spark, odd_dir)))
    ]
    assert header == "Final centers:" and is_close(
        brute.parse_vectors("\n".join(lines)), fitted[10]
    )
    report = sorted(rows_of(exports.sweep_centroid_report(spark, odd_dir)))
    for k, (ids, _) in initial_models.items():
        header, *lines = [line for section, _, line in report if section == k]
        assert f"k={k} " in header and [
            int(line.split(" -> ")[0]) for line in lines
        ] == list(ids)
        assert is_close(brute.parse_vectors("\n".join(lines)), fitted[k])


def test_gap_statistic_matches_closed_form_sse_for_one_cluster(spark, sample_dir):
    result = quality.gap_statistic(spark, sample_dir).toPandas().set_index("k")
    points = brute.load(sample_dir)[1]
    assert sorted(result.index) == list(range(1, 11)) and result.is_chosen.sum() == 1
    assert result.log_sse[1] == pytest.approx(
        math.log(len(points) * points.var(axis=0).sum())
    )
    uniform_variance = (np.ptp(points, axis=0) ** 2).sum() / 12
    assert result.noise_log_sse[1] == pytest.approx(
        math.log(len(points) * uniform_variance), abs=0.05
    )


def test_bootstrap_stability_reports_full_dataset_fit(spark, odd_dir):
    result = (
        quality.bootstrap_stability(spark, odd_dir).toPandas().sort_values("cluster_id")
    )
    points = brute.load(odd_dir)[1]
    _, initial_centroids = brute.load_centroid_sets(odd_dir, "start_centroids")[10]
    centroids = brute.fit_lloyd(points, initial_centroids, 0.5).centroids
    assert (
        np.allclose(result[XYZ], centroids)
        and (result.n == brute.cluster_sizes_and_sse(points, centroids)[0]).all()
    )
    assert (result.mean_jaccard.between(0, 1) == (result.n > 0)).all()


def test_merge_clusters_matches_exhaustive_pairwise_search(spark, odd_dir):
    def compute_sse(vectors: np.ndarray) -> float:
        return np.square(vectors - vectors.mean(axis=0)).sum()

    points = brute.load(odd_dir)[1]
    ids, centroids = brute.load_centroid_sets(odd_dir, "model_centroids")["fine"]
    clusters = ids[brute.assign(points, centroids)[0]]
    groups = clusters.copy()
    while (
        len(
            group_sse := {
                group: compute_sse(points[groups == group])
                for group in sorted(set(groups))
            }
        )
        > 20
    ):
        pairs = combinations(group_sse, 2)
        merge_costs = {
            (a, b): compute_sse(points[(groups == a) | (groups == b)])
            - group_sse[a]
            - group_sse[b]
            for a, b in pairs
        }
        target, source = min(merge_costs, key=merge_costs.get)
        groups[groups == source] = target
    expected = [(cluster_id, 0, *[None] * 6) for cluster_id in set(ids) - set(clusters)]
    for cluster_id, group in set(zip(clusters, groups)):
        members = points[groups == group]
        expected.append(
            (
                cluster_id,
                (clusters == cluster_id).sum(),
                group,
                len(members),
                *members.mean(axis=0),
                compute_sse(members),
            )
        )
    assert_same_rows(variants.merge_clusters(spark, odd_dir), expected)


def test_soft_membership_matches_reference_expectation_maximization(spark, data_dir):
    pdf, points = brute.load(data_dir)
    ids, centroids = brute.load_centroid_sets(data_dir, "model_centroids")["live"]
    posteriors = np.eye(len(ids))[brute.assign(points, centroids)[0]]
    log_likelihoods = [math.inf]
    while (
        len(log_likelihoods) < 2
        or abs(log_likelihoods[-1] - log_likelihoods[-2]) > 0.001
    ):
        ids = ids[posteriors.sum(axis=0) > 0]
        posteriors = posteriors[:, posteriors.sum(axis=0) > 0]
        weighted_log_probs = []
        for weights in posteriors.T:
            sq_deviations = np.square(points - np.average(points, 0, weights))
            variance = np.average(sq_deviations, 0, weights) + 0.001
            weighted_log_probs.append(
                np.log(weights.mean())
                - (sq_deviations / variance + np.log(2 * np.pi * variance)).sum(axis=1)
                / 2
            )
        log_densities = np.logaddexp.reduce(weighted_log_probs)
        posteriors = np.exp(weighted_log_probs - log_densities).T
        log_likelihoods.append(log_densities.mean())
    assignments = zip(
        pdf.point_id,
        ids[posteriors.argmax(axis=1)],
        posteriors.max(axis=1),
        log_densities,
    )
    assert_same_rows(
        variants.soft_membership(spark, data_dir),
        [(*row, len(log_likelihoods) - 1) for row in assignments],
    )
