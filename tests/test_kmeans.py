from __future__ import annotations

import subprocess
import sys
from math import inf, nan

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from huddle import Centroids, StopRule, fit, sweep, with_features
from huddle.operators import blocks as blocks_module
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.lloyd import FitState, run_iterations
from huddle.operators.tallies import count_and_mean, tally
from huddle.queries.fits import cluster_embeddings
from tests import brute_force as brute
from tests.compare import is_close, get_physical_plan, rows_of

BLOBS = [
    (0, 0, 0),
    (0, 2, 0),
    (2, 0, 0),
    (2, 2, 0),
    (10, 10, 10),
    (10, 12, 10),
    (12, 10, 10),
    (12, 12, 10),
]
INITIAL_CENTROIDS = Centroids.of([(0, 0, 0), (0, 2, 0)])
DISTANT_POINT = (0, 0, 1e6)

# Each case lists the points, initial centroids and tolerance, then the expected deltas, centroids, labels and SSE.
CASES = {
    "two blobs": (
        BLOBS,
        BLOBS[:2],
        0.001,
        [1262 / 9, 290 / 9, 0],
        [(1, 1, 0), (11, 11, 10)],
        [0] * 4 + [1] * 4,
        16,
    ),
    "one cluster is the mean": (
        BLOBS,
        BLOBS[:1],
        0.001,
        [97, 0],
        [(6, 6, 5)],
        [0] * 8,
        616,
    ),
    "the lowest id wins a tie": (
        [0, 1, 2],
        [[0], [2]],
        0.001,
        [0.25, 0],
        [[0.5], [2]],
        [0, 0, 1],
        0.5,
    ),
    "moves are summed": (
        [0, 1, 10, 11],
        [[0], [10]],
        0.3,
        [0.5, 0],
        [[0.5], [10.5]],
        [0, 0, 1, 1],
        1,
    ),
    "equality stops": (
        [0, 1, 10, 11],
        [[0], [10]],
        0.5,
        [0.5],
        [[0.5], [10.5]],
        [0, 0, 1, 1],
        1,
    ),
    "an empty cluster stays": (
        [0, 1, 2],
        [[1], [100]],
        0.001,
        [0],
        [[1], [100]],
        [0, 0, 0],
        2,
    ),
    "the last move counts": (
        [0, 0.5, 1.75],
        [[0], [0.5]],
        0.5,
        [0.390625],
        [[0], [1.125]],
        [0, 0, 1],
        0.640625,
    ),
    "one iteration always runs": (
        BLOBS,
        BLOBS[:1],
        1000,
        [97],
        [(6, 6, 5)],
        [0] * 8,
        616,
    ),
    "an outlier stays alone": (
        [*BLOBS, DISTANT_POINT],
        [BLOBS[0], DISTANT_POINT],
        0.001,
        [97, 0],
        [(6, 6, 5), DISTANT_POINT],
        [0] * 8 + [1],
        616,
    ),
}


def _labels(clustering, points, centroid_version="final") -> list[int]:
    return [
        label
        for _, label in sorted(
            rows_of(
                clustering.label(points, centroid_version).select(
                    "point_id", "cluster_id"
                )
            )
        )
    ]


@pytest.mark.parametrize("case", CASES)
def test_fit_matches_expected_results_on_small_inputs(make_points, case):
    vectors, initial_centroids, tolerance, deltas, centroids, labels, sse = CASES[case]
    points = make_points(vectors)
    clustering = fit(points, Centroids.of(initial_centroids), StopRule(tolerance))
    assert is_close([row.delta for row in clustering.trace().collect()], deltas)
    assert is_close(clustering.centroids.vectors.tolist(), centroids)
    assert _labels(clustering, points) == labels
    assert rows_of(clustering.summary()) == [
        (len(initial_centroids), len(deltas), True, len(vectors), sse)
    ]


def test_accepts_k_instead_of_initial_centroids(make_points):
    points = make_points([*BLOBS, None])
    assert fit(points, 1).centroids.vectors.tolist() == [[6, 6, 5]]
    assert sorted(rows_of(sweep(points, [1, 8]).summary().select("k", "sse"))) == [
        (1, 616),
        (8, 0),
    ]


def test_labels_can_use_previous_centroids(make_points):
    points = make_points([0, 0.5, 1.75])
    assert _labels(
        fit(points, Centroids.of([[0], [0.5]]), StopRule(0.5)), points, "previous"
    ) == [0, 1, 1]


def test_reports_not_converged_at_max_iterations(make_points):
    summary = (
        fit(make_points(BLOBS), INITIAL_CENTROIDS, StopRule(max_iterations=1))
        .summary()
        .first()
    )
    assert (summary.rounds, summary.converged) == (1, False)


@pytest.mark.parametrize(
    "settings",
    [{"tolerance": -1}, {"tolerance": nan}, {"max_iterations": 0}, {"watch": "sse"}],
)
def test_rejects_invalid_stop_rules(settings):
    with pytest.raises(ValueError):
        StopRule(**settings)


def test_empty_cluster_error_includes_cluster_id(make_points):
    with pytest.raises(ValueError, match="cluster 17 "):
        fit(
            make_points([0, 1, 2]),
            Centroids.of([[100], [1]], ids=[17, 4]),
            on_empty="error",
        )


@pytest.mark.parametrize(
    "bad", [None, (1, 2), (1, None, 3), (1, nan, 3), (1, 2, inf), (-inf, 2, 3)]
)
def test_skips_invalid_vectors_unless_strict(make_points, bad):
    points = make_points([*BLOBS, bad])
    assert fit(points, INITIAL_CENTROIDS, StopRule(1000)).summary().first().n == 8
    with pytest.raises(ValueError, match="unusable vector.*'point_id': 8"):
        fit(points, INITIAL_CENTROIDS, strict=True)


@pytest.mark.parametrize("vectors", [[], [None, (1, 2)]])
def test_rejects_input_without_valid_points_and_releases_cache(
    spark, make_points, vectors
):
    with pytest.raises(ValueError, match="no usable points"):
        fit(make_points(vectors), INITIAL_CENTROIDS)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_sweep_matches_individual_fits_regardless_of_partitioning(make_points):
    vectors = np.random.default_rng(1).normal(size=(200, 2)).round(1)
    initial_centroids = {k: Centroids.of(vectors[:k]) for k in (1, 3, 6)}
    for num_partitions in (1, 5):
        clustering = sweep(
            make_points(vectors).repartition(num_partitions),
            initial_centroids,
            StopRule(0.01),
            trace=True,
        )
        for k, fitted in clustering.fits.items():
            expected = brute.fit_lloyd(vectors, vectors[:k], 0.01)
            assert len(fitted.steps) == expected.iterations and np.allclose(
                fitted.centroids.vectors, expected.centroids
            )
            assert (np.diff([step.sse for step in fitted.steps]) <= 0).all()


@pytest.mark.parametrize("uncombined", [0, 10**6])
def test_tiled_cluster_stats_match_brute_force_for_both_aggregation_paths(
    make_points, monkeypatch, uncombined
):
    monkeypatch.setattr(blocks_module, "MAX_UNCOMBINED_VALUES", uncombined)
    monkeypatch.setattr(blocks_module, "BLOCK_VALUES", 30_000)
    vectors = np.random.default_rng(2).integers(-20, 20, size=(50_001, 3)) * [
        1.0,
        0.1,
        1.0,
    ]
    vectors[::3], vectors[7] = (0.3, 0.3, 0.3), DISTANT_POINT
    weights = 1.0 + np.arange(len(vectors)) % 4
    current_centroids = Centroids.of(
        [(-10, 0, 0), (10, 0, 0), (10, 0, 0), DISTANT_POINT]
    )
    previous_centroids = Centroids.of(vectors[1:5])
    points = (
        make_points(vectors).withColumn("weight", 1 + F.col("point_id") % 4).coalesce(2)
    )
    labels, sq_dists = brute.assign(vectors, current_centroids.vectors)
    with PointBlocks(points, 3, weight_col="weight") as blocks:
        for _ in range(2):
            stats = tally(
                blocks, {0: current_centroids}, earlier={0: previous_centroids}
            )[0]
            assert (stats.n == np.bincount(labels)).all() and (
                stats.weight == np.bincount(labels, weights)
            ).all()
            assert np.allclose(
                stats.sse, np.bincount(labels, weights * sq_dists), rtol=1e-12
            )
            assert np.allclose(
                stats.sums.T,
                [np.bincount(labels, weights * axis) for axis in vectors.T],
                rtol=1e-11,
            )
            assert (
                stats.switched
                == (
                    labels != brute.assign(vectors, previous_centroids.vectors)[0]
                ).sum()
            )


def test_repartitions_blocks_from_single_large_split(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "BLOCK_VALUES", 10_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    for num_splits, expected_tasks in [(1, 6), (4, 4)]:
        with PointBlocks(
            spark.range(0, 600_000, 1, num_splits).selectExpr("array(id) AS features"),
            1,
        ) as blocks:
            count, mean = count_and_mean(blocks)
        assert (blocks.tasks, count, mean) == (expected_tasks, 600_000, 299_999.5)
        assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_fit_recovers_from_cache_eviction(spark, make_points):
    with PointBlocks(make_points(BLOBS).repartition(3), 3) as blocks:
        for state in run_iterations(
            blocks, {2: FitState.starting_at(INITIAL_CENTROIDS)}, StopRule()
        ):
            spark.catalog.clearCache()
    assert state[2].centroids.vectors.tolist() == [[1, 1, 0], [11, 11, 10]]


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(Block(np.array([[0.0, 9.0]])).nearest)
    script = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)(numpy.array([[8.0], [1.0]])))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"[1 0]"


def test_feature_columns_must_exist_and_be_numeric(spark):
    df = spark.sql("SELECT 1 AS a, 2.5BD AS `b.c`, 'x' AS name")
    assert with_features(df, ["b.c", "a"]).first().features == [2.5, 1.0]
    for columns, expected_error in [
        (["a", "z"], "missing"),
        (["name"], "not numeric"),
        ([], "at least one"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            with_features(df, columns)


def test_raises_on_sum_overflow(make_points):
    with pytest.raises(ValueError, match="more than a double"):
        fit(make_points([1.5e308] * 2), Centroids.of([[0]]))


def test_block_packing_prunes_columns_and_avoids_shuffle(spark, sample_dir):
    with PointBlocks(spark.read.parquet(f"{sample_dir}/points.parquet"), 3) as blocks:
        plan = get_physical_plan(blocks.to_rows(lambda _: [], "n long"))
    assert (
        "InMemoryTableScan" in plan
        and "ReadSchema: struct<features:array<double>>" in plan
    )
    assert "Exchange" not in plan


def test_sample_embeddings_produce_expected_clusters(spark, sample_dir):
    clusters = (
        cluster_embeddings(spark, sample_dir).toPandas().sort_values("cluster_id")
    )
    assert list(clusters.n) == [46, 47, 52, 43, 43, 52, 46, 58, 49, 64]
    assert set(clusters["rounds"]) == {9} and clusters.sse.sum() == pytest.approx(
        456.409539
    )


def test_sweep_batches_models_when_total_size_exceeds_limit(make_points, monkeypatch):
    points = make_points(BLOBS)
    initial_centroids = {k: Centroids.of(BLOBS[:k]) for k in (1, 2, 3)}
    single_batch_rows = rows_of(sweep(points, initial_centroids).clusters())
    monkeypatch.setattr("huddle.centroids.MAX_MODEL_VALUES", 9)
    assert is_close(
        rows_of(sweep(points, initial_centroids).clusters()), single_batch_rows
    )
