from __future__ import annotations

import re
from math import inf, nan

import numpy as np
import pytest

from huddle import Centroids, assign, centroids, runtime
from huddle.operators import assignment
from huddle.operators.anomalies import find_ambiguous_points
from huddle.operators.labels import classify, fit_label_centroids
from huddle.queries import inputs
from huddle.runtime import create_local_dataframe
from tests import brute_force as brute
from tests.compare import get_physical_plan, rows_of

GRID_POINTS = np.random.default_rng(3).integers(-4, 5, size=(300, 2)) / 10
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [nan, 1.0],
    [1.0, -inf],
]


def _expected_assignments(model: Centroids) -> list[tuple]:
    labels, sq_dists = brute.assign(GRID_POINTS, model.vectors)
    return [(None, None)] * len(INVALID_VECTORS) + list(
        zip(model.ids[labels], sq_dists)
    )


def _labels(assigned_df) -> list[tuple]:
    return rows_of(assigned_df.orderBy("point_id").select("cluster_id", "sq_dist"))


@pytest.mark.parametrize("codegen_terms", [0, 1000])
def test_assign_exactly_matches_brute_force_with_and_without_codegen(
    make_points, monkeypatch, codegen_terms
):
    monkeypatch.setattr(assignment, "MAX_CODEGEN_TERMS", codegen_terms)
    model = Centroids.of(
        [*GRID_POINTS[:9], GRID_POINTS[0], (1e-7, -1e22)], ids=[2**40, *range(9), -5]
    )
    assigned_df = assign(
        assign(make_points([*INVALID_VECTORS, *GRID_POINTS]), Centroids.of([(0, 0)])),
        model,
    )
    assert assigned_df.columns == ["point_id", "features", "cluster_id", "sq_dist"]
    assert _labels(assigned_df) == _expected_assignments(model)
    assert _labels(assign(make_points(INVALID_VECTORS), model)) == [(None, None)] * len(
        INVALID_VECTORS
    )


@pytest.mark.parametrize("codegen_terms", [0, 1000])
def test_assign_two_nearest_breaks_ties_by_lowest_id(
    make_points, monkeypatch, codegen_terms
):
    monkeypatch.setattr(assignment, "MAX_CODEGEN_TERMS", codegen_terms)
    model = Centroids.of([*GRID_POINTS[:9], GRID_POINTS[0]], ids=range(-6, 24, 3))
    expected = []
    for point_id, (vector, sq_dists) in enumerate(
        zip(GRID_POINTS, brute.squared_distances(GRID_POINTS, model.vectors))
    ):
        (nearest_sq_dist, nearest_id), (second_sq_dist, second_id) = sorted(
            zip(sq_dists, model.ids)
        )[:2]
        expected.append(
            (
                point_id,
                list(vector),
                nearest_id,
                nearest_sq_dist,
                second_id,
                second_sq_dist,
            )
        )
    assert (
        sorted(
            rows_of(
                assignment.assign_two_nearest(
                    make_points([*GRID_POINTS, *INVALID_VECTORS]), model
                )
            )
        )
        == expected
    )
    overflow_df = assignment.assign_two_nearest(make_points([(1e200, 0)]), model)
    assert rows_of(overflow_df.drop("features")) == [(0, -6, inf, -3, inf)]


def test_find_ambiguous_points_uses_codegen_for_small_model(spark, sample_dir, capsys):
    ambiguous_df = find_ambiguous_points(
        inputs.points(spark, sample_dir), inputs.model(spark, sample_dir)
    )
    ambiguous_df.explain("codegen")
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    plan = get_physical_plan(ambiguous_df)
    assert int(method_size) < 8000 and plan.count("sort_array(") == 1
    assert not any(node in plan for node in ("Exchange", "Join", "Python"))


@pytest.mark.parametrize("width", [1, 3, 8, 15, 23, 31])
def test_largest_codegen_models_stay_under_jit_method_size_limit(
    spark, sample_dir, capsys, width
):
    k = (assignment.MAX_CODEGEN_TERMS - 2 * width) // (width + 1)
    model = Centroids.of(np.random.default_rng(0).random((k, width)))
    assignment.members(inputs.points(spark, sample_dir), model).explain("codegen")
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_size) < 8000


def test_paged_assignment_matches_brute_force(spark, make_points):
    model = Centroids.of(GRID_POINTS[:25], ids=range(100, 0, -4))
    assigned_df = assignment.assign_from_table(
        make_points([*INVALID_VECTORS, *GRID_POINTS]),
        model.to_table(spark),
        page_values=20,
    )
    assert assigned_df.columns == ["point_id", "features", "cluster_id", "sq_dist"]
    assert _labels(assigned_df) == _expected_assignments(model)


def test_high_and_low_cardinality_label_indexing_match(spark):
    rows = [(f"label {i % 37}", vector) for i, vector in enumerate(GRID_POINTS)]
    points = create_local_dataframe(
        spark, rows, "label string, features array<double>"
    ).coalesce(1)
    low_cardinality_df, high_cardinality_df = (
        fit_label_centroids(points, 2, "label", few_labels=limit) for limit in (100, 5)
    )
    assert sorted(rows_of(low_cardinality_df.select("label", "cluster_id"))) == sorted(
        rows_of(high_cardinality_df.select("label", "cluster_id"))
    )
    assert sorted(rows_of(classify(points, 2, low_cardinality_df))) == sorted(
        rows_of(classify(points, 2, high_cardinality_df))
    )
    with pytest.raises(ValueError, match="no usable row"):
        fit_label_centroids(points, 3, "label")


def test_single_centroid_yields_no_ambiguous_points(make_points):
    assert (
        find_ambiguous_points(
            make_points(GRID_POINTS), Centroids.of(GRID_POINTS[:1])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("vectors", "ids", "complaint"),
    [
        ([], None, "no centroids"),
        ([[1, 2], [1]], None, "widths"),
        ([[1], None], None, "widths"),
        ([[nan]], None, "finite"),
        ([[None]], None, "finite"),
        ([[1], [2]], [4, 4], "id of its own"),
    ],
)
def test_rejects_invalid_models(vectors, ids, complaint):
    with pytest.raises(ValueError, match=complaint):
        Centroids.of(vectors, ids)


def test_from_table_rejects_oversized_models(spark, monkeypatch):
    centroids_df = Centroids.of(GRID_POINTS).to_table(spark)
    monkeypatch.setattr(centroids, "MAX_MODEL_VALUES", 100)
    with pytest.raises(ValueError, match="600 coordinates"):
        Centroids.from_table(centroids_df)
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 10)
    with pytest.raises(ValueError, match="more than 10 centroids"):
        Centroids.from_table(centroids_df)


def test_assignment_plan_has_no_shuffle_join_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        inputs.load_live_assignments(spark, sample_dir)
        .filter("sq_dist > 900 AND sensor_id = 5")
        .select("cluster_id")
    )
    assert not any(node in plan for node in ("Exchange", "Join", "Python"))
    assert (
        "EqualTo(sensor_id,5)" in plan
        and "struct<sensor_id:bigint,features:array<double>>" in plan
    )
    assert plan.count("least(") == 1
