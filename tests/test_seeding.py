from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from huddle.operators import extremes
from huddle.operators.blocks import PointBlocks
from huddle.operators.seeding import draw_distinct, draw_rows, draw_starts
from huddle.operators.summaries import select_representative_seeds
from tests import brute_force as brute

with_and_without_ids = pytest.mark.parametrize("id_col", ["point_id", None])


def _values(seeds) -> list[float]:
    return [seed.features[0] for seed in seeds]


@with_and_without_ids
def test_sampling_depends_on_seed_but_not_partitioning(make_points, id_col):
    points = make_points([*range(100), None])
    sample = draw_rows(points.coalesce(1), 1, 5, id_col)
    assert sample == draw_rows(points.repartition(4), 1, 5, id_col)
    assert sample != draw_rows(points, 1, 5, id_col, seed=-1)


@with_and_without_ids
def test_rows_are_sampled_without_replacement(make_points, id_col):
    points = make_points([1, 1, 1, 5, None])
    assert sorted(_values(draw_rows(points, 1, 4, id_col))) == [1, 1, 1, 5]
    for k in (0, 5):
        with pytest.raises(ValueError, match="k"):
            draw_rows(points, 1, k, id_col)
    with pytest.raises(ValueError, match="0 usable points"):
        draw_rows(points, 2, 1, id_col)


@with_and_without_ids
def test_vectors_are_sampled_in_proportion_to_frequency(make_points, id_col):
    sample_counts = Counter(
        _values(draw_rows(make_points([*range(1, 2001), *[0] * 1000]), 1, 300, id_col))
    )
    assert 70 < sample_counts.pop(0) < 130 and set(sample_counts.values()) == {1}


@with_and_without_ids
def test_distinct_sampling_includes_rare_vectors(make_points, id_col):
    points = make_points([0.0, -0.0] * 300 + [5, 7])
    assert sorted(_values(draw_distinct(points, 1, 3, id_col))) == [0, 5, 7]
    with pytest.raises(ValueError, match="3 distinct points"):
        draw_distinct(points, 1, 4, id_col)


@pytest.mark.parametrize("listed", [3, 1000])
def test_farthest_first_breaks_ties_by_id_and_stops_when_no_distinct_vectors_remain(
    make_points, monkeypatch, listed
):
    monkeypatch.setattr(extremes, "SHORTLIST_LENGTH", listed)
    vectors = np.random.default_rng(4).integers(3, size=(64, 2)).astype(float)
    seeds = extremes.farthest_first(
        make_points(vectors).repartition(3), 2, 20, "point_id"
    )
    assert len(seeds) == 9 and [
        (seed.id, seed.score) for seed in seeds
    ] == brute.farthest_first(vectors, 20)


def test_farthest_first_preserves_signed_zero(make_points):
    seeds = extremes.farthest_first(make_points([-0.0, 0.0, 5, 5, 5]), 1, 3, "point_id")
    assert (
        repr([(seed.id, seed.features) for seed in seeds])
        == "[(0, [-0.0]), (2, [5.0])]"
    )


def test_representative_seeds_require_enough_distinct_vectors(make_points):
    with PointBlocks(
        make_points([10.0**power for power in range(0, 40, 4)] * 100),
        1,
        id_col="point_id",
    ) as blocks:
        assert len(set(_values(select_representative_seeds(blocks, 10)))) == 10
        with pytest.raises(ValueError, match="10 distinct points"):
            select_representative_seeds(blocks, 11)


def test_initial_centroids_use_most_common_dimension_and_are_nested(make_points):
    points = make_points(
        [(1, 1), (2, 2), (3, 3), (4, 4, 4), [], [], [], [], None, *[(None, 1, 1)] * 5]
    )
    initial_models = draw_starts(points, [3, 1, 3])
    assert list(initial_models) == [1, 3] and sorted(
        initial_models[3].vectors.tolist()
    ) == [[1, 1], [2, 2], [3, 3]]
    assert (initial_models[1].vectors == initial_models[3].vectors[:1]).all()
