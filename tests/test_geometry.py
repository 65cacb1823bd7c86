from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.functions.draws import poisson_weights, uniform
from huddle.functions.geometry import locate
from huddle.functions.tiles import Tiles, spatial_order
from tests import brute_force as brute


@settings(max_examples=120, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    width=st.sampled_from([1, 2, 3, 6, 32]),
    k=st.sampled_from([1, 2, 9, 300]),
    levels=st.sampled_from([1, 3, 40]),
    step=st.sampled_from([1.0, 0.1, 1e-9, 1e-170, 1e100, 1e200]),
    offset=st.sampled_from([0.0, -7.3, 1e9]),
    tie=st.sampled_from([0.0, 1e-9, 0.2]),
)
def test_optimized_nearest_centroid_searches_match_brute_force(
    seed, width, k, levels, step, offset, tie
):
    """Cover distance ties on coarse grids, precision loss from large offsets and overflow from large steps."""
    rng = np.random.default_rng(seed)
    points, centroids = (
        offset + step * rng.integers(levels, size=(count, width)) for count in (1500, k)
    )
    with np.errstate(all="ignore"):
        if width <= 6:
            points = points[spatial_order(points.T)]
        expected_labels, expected_sq_dists = brute.assign(points, centroids, tie)
        actual_labels, actual_sq_dists = locate(points.T.copy(), centroids, tie)
        assert (Tiles(points.T.copy()).nearest(centroids, tie) == expected_labels).all()
    assert (actual_labels == expected_labels).all() and (
        actual_sq_dists == expected_sq_dists
    ).all()


def test_most_tiles_map_to_single_centroid_despite_outliers():
    rng = np.random.default_rng(0)
    centroids = rng.uniform(-100, 100, (10, 3))
    points = (centroids[rng.integers(10, size=50_000)] + rng.normal(size=(50_000, 3))).T
    points[2, :20] = 1e12
    assert (
        Tiles(points[:, spatial_order(points)]).owners(centroids) >= 0
    ).mean() > 0.95


def test_random_samples_match_expected_distributions_and_are_uncorrelated():
    ids = np.arange(-50_000, 50_000) + 2**33
    first, second = uniform(ids, 1), uniform(ids, 2)
    assert (first == uniform(ids, 1)).all() and 0 < first.min() and first.max() < 1
    assert np.histogram(first, 10)[0] == pytest.approx(10_000, rel=0.04)
    assert (
        abs(np.corrcoef(first, second)[0, 1]) < 0.02
        and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.02
    )
    assert (
        poisson_weights(ids, 3).mean(),
        poisson_weights(ids, 3).var(),
    ) == pytest.approx((1, 1), abs=0.02)
