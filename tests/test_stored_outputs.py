"""Tests for the side outputs that queries write in addition to their results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from huddle import Centroids
from huddle.queries import anomalies, fits, labelling, text, variants
from huddle.queries.inputs import xyz
from huddle.sources.reports import read_report
from huddle.sources.tables import read_table
from tests import brute_force as brute
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_dropped_lines_are_quarantined_unchanged(spark, odd_dir, output):
    text.clean_reject_report(spark, odd_dir, output)
    raw = read_table(spark, odd_dir, "raw_lines")
    dropped = raw.join(text.filter_numeric(spark, odd_dir), "line_id", "left_anti")
    quarantine = spark.read.parquet(output)
    assert_same_rows(quarantine.drop("outcome"), rows_of(dropped))
    assert set(quarantine.toPandas().outcome) == {"blank", "short", "not_numeric"}


def test_labelled_rows_are_partitioned_by_cluster_and_keep_input_columns(
    spark, odd_dir, output
):
    labels = (
        labelling.assign_nearest(spark, odd_dir, output).select("cluster_id").distinct()
    )
    assert len(list(Path(output).glob("cluster_id=*"))) == labels.count()
    points = read_table(spark, odd_dir, "points")
    assert_same_rows(
        spark.read.parquet(output).select(*points.columns), rows_of(points)
    )


def test_every_spectrum_is_labelled_or_quarantined(spark, odd_dir, output):
    fits.cluster_wide_vectors(spark, odd_dir, output)
    spectra = read_table(spark, odd_dir, "spectra")
    labelled, quarantine = (
        spark.read.parquet(f"{output}/{subdir}")
        for subdir in ("clusters", "quarantine")
    )
    assert_same_rows(
        labelled.select(*spectra.columns).union(quarantine.drop("fault")),
        rows_of(spectra),
    )
    assert set(quarantine.toPandas().fault) == {"missing", "wrong_width", "not_finite"}
    sizes = (
        spark.read.parquet(f"{output}/centroids")
        .where("n > 0")
        .select("cluster_id", "n")
    )
    assert_same_rows(labelled.groupBy("cluster_id").count(), rows_of(sizes))


def test_sweep_centroid_table_matches_text_report(spark, odd_dir, output):
    fits.kmeans_sweep(spark, odd_dir, output)
    stored = Centroids.sets_from_table(spark.read.parquet(f"{output}/centroids"), "k")
    reported = read_report(spark, f"{output}/report")
    assert list(stored) == list(reported) == [1, 2, 3, 10]
    assert all(stored[k].to_json() == reported[k].to_json() for k in stored)


def test_best_trial_is_saved_as_model(spark, odd_dir, output):
    best = (
        fits.best_of_restarts(spark, odd_dir, output)
        .where("is_best")
        .select("cluster_id", "x", "y", "z")
    )
    assert_same_rows(
        spark.read.parquet(output).select("cluster_id", *xyz("centroid")), rows_of(best)
    )


def test_standardized_model_stores_scaling_parameters(spark, odd_dir, output):
    variants.standardized_kmeans(spark, odd_dir, output)
    stored = spark.read.parquet(output).first()
    points = brute.load(odd_dir)[1]
    assert np.allclose(
        [stored.means, stored.deviations], [points.mean(axis=0), points.std(axis=0)]
    )
    assert np.allclose(
        stored.centroid,
        np.multiply(stored.scaled_centroid, stored.deviations) + stored.means,
    )


def test_radii_are_stored_with_all_centroids(spark, odd_dir, output):
    used_radii = anomalies.novelty_detection(spark, odd_dir, output).select(
        "cluster_id", "radius"
    )
    stored = spark.read.parquet(output)
    assert len(Centroids.from_table(stored)) == 10
    assert set(rows_of(used_radii)) <= set(
        rows_of(stored.select("cluster_id", "radius"))
    )


def test_classifier_stores_mean_vector_per_material(spark, odd_dir, output):
    labelling.nearest_centroid_classifier(spark, odd_dir, output)
    materials = brute.load(odd_dir, "spectra", 32)[0].groupby("material")
    expected = [
        (material, np.stack(rows.features).mean(axis=0)) for material, rows in materials
    ]
    assert_same_rows(spark.read.parquet(output).select("label", "centroid"), expected)
