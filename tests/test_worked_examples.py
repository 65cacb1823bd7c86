"""Tests that check queries on small datasets against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from huddle import Centroids
from huddle.operators.labels import compute_label_purity
from huddle.queries import anomalies, profiles, quality
from huddle.runtime import create_local_dataframe
from tests.compare import assert_same_rows

LIVE_CENTROIDS = {1: [0.0, 0.0, 0.0], 2: [10.0, 0.0, 0.0]}
NEXT_CENTROIDS = {1: [-1.0, 0.0, 0.0], 2: [8.0, 0.0, 0.0], 3: [14.0, 0.0, 0.0]}

# (sensor_id, month, features). Squared distances under the live model: 0.25, 25 (cluster 1); 24.25, 4, 4 (cluster 2).
READINGS = [
    (7, 1, [-0.5, 0.0, 0.0]),
    (7, 1, [5.0, 0.0, 0.0]),
    (7, 1, [5.5, 0.0, 2.0]),
    (8, 3, [12.0, 0.0, 0.0]),
    (None, 3, [12.0, 0.0, 0.0]),
    (8, 3, [nan, 0.0, 3.0]),
    (8, 3, [1.0, None, nan]),
    (8, 3, [nan, nan, nan]),
]


@pytest.fixture
def tables_of(tmp_path):
    def write_input_tables(readings: list[tuple]) -> str:
        models = {"live": LIVE_CENTROIDS, "next": NEXT_CENTROIDS}
        tables = {
            "points": [
                {
                    "point_id": point_id,
                    "sensor_id": sensor,
                    "received_at": datetime(2024, month, 9),
                    "features": vector,
                }
                for point_id, (sensor, month, vector) in enumerate(readings)
            ],
            "model_centroids": [
                {"model_name": name, "cluster_id": i, "centroid": model[i]}
                for name, model in models.items()
                for i in model
            ],
            "start_centroids": [
                {"k": 10, "cluster_id": i, "centroid": LIVE_CENTROIDS[i]}
                for i in LIVE_CENTROIDS
            ],
        }
        for name, rows in tables.items():
            pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_input_tables


def test_sensor_cluster_mix(spark, tables_of):
    expected = [(7, 3, 2, 1, 2 / 3, 16.5), (8, 1, 1, 2, 1.0, 4.0)]
    assert_same_rows(profiles.sensor_cluster_mix(spark, tables_of(READINGS)), expected)


def test_cluster_map_cells(spark, tables_of):
    expected = [
        (-1, 0, 1, 1, 1, 1.0, 0.0),
        (5, 0, 2, 2, 1, 0.5, 2.0),
        (12, 0, 2, 1, 2, 1.0, 0.0),
    ]
    assert_same_rows(profiles.cluster_map_cells(spark, tables_of(READINGS)), expected)


def test_cluster_drift_by_month(spark, tables_of):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected = [
        (january, 1, 2, 2 / 3, None, 12.625, 2.25**2),
        (january, 2, 1, 1 / 3, None, 24.25, 24.25),
        (march, 1, 0, 0.0, 2 / 3, None, None),
        (march, 2, 2, 1.0, 1 / 3, 4.0, 4.0),
    ]
    assert_same_rows(
        profiles.cluster_drift_by_month(spark, tables_of(READINGS)), expected
    )


def test_match_clusters(spark, tables_of):
    expected = [
        (1, 1, 1, 1, 1 / 2, True),
        (2, 1, 2, 1, 1 / 3, False),
        (3, 2, 2, 2, 2 / 3, True),
    ]
    assert_same_rows(quality.match_clusters(spark, tables_of(READINGS)), expected)


def test_fill_missing_coordinates(spark, tables_of):
    # The fit converges with the first three readings in cluster 1, at (10/3, 0, 2/3), and cluster 2 at (12, 0, 0).
    expected = [(5, 1, 10 / 3, 0.0, 3.0, 1), (6, 1, 1.0, 0.0, 2 / 3, 2)]
    assert_same_rows(
        anomalies.fill_missing_coordinates(spark, tables_of(READINGS)), expected
    )


def test_distance_outliers(spark, tables_of):
    # The p99 of 200 distances is the 198th. A singleton cluster's only distance is its p99, so it is never an outlier.
    readings = [(7, 1, [0.0, 0.0, float(z)]) for z in range(1, 201)] + [
        (8, 1, [999.0, 0.0, 0.0])
    ]
    expected = [(198, 7, 1, 199.0**2, 198.0**2), (199, 7, 1, 200.0**2, 198.0**2)]
    assert_same_rows(anomalies.distance_outliers(spark, tables_of(readings)), expected)


def test_label_purity(spark):
    labelled = [
        ("zinc", [0.0]),
        ("iron", [1.0]),
        (None, [1.0]),
        ("zinc", [9.0]),
        ("zinc", [8.0]),
        ("iron", [7.0]),
    ]
    points = create_local_dataframe(
        spark,
        [*labelled, (None, [50.0]), ("iron", [nan])],
        "label string, features array<double>",
    )
    expected = [(0, 2, "iron", 1 / 2), (1, 3, "zinc", 2 / 3)]
    assert_same_rows(
        compute_label_purity(points, Centroids.of([[0], [9], [50]]), "label"), expected
    )
