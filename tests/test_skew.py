"""Check that operators that split skewed groups return the same results regardless of partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby
from math import ceil, inf

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle import Centroids, StopRule
from huddle.operators.groups import fit_per_group, with_equal_group_weights
from huddle.operators.ordering import (
    exact_percentiles,
    range_partition,
    paginate,
    with_row_numbers,
)
from huddle.operators.profiles import estimate_distinct_counts
from huddle.operators.stays import sessionize_by_cluster
from huddle.operators.trimming import fit_trimmed
from huddle.queries import exports, inputs, profiles, text
from huddle.runtime import broadcast_if_small, default_settings, create_local_dataframe
from huddle.sources.reports import (
    format_arrow_line,
    build_member_lines,
    write_member_lines,
)
from tests import brute_force as brute
from tests.compare import assert_same_rows, get_physical_plan, rows_of, read_part_lines


def test_hot_key_is_split_across_chunks_with_consecutive_row_numbers(
    spark, many_chunks
):
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, id % 7, 3) AS key", "-id AS position"
    )
    chunk_sizes = rows_of(
        range_partition(df, ["key", "position"]).groupBy("_chunk").count()
    )
    assert max(size for _, size in chunk_sizes) < 3000 / 4
    numbered_rows = sorted(
        rows_of(with_row_numbers(df, ["key"], ["position"], "number"))
    )
    for _, group in groupby(numbered_rows, key=lambda row: row[0]):
        row_numbers = [number for _, _, number in group]
        assert row_numbers == list(range(len(row_numbers)))


def test_member_lines_are_bounded_complete_and_ordered(make_points, many_chunks):
    labelled = make_points(range(500)).withColumn(
        "cluster_id", (F.col("point_id") % 50 == 0).cast("long")
    )
    lines = rows_of(build_member_lines(labelled, "point_id", per_line=7))
    assert [row[:3] for row in lines] == [(0, line, 7) for line in range(70)] + [
        (1, 0, 7),
        (1, 1, 3),
    ]
    members = [
        value for row in lines for (value,) in brute.parse_vectors("".join(row[-1]))
    ]
    assert members == sorted(
        range(500), key=lambda point_id: (point_id % 50 == 0, point_id)
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_pages_are_not_split_at_chunk_or_batch_boundaries(
    spark, many_chunks, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "huddle.operators.ordering._MAX_BROADCAST_PAGE_ROWS", max_broadcast_rows
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pages = rows_of(
            paginate(
                spark.range(400).selectExpr("id div 390 AS key", "id"),
                ["key"],
                "id",
                150,
            ).select("rows.id")
        )
    assert pages == [
        (list(range(*bounds)),)
        for bounds in [(0, 150), (150, 300), (300, 390), (390, 400)]
    ]


def test_sorted_members_are_not_reshuffled(spark, odd_dir):
    assert "partitioning(" not in get_physical_plan(
        exports.cluster_members(spark, odd_dir)
    )
    plan = get_physical_plan(exports.order_clusters(spark, odd_dir))
    assert (
        plan.rindex("partitioning(") < plan.index("partial_count")
        and "features" not in plan
    )


def test_scan_k_values_does_not_group_vectors(spark, odd_dir, monkeypatch):
    dataframe_cls = type(spark.range(1))
    grouped_columns = []
    for method_name in ("groupBy", "distinct", "dropDuplicates"):
        original = getattr(dataframe_cls, method_name)
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            lambda df, *args, method=original: grouped_columns.extend(df.columns)
            or method(df, *args),
        )
    text.scan_k_values(spark, odd_dir)
    assert set(grouped_columns) == {"line", "k"}


def test_partitioned_write_preserves_member_order(make_points, many_chunks, tmp_path):
    labelled = make_points(range(600)).selectExpr(
        "*", "point_id % 2 AS k", "point_id % 13 AS cluster_id"
    )
    write_member_lines(
        build_member_lines(labelled, "point_id", ["k"], per_line=5),
        f"{tmp_path}/text",
        format_arrow_line(),
        ["k"],
    )
    written = [
        value
        for (value,) in brute.parse_vectors(
            "".join(read_part_lines(f"{tmp_path}/text/k=1"))
        )
    ]
    assert written == sorted(
        range(1, 600, 2), key=lambda point_id: (point_id % 13, point_id)
    )


@pytest.mark.parametrize("sortable", [1, 10**6])
def test_percentiles_are_exact(spark, sortable):
    rng = np.random.default_rng(5)
    groups = {
        "heavy tails": rng.standard_cauchy(1001) ** 3,
        "crowded": 1e9 + rng.random(500) * 1e-4,
        "repeats": np.array([0.0, -0.0] * 200 + [-1.0, 5e-324, inf]),
        "single": np.array([-4.5]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_dataframe(spark, rows, "name string, v double")
    result = exact_percentiles(df, ["name"], "v", [1, 50, 99, 100], sortable)
    assert sorted(rows_of(result)) == sorted(
        (name, percent, np.sort(values)[ceil(percent * len(values) / 100) - 1])
        for name, values in groups.items()
        for percent in (1, 50, 99, 100)
    )


@pytest.mark.parametrize("typical_run", [1, 4, 300])
def test_sessions_are_merged_across_chunks(spark, many_chunks, typical_run):
    rng = np.random.default_rng(typical_run)
    sensors = rng.choice([1, 2, 2, 2, 2, 3, 4], 1200)
    clusters = (rng.random(1200) < 1 / typical_run).cumsum() % 3
    timestamps = [datetime(2024, 1, 1) + timedelta(hours=i // 400) for i in range(1200)]
    rows = list(zip(sensors.tolist(), timestamps, range(1200), clusters.tolist()))
    expected = []
    for sensor_id, readings in groupby(sorted(rows), key=lambda row: row[0]):
        sessions = [
            list(session) for _, session in groupby(readings, key=lambda row: row[3])
        ]
        for session_no, session in enumerate(sessions, 1):
            next_cluster_id = (
                sessions[session_no][0][3] if session_no < len(sessions) else None
            )
            expected.append(
                (
                    sensor_id,
                    session_no,
                    session[0][3],
                    len(session),
                    session[0][1],
                    session[-1][1],
                    next_cluster_id,
                )
            )
    labelled = create_local_dataframe(
        spark, rows, "sensor long, time timestamp_ntz, id long, cluster_id long"
    )
    assert_same_rows(sessionize_by_cluster(labelled, "sensor", "time", "id"), expected)


@pytest.mark.parametrize(("max_group_rows", "groups_per_wave"), [(100, 10), (1, 15)])
def test_distributed_fit_of_large_groups_matches_single_task_fit(
    spark, odd_dir, max_group_rows, groups_per_wave
):
    def fit_models(**kwargs):
        return fit_per_group(
            inputs.points(spark, odd_dir).repartition(3),
            3,
            3,
            "sensor_id",
            "point_id",
            **kwargs,
        )

    assert_same_rows(
        fit_models(max_group_rows=max_group_rows, groups_per_wave=groups_per_wave),
        rows_of(fit_models()),
    )


@pytest.mark.parametrize("max_broadcast", [1, 4, 20])
def test_hot_and_null_key_weights_match_with_and_without_broadcast(
    spark, odd_dir, max_broadcast
):
    def compute_weights(**kwargs):
        weighted = with_equal_group_weights(
            inputs.points(spark, odd_dir), 3, "sensor_id", **kwargs
        )
        return weighted.select("point_id", "weight")

    assert "Window" in get_physical_plan(
        compute_weights(max_broadcast=max_broadcast)
    ) and "Window" not in get_physical_plan(compute_weights())
    assert_same_rows(
        compute_weights(max_broadcast=max_broadcast), rows_of(compute_weights())
    )


@pytest.mark.parametrize("max_border_values", [1, 10**6])
def test_trimming_is_exact_with_tied_distances_at_cutoff(
    make_points, max_border_values
):
    vectors = np.array([[-3.0], [3.0], [0.0], [103.0], [97.0]] * 20)
    initial_centroids = Centroids.of([[0], [100]])
    stop_rule = StopRule(10)
    points = (
        make_points(vectors)
        .withColumn("point_id", F.col("point_id") - 90)
        .repartition(3)
    )
    clusters = fit_trimmed(
        points,
        initial_centroids,
        "point_id",
        stop_rule,
        percent=33,
        max_border_values=max_border_values,
    )
    expected = brute.fit_trimmed_kmeans(
        vectors, initial_centroids.vectors, stop_rule.tolerance, percent=33
    )
    assert_same_rows(
        clusters.selectExpr("centroid[0]", "n", "sse", "n_trimmed", "rounds"), expected
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(200_000).selectExpr(
        "0L AS cluster_id", "array(double(id)) AS features", "id div 4 AS sensor"
    )
    ((_, _, *counts),) = rows_of(estimate_distinct_counts(df, 1, "sensor"))
    ((_, _, *counts_with_duplicates),) = rows_of(
        estimate_distinct_counts(df.union(df).repartition(3), 1, "sensor")
    )
    assert (
        counts == counts_with_duplicates == pytest.approx([200_000, 50_000], rel=0.03)
    )


def test_join_side_is_broadcast_only_within_row_limit(spark):
    def uses_broadcast_join(max_rows: int) -> bool:
        right_df = broadcast_if_small(spark.range(100), max_rows)
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(10).hint("merge").join(right_df, "id")
        )

    assert uses_broadcast_join(100) and not uses_broadcast_join(99)


def test_cluster_sample_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(profiles.cluster_sample(spark, sample_dir))
    assert plan.index("Exchange hashpartitioning(cluster_id") < plan.index(
        "row_number(), 20, Partial"
    )


def test_cluster_exemplars_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(profiles.cluster_exemplars(spark, sample_dir))
    assert plan.index("Exchange hashpartitioning(cluster_id") < plan.index(
        "row_number(), 5, Partial"
    )
