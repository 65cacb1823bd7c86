"""Test checkpoints and persisted tables under failures, reruns and out-of-order changes."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from huddle import Centroids, StopRule, sweep
from huddle.operators import lloyd
from huddle.plans.resumable import refit_by_period, resumable_sweep
from huddle.plans.upkeep import IncrementalClusterStats, LabelTable
from huddle.queries import inputs, jobs, upkeep
from huddle.runtime import (
    default_settings,
    new_scratch_path,
    get_checkpoint_dir,
    create_local_dataframe,
)
from huddle.sources import versions
from huddle.sources.folders import Journal, is_unfinished
from huddle.sources.tables import read_table
from huddle.sources.versions import KeyedTable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
)
from tests.faults import fail_before_commit

CHANGES_SCHEMA = "change_id long, point_id long, changed_at timestamp_ntz, is_deleted boolean, features array<double>"


def test_scratch_paths_are_unique_and_require_shared_storage_on_cluster(spark):
    def make_yarn_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_yarn_session({"spark.checkpoint.dir": "hdfs:/shared/"}), "x"
    ).startswith("hdfs:/shared/huddle/x-")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_yarn_session({}))


def test_journal_returns_latest_entry(spark, tmp_path):
    for number in range(12):
        assert Journal(spark, str(tmp_path)).last() == (
            {"number": number - 1} if number else None
        )
        Journal(spark, str(tmp_path)).append({"number": number})


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    slow_writer = Journal(spark, str(tmp_path))
    fast_writer = Journal(spark, str(tmp_path))
    assert slow_writer.last() is None
    fast_writer.append({"writer": "fast"})
    with pytest.raises(OSError, match="another writer"):
        slow_writer.append({"writer": "slow"})
    assert slow_writer.last() == {"writer": "fast"}


def test_upsert_compaction_preserves_table_contents(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(6):
        updates = {step: step, step + 1: None, 0: -step}
        table.upsert(
            create_local_dataframe(spark, updates.items(), "key long, value long"),
            step=step,
        )
        expected |= updates
        assert sorted(rows_of(table.read())) == sorted(
            expected.items()
        ) and table.notes() == {"step": step}
    assert (
        sum(part["rows"] for part in _get_committed_parts(spark, tmp_path))
        == 13
        < 2 + 5 * 3
    )


def _get_committed_parts(spark, table_dir) -> list[dict]:
    return Journal(spark, f"{table_dir}/journal").last()["parts"]


def test_unchanged_key_ranges_are_not_shuffled_or_rewritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "RANGE_ROWS", 128)
    table = KeyedTable(spark, str(tmp_path), ["id"], F.col("id"))
    table.replace(spark.range(1024, numPartitions=1).withColumn("value", F.lit(0)))
    unchanged_parts = [
        part for part in _get_committed_parts(spark, tmp_path) if part["start"] != 0
    ]
    for value in range(1, 5):
        table.upsert(
            spark.range(128, numPartitions=1).withColumn("value", F.lit(value))
        )
    assert (
        len(unchanged_parts) == 7
        and _get_committed_parts(spark, tmp_path)[:-2] == unchanged_parts
    )
    assert sorted(rows_of(table.read())) == [
        (key, 4 * (key < 128)) for key in range(1024)
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(table.read())
    assert (
        plan.index("(7 paths)") < plan.index("SortMergeJoin") < plan.index("Exchange")
    )


def test_oversized_key_ranges_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "RANGE_ROWS", 100)
    table = KeyedTable(spark, str(tmp_path), ["id"], F.col("id"))
    table.upsert(spark.range(-1000, 1001, 1000).withColumn("value", F.lit("old")))
    table.upsert(spark.range(-1000, 1000).withColumn("value", F.lit("new")))
    assert max(part["rows"] for part in _get_committed_parts(spark, tmp_path)) < 200
    assert sorted(rows_of(table.read())) == [
        (key, "new") for key in range(-1000, 1000)
    ] + [(1000, "old")]


@pytest.mark.parametrize(
    "name", ["cluster_job", "sweep_job", "clean_and_cluster_job", "label_job"]
)
def test_job_recovers_from_failure_and_is_idempotent(spark, odd_dir, tmp_path, name):
    job = getattr(jobs, name)
    output_dir = str(tmp_path)
    with fail_before_commit():
        job(spark, odd_dir, output_dir)
    first_result = rows_of(job(spark, odd_dir, output_dir))
    reused_files = set(tmp_path.glob("input/*/part-*")) | set(
        tmp_path.glob("result/cleaned/part-*")
    )
    assert_same_rows(job(spark, odd_dir, output_dir), first_result)
    assert reused_files == set(tmp_path.glob("input/*/part-*")) | set(
        tmp_path.glob("result/cleaned/part-*")
    )
    assert not is_unfinished(spark, f"{output_dir}/result")


def test_interrupted_sweep_resumes_from_last_complete_checkpoint(
    make_points, tmp_path, monkeypatch
):
    points = make_points([value**2 for value in range(40)])
    checkpoint_dir = str(tmp_path)
    initial_models = {k: Centroids.of([[value] for value in range(k)]) for k in (1, 4)}
    baseline = rows_of(
        sweep(points, initial_models)
        .clusters()
        .select("k", "cluster_id", "centroid", "rounds")
    )
    with fail_before_commit(after=3):
        resumable_sweep(points, initial_models, checkpoint_dir)
    Path(checkpoint_dir, "progress", "draft-cut-off").write_text('{"setup": "')

    fitted_ks, original_tally = [], lloyd.tally
    monkeypatch.setattr(
        lloyd,
        "tally",
        lambda *args, **kwargs: fitted_ks.extend(args[1])
        or original_tally(*args, **kwargs),
    )
    resumed = resumable_sweep(points, initial_models, checkpoint_dir)
    assert_same_rows(resumed, [(*row, max(row[-1] - 3, 0)) for row in baseline])
    assert_same_rows(
        resumable_sweep(points, initial_models, checkpoint_dir),
        [(*row, 0) for row in baseline],
    )
    assert fitted_ks == [4] * (baseline[-1][-1] - 3)


def test_checkpoint_with_different_initial_centroids_or_tolerance_is_rejected(
    make_points, tmp_path
):
    points = make_points([1, 2])
    initial_models = {1: Centroids.of([[0]])}
    assert resumable_sweep(points, initial_models, str(tmp_path), max_passes=1) is None
    for other_models, stop_rule in [
        ({1: Centroids.of([[1]])}, StopRule()),
        (initial_models, StopRule(0.5)),
    ]:
        with pytest.raises(ValueError, match="other starts or another stop rule"):
            resumable_sweep(points, other_models, str(tmp_path), stop_rule)


def test_refit_resumes_from_latest_version_without_duplicates(make_points, tmp_path):
    def refit():
        year = F.expr("make_date(2020 + point_id, 1, 1)")
        return refit_by_period(
            make_points([0, 4, 8]), Centroids.of([[1]]), year, str(tmp_path)
        )

    with fail_before_commit(after=1):
        refit()
    for _ in range(2):
        model_versions = refit().select("period", "centroid", "n")
        assert_same_rows(
            model_versions,
            [(date(2020 + year, 1, 1), [2.0 * year], year + 1) for year in range(3)],
        )


def test_partial_period_is_refitted_when_new_data_arrives(spark, odd_dir, tmp_path):
    def refit(points, subdir: str):
        quarter = F.trunc(F.to_date("received_at"), "quarter")
        return refit_by_period(
            points,
            inputs.model(spark, odd_dir),
            quarter,
            f"{tmp_path}/{subdir}",
            StopRule(0.5),
        )

    all_points = inputs.points(spark, odd_dir)
    refit(all_points.filter("month(received_at) = 1"), "grown")
    assert_same_rows(refit(all_points, "grown"), rows_of(refit(all_points, "at-once")))


def _make_out_of_order_batches(spark, data_dir: str) -> list:
    changes = read_table(spark, data_dir, "point_changes")
    newer_changes = changes.filter("month(changed_at) > 6")
    older_changes = changes.filter("month(changed_at) <= 6")
    return [
        newer_changes,
        older_changes.filter("is_deleted"),
        changes.limit(0),
        older_changes,
    ]


def test_label_merge_handles_out_of_order_changes_duplicates_and_failures(
    spark, odd_dir, tmp_path
):
    table = LabelTable.create(
        inputs.points(spark, odd_dir), inputs.model(spark, odd_dir), str(tmp_path)
    )
    batches = _make_out_of_order_batches(spark, odd_dir)
    initial_rows = rows_of(table.read())
    with fail_before_commit():
        table.merge(batches[0])
    assert_same_rows(table.read(), initial_rows)
    for batch in batches:
        LabelTable(spark, str(tmp_path)).merge(batch)
    merged = table.read().select("point_id", "cluster_id", "sq_dist", "change_id")
    assert_matches_sql(merged, upkeep.UPSERT_ASSIGNMENTS_SQL, odd_dir)


def test_incremental_stats_handle_out_of_order_changes_duplicates_and_failures(
    spark, odd_dir, tmp_path
):
    points = inputs.points(spark, odd_dir)
    batches = _make_out_of_order_batches(spark, odd_dir)
    stats = IncrementalClusterStats.create(
        points, inputs.model(spark, odd_dir), str(tmp_path)
    )
    with fail_before_commit(after=1):
        stats.apply(batches[0], points)
    assert stats.read().filter("n_before <> n_after").count() == 0
    for batch in batches:
        stats.apply(batch, points)
    updated = stats.read().select("*", *inputs.xyz("mean")).drop("mean")
    assert_matches_sql(updated, upkeep.INCREMENTAL_CLUSTER_STATS_SQL, odd_dir)


def test_deleting_extreme_value_preserves_mean_precision(spark, make_points, tmp_path):
    points = make_points([0.1, 0.3, 1e30])
    stats = IncrementalClusterStats.create(points, Centroids.of([[0]]), str(tmp_path))
    stats.apply(
        create_local_dataframe(
            spark, [(1, 2, datetime(2024, 1, 1), True, None)], CHANGES_SCHEMA
        ),
        points,
    )
    assert rows_of(stats.read()) == [(0, 3, 1, 0, 2, [0.2])]


def test_relabel_is_atomic_and_preserves_tombstones(spark, make_points, tmp_path):
    def read_labels() -> list[tuple]:
        return sorted(rows_of(table.read().select("point_id", "cluster_id")))

    table = LabelTable.create(
        make_points([0, 4, 9]), Centroids.of([[0], [9]]), str(tmp_path)
    )
    table.merge(
        create_local_dataframe(
            spark, [(5, 2, datetime(2024, 2, 1), True, None)], CHANGES_SCHEMA
        )
    )
    with fail_before_commit():
        table.relabel(Centroids.of([[0], [5]]))
    assert read_labels() == [(0, 0), (1, 0)] and table.model.vectors.tolist() == [
        [0],
        [9],
    ]
    assert rows_of(
        table.relabel(Centroids.of([[0], [5]])).select("point_id", "old_cluster_id")
    ) == [(1, 0)]
    older_changes = [
        (6, 2, datetime(2024, 1, 1), False, [1.0]),
        (7, 3, datetime(2024, 1, 1), False, [3.0]),
    ]
    table.merge(create_local_dataframe(spark, older_changes, CHANGES_SCHEMA))
    assert read_labels() == [(0, 0), (1, 1), (3, 1)]
