"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from huddle import Centroids
from huddle.operators.assignment import members
from huddle.queries import inputs, streams
from huddle.runtime import create_local_dataframe
from huddle.sources import versions
from huddle.sources.folders import Journal
from huddle.sources.tables import read_table
from huddle.sources.versions import KeyedTable
from huddle.streaming import arrivals, figures
from huddle.streaming.arrivals import (
    run_available_now,
    read_file_stream,
    split_by_range,
)
from huddle.streaming.episodes import EpisodeTable
from huddle.streaming.lines import CleanedLineTable, LabelledLineTable
from huddle.streaming.online import OnlineModel
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.faults import fail_after_commit, fail_before_commit


@pytest.fixture
def rough_ride(spark, tmp_path):
    """Stream a DataFrame to a job as three shuffled files, injecting one failure after a commit and one before."""

    def run_with_failures(df, build_writer) -> None:
        def run() -> None:
            stream = read_file_stream(
                spark, f"{tmp_path}/inbox", df.schema, files_per_batch=1
            )
            run_available_now(spark, build_writer(stream), f"{tmp_path}/checkpoint")

        df.repartition(3).write.parquet(f"{tmp_path}/inbox")
        with fail_after_commit():
            run()
        with fail_before_commit(after=1):
            run()
        run()

    return run_with_failures


def test_each_line_is_kept_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, rough_ride
):
    raw = read_table(spark, odd_dir, "raw_lines")
    cleaned = CleanedLineTable(spark, f"{tmp_path}/table")
    rough_ride(raw, cleaned.following)
    assert_matches_sql(cleaned.kept(), streams.STREAM_CLEAN_SQL, odd_dir)
    dropped = (
        raw.join(cleaned.kept(), "line_id", "left_anti")
        .select("line_id", "line")
        .distinct()
    )
    assert_same_rows(cleaned.quarantined().drop("outcome"), rows_of(dropped))


def test_deduplicates_across_all_batches_and_after_compaction(spark, tmp_path):
    cleaned = CleanedLineTable(spark, str(tmp_path))

    def append_batch(*ids: int) -> list[int]:
        cleaned.append(
            create_local_dataframe(
                spark,
                [(line_id, "t,1,2,3") for line_id in ids],
                "line_id long, line string",
            )
        )
        return sorted(line_id for line_id, _ in rows_of(cleaned.kept()))

    assert append_batch() == []
    assert append_batch(-5, 10, 10) == [-5, 10]
    assert append_batch(20) == [-5, 10, 20]
    assert append_batch(20, 15) == append_batch(15, 10) == [-5, 10, 15, 20]
    assert append_batch(*range(30, 40)) == [-5, 10, 15, 20, *range(30, 40)]
    assert len(Journal(spark, f"{tmp_path}/journal").last()["parts"]) == 2
    assert append_batch(-5, 15, 0, 21) == [-5, 0, 10, 15, 20, 21, *range(30, 40)]


def test_old_duplicate_in_every_batch_does_not_cause_full_table_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "RANGE_ROWS", 20)
    files_read = []
    original_read = versions.VersionedTable.read

    def read_and_count_files(table, around=None):
        df = original_read(table, around)
        files_read.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(versions.VersionedTable, "read", read_and_count_files)
    cleaned = CleanedLineTable(spark, str(tmp_path))
    for start_id in range(0, 128, 8):
        lines = [
            (line_id, "t,1,2,3") for line_id in (0, *range(start_id, start_id + 8))
        ]
        cleaned.append(
            create_local_dataframe(spark, lines, "line_id long, line string").coalesce(
                1
            )
        )
    assert max(files_read) <= 3 and files_read[-8:] == [1] * 8
    assert len(Journal(spark, f"{tmp_path}/journal").last()["parts"]) == 128 // 32
    assert sorted(line_id for line_id, _ in rows_of(cleaned.kept())) == list(range(128))


def test_few_rows_past_previous_range_boundary_do_not_trigger_table_rewrite(
    spark, tmp_path
):
    labelled = LabelledLineTable(spark, str(tmp_path), Centroids.of([(0, 0, 0)]))

    def append_batch(ids: range) -> set[str]:
        rows = [(line_id, None, "t,1,2,3") for line_id in ids]
        labelled.append(
            create_local_dataframe(
                spark, rows, "line_id long, sensor_id long, line string"
            )
        )
        return set(labelled.read().inputFiles())

    initial_files = append_batch(range(31, 51))
    assert len(Journal(spark, f"{tmp_path}/journal").last()["parts"]) == 2
    assert initial_files < append_batch(range(51, 71)) < append_batch(range(71, 91))
    assert initial_files.isdisjoint(append_batch(range(91, 111)))
    assert sorted(rows_of(labelled.read().select("line_id", "sensor_id"))) == [
        (n, None) for n in range(31, 111)
    ]


def test_deduplication_adds_one_scan_per_batch_after_the_first(spark, tmp_path):
    cleaned = CleanedLineTable(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def read_line(line_id: int) -> tuple[int, str]:
        rows_read.add(1)
        return line_id, "t,1,2,3"

    for ids, expected_scans in ((range(10), 1), (range(5, 15), 2)):
        rows_read.value = 0
        lines = spark.sparkContext.parallelize(ids, 1).map(read_line)
        cleaned.append(spark.createDataFrame(lines, "line_id long, line string"))
        assert rows_read.value == expected_scans * len(ids)
    assert sorted(line_id for line_id, _ in rows_of(cleaned.kept())) == list(range(15))


def test_appending_new_lines_across_ranges_does_not_scan_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        versions.VersionedTable, "_scan", lambda *_: pytest.fail("the table was read")
    )
    CleanedLineTable(spark, str(tmp_path)).append(
        spark.range(31, 51).selectExpr("id line_id", "'t,1,2,3' line")
    )
    parts = Journal(spark, f"{tmp_path}/journal").last()["parts"]
    assert {part["start"]: part["rows"] for part in parts} == {0: 1, 32: 19}


def test_blank_lines_are_deduplicated_globally_and_null_ids_per_batch(spark, tmp_path):
    cleaned = CleanedLineTable(spark, str(tmp_path))
    # Synthetic malformed records.
    lines = [
        (None, "t,1,2,3"),
        (None, "t,1,2,3"),
        (-7, None),
        (-6, ""),
        (-5, "t,4,5,6"),
        (-5, "t,4,5,6"),
    ]
    for batch in (lines, lines, lines[2:], []):
        cleaned.append(
            create_local_dataframe(spark, batch, "line_id long, line string")
        )
    assert cleaned.kept().orderBy("line_id").collect() == [
        (None, "1,2,3"),
        (None, "1,2,3"),
        (-5, "4,5,6"),
    ]
    assert sorted(rows_of(cleaned.quarantined())) == [
        (-7, None, "blank"),
        (-6, "", "blank"),
    ]
    assert (
        sum(
            part["rows"]
            for part in Journal(spark, f"{tmp_path}/journal").last()["parts"]
        )
        == 5
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_restarted_streaming_query_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    original_publish = arrivals.publish
    output = str(tmp_path)

    def fail_on_second_batch(session, staging_path: str, path: str) -> None:
        if path.endswith("-1"):
            raise InterruptedError
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(arrivals, "publish", fail_on_second_batch)
        query(spark, odd_dir, output)
    with fail_after_commit():
        query(spark, odd_dir, output)
    result = query(spark, odd_dir, output)
    if reference_sql := getattr(streams, f"{name.upper()}_SQL", None):
        assert_matches_sql(result, reference_sql, odd_dir)
    else:
        assert_same_rows(result, rows_of(query(spark, odd_dir)))
    last_commit = Journal(spark, f"{output}/table/journal").last()
    query(spark, odd_dir, output)
    assert Journal(spark, f"{output}/table/journal").last() == last_commit


def test_backfill_cannot_resume_with_different_source_table(spark, tmp_path):
    def backfill(num_rows: int) -> None:
        arrivals.run_backfill(
            spark.range(num_rows),
            "id",
            lambda df: df.writeStream.format("noop"),
            str(tmp_path),
            1,
        )

    backfill(3)
    with pytest.raises(ValueError, match="another table"):
        backfill(4)


def test_running_aggregates_do_not_double_count_rows(
    spark, odd_dir, tmp_path, rough_ride
):
    table = KeyedTable(spark, f"{tmp_path}/table", ["sensor_id"])
    model = inputs.model(spark, odd_dir)

    def build_writer(points):
        return figures.build_upsert_writer(
            figures.sensor_states(members(points, model)), table
        )

    rough_ride(inputs.points(spark, odd_dir), build_writer)
    assert_matches_sql(table.read(), streams.STREAM_SENSOR_STATE_SQL, odd_dir)


def test_episodes_are_independent_of_arrival_order(
    spark, odd_dir, tmp_path, rough_ride
):
    episodes = EpisodeTable(spark, f"{tmp_path}/table")
    model = inputs.model(spark, odd_dir)
    rough_ride(
        inputs.points(spark, odd_dir),
        lambda points: episodes.following(members(points, model), 900),
    )
    assert_matches_sql(episodes.read(), streams.STREAM_OUTLIER_EPISODES_SQL, odd_dir)


def test_late_reading_merges_episodes_within_inclusive_gap(spark, tmp_path):
    episodes = EpisodeTable(spark, str(tmp_path))
    start = datetime(1969, 12, 31, 12, 7)
    gap = timedelta(minutes=30)
    after_gap = start + 3 * gap + timedelta(microseconds=1)

    def merge_batch(batch_id: int, *event_times: datetime) -> list[tuple]:
        rows = [(1, event_time, 1000.0 + batch_id) for event_time in event_times]
        episodes.merge(
            create_local_dataframe(
                spark, rows, "sensor_id long, captured_at timestamp_ntz, sq_dist double"
            ),
            batch_id,
        )
        return sorted(rows_of(episodes.read().drop("sensor_id")))

    assert merge_batch(0) == []
    assert len(merge_batch(1, start, start + 2 * gap, after_gap)) == 3
    assert merge_batch(2, start + gap, start) == [
        (start, start + 2 * gap, 4, 1002),
        (after_gap, after_gap, 1, 1001),
    ]
    assert merge_batch(3, start - gap) == [
        (start - gap, start + 2 * gap, 5, 1003),
        (after_gap, after_gap, 1, 1001),
    ]


def test_episode_lookup_skips_files_outside_batch_time_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "RANGE_ROWS", 4)
    episodes = EpisodeTable(spark, str(tmp_path))
    schema = "sensor_id long, captured_at timestamp_ntz, sq_dist double"
    episodes.merge(
        create_local_dataframe(
            spark,
            [(1, datetime(2024, month, 1), 1.0) for month in range(1, 13)],
            schema,
        ),
        0,
    )
    new_spans = episodes._spans(
        create_local_dataframe(spark, [(1, datetime(2024, 7, 1, 0, 30), 1.0)], schema)
    )
    affected_episodes = episodes._touched_by(new_spans, longest=0)
    assert rows_of(affected_episodes.select("started_at")) == [(datetime(2024, 7, 1),)]
    assert (
        len(affected_episodes.inputFiles()) == 1
        and len(episodes.read().inputFiles()) >= 4
    )


def test_online_model_keeps_monthly_window_open_across_batches_and_restarts(
    spark, tmp_path
):
    schema = "received_at timestamp_ntz, features array<double>"

    def process_batch(*readings: tuple[int, float]) -> OnlineModel:
        rows = [(datetime(2024, month, 1), [value]) for month, value in readings]
        create_local_dataframe(spark, rows, schema).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        model = OnlineModel(spark, f"{tmp_path}/table", Centroids.of([[0], [10]]))
        stream = read_file_stream(spark, f"{tmp_path}/inbox", schema)
        run_available_now(
            spark, model.following(stream, "received_at"), f"{tmp_path}/checkpoint"
        )
        return model

    assert process_batch().read().count() == 0
    with fail_after_commit():
        process_batch((1, 4.0))
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert sorted(rows_of(process_batch((1, 6.0), (3, 1.0)).read())) == [
        (january, 0, 1, [4], 1),
        (january, 1, 1, [6], 1),
        (march, 0, 1, [2], 1.5),
        (march, 1, 0, [6], 0.5),
    ]
    with pytest.raises(StreamingQueryException, match="2024-02 came after"):
        process_batch((2, 1.0))


def test_split_by_range_covers_every_row_once_in_order(spark):
    df = spark.range(-3, 8).select(F.nullif("id", F.lit(5)).alias("id"))
    ids_per_split = [
        [row_id for (row_id,) in rows_of(split)]
        for split in split_by_range(df, "id", 3)
    ]
    assert ids_per_split == [[-3, -2, -1, 0, None], [1, 2, 3], [4, 6, 7]]
    assert len(split_by_range(df.limit(0), "id", 3)) == 1
