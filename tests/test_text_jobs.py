"""Tests for the text file jobs. All malformed input lines are synthetic."""

from __future__ import annotations

from math import nan
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from huddle import Centroids
from huddle.cli import main
from huddle.plans import text_jobs
from huddle.plans.text_jobs import (
    JobOptions,
    clean_and_cluster_job,
    clean_job,
    cluster_job,
    load_points,
    sweep_job,
)
from huddle.runtime import create_local_dataframe
from huddle.sources.folders import is_unfinished
from huddle.sources.reports import cluster_report, read_report, write_report
from huddle.sources.text import export_lines, read_lines
from tests import brute_force as brute
from tests.compare import rows_of, read_part_lines
from tests.faults import fail_before_commit

POINT_TEXT = ["0,0,0", "0,2,0,", "x,y,z", "10,10,10", "1e1,12,10"]
INITIAL_CENTROIDS = Centroids.of([(0, 0, 0), (0, 2, 0)])


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def folder_of(tmp_path):
    def write_input_files(lines: list[str], name: str = "input") -> str:
        (tmp_path / name).mkdir(exist_ok=True)
        for part in (0, 1):
            (tmp_path / name / f"{part}.txt").write_text("\n".join(lines[part::2]))
        return str(tmp_path / name)

    return write_input_files


def test_exported_lines_round_trip_exactly(spark, output):
    lines = [("\N{BOM}1,2,3",), ("\N{BOM}",), ("",), (" a\x00b  ",)]
    export_lines(
        create_local_dataframe(spark, lines, "line string").coalesce(1), output
    )
    assert rows_of(read_lines(spark, output)) == lines


def test_clean_job_overwrites_output_only_when_requested(spark, folder_of, output):
    source = folder_of(["t,1,2,3", "t,4,5,NaN", "time,x,y,z"])
    assert sorted(rows_of(clean_job(spark, source, output, single_file=True))) == [
        ("1,2,3",),
        ("4,5,NaN",),
    ]
    assert len(list(Path(output).glob("part-*"))) == 1
    with pytest.raises(AnalysisException, match="already exists"):
        clean_job(spark, source, output)
    assert rows_of(
        clean_job(spark, source, output, finite_only=True, overwrite=True)
    ) == [("1,2,3",)]


def test_rejects_empty_and_overlapping_output_paths(spark, folder_of):
    source = folder_of(POINT_TEXT)
    for target in ("", source, f"file:{source}/inner", str(Path(source).parent)):
        with pytest.raises(ValueError):
            clean_job(spark, source, target, overwrite=True)


def test_cluster_job_writes_members_report_and_quarantine(spark, folder_of, output):
    cluster_job(
        spark,
        folder_of(POINT_TEXT),
        INITIAL_CENTROIDS,
        0.001,
        output,
        JobOptions(member_lists=True),
    )
    members = [(0, [0, 0, 0]), (0, [0, 2, 0]), (1, [10, 10, 10]), (1, [10, 12, 10])]
    assert (
        sorted(
            rows_of(
                spark.read.parquet(f"{output}/clusters").select(
                    "cluster_id", "features"
                )
            )
        )
        == members
    )
    assert rows_of(spark.read.parquet(f"{output}/quarantine")) == [
        ("x,y,z", "not_numeric")
    ]
    assert read_part_lines(f"{output}/report") == [
        "Final centers:",
        "DenseVector(0.0, 1.0, 0.0)",
        "DenseVector(10.0, 11.0, 10.0)",
    ]
    first, second = read_part_lines(f"{output}/member_lists")
    vectors = ["DenseVector(0.0, 0.0, 0.0)", "DenseVector(0.0, 2.0, 0.0)"]
    assert first in [
        f"(0,List({', '.join(order)}))" for order in (vectors, vectors[::-1])
    ]
    assert second.startswith("(1,List(") and sorted(brute.parse_vectors(second)) == [
        [10, 10, 10],
        [10, 12, 10],
    ]


def test_rerun_overwrites_previous_and_partial_output(spark, folder_of, output):
    source = folder_of(POINT_TEXT)
    cluster_job(spark, source, 3, 0.001, output, JobOptions(member_lists=True))
    Path(output, "clusters", "cluster_id=2", "part-cut-off.parquet").write_text("PAR1")
    assert cluster_job(spark, source, 1, 0.001, output).count() == 1
    assert rows_of(
        spark.read.parquet(f"{output}/clusters").groupBy("cluster_id").count()
    ) == [(0, 4)]
    assert read_part_lines(f"{output}/member_lists") == []


@pytest.mark.parametrize(
    ("k", "tolerance", "options", "complaint"),
    [
        (0, 0.5, JobOptions(), "k must be"),
        (5, 0.5, JobOptions(), "4 usable points"),
        (2, -1, JobOptions(), "tolerance"),
        (2, nan, JobOptions(), "tolerance"),
        (2, 0.5, JobOptions(strict=True), "x,y,z"),
    ],
)
def test_cluster_job_writes_nothing_on_validation_error(
    spark, folder_of, output, k, tolerance, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        cluster_job(spark, folder_of(POINT_TEXT), k, tolerance, output, options)
    assert not Path(output).exists()


def test_sweep_job_writes_separate_output_per_k(spark, folder_of, output):
    source = folder_of(["1", "1", "4"])
    k_file = folder_of(["2", "", " 1", "2", "two"], "k")
    sweep_job(
        spark, source, k_file, 0.001, output, JobOptions(width=1, member_lists=True)
    )
    report = read_part_lines(f"{output}/report")
    assert report[:3] == [
        "********** Final centers computed for k=1 **********",
        "1 -> DenseVector(2.0)",
        "********** Final centers computed for k=2 **********",
    ]
    member_lists = read_part_lines(f"{output}/member_lists/k=2")
    assert [line.split(" | ")[0] for line in member_lists] == report[3:]
    assert sorted(line[5:] for line in member_lists) == [
        "DenseVector(1.0) | DenseVector(1.0)",
        "DenseVector(4.0)",
    ]
    assert [spark.read.parquet(f"{output}/clusters/k={k}").count() for k in (1, 2)] == [
        3,
        3,
    ]
    assert rows_of(spark.read.parquet(f"{output}/k_quarantine")) == [("two",)]
    with pytest.raises(ValueError, match="two"):
        sweep_job(
            spark, source, k_file, 0.001, output, JobOptions(width=1, strict=True)
        )
    with pytest.raises(ValueError, match="2 distinct points"):
        sweep_job(
            spark, source, folder_of(["3"], "k"), 0.001, output, JobOptions(width=1)
        )


def test_restart_reuses_cleaned_output_only_if_complete_and_input_unchanged(
    spark, folder_of, output, monkeypatch
):
    source = folder_of([f"t,{line}" for line in [*POINT_TEXT, "NaN,1,1"]])

    def run() -> tuple[int, int, set[Path]]:
        row = clean_and_cluster_job(
            spark, source, INITIAL_CENTROIDS, 1000, output
        ).first()
        return (
            row.total_points,
            row.dropped_lines,
            set(Path(output, "cleaned").glob("part-*")),
        )

    def fail_after_partial_write(*_, **__):
        next(Path(output, "cleaned").glob("part-*")).write_text("7,7,7\n")
        raise InterruptedError

    first_run = run()
    assert first_run[:2] == (4, 2) and run() == first_run
    folder_of([f"t,{line}" for line in POINT_TEXT * 2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(text_jobs, "write_lines", fail_after_partial_write)
        run()
    assert run()[:2] == (8, 2)


def test_load_points_quarantines_invalid_lines_with_raw_text(spark, folder_of, output):
    lines = read_lines(spark, folder_of(POINT_TEXT))
    with pytest.raises(ValueError, match="x,y,z"):
        load_points(lines, output, strict=True)
    load_points(lines, output)
    assert (
        spark.read.parquet(f"{output}/status=ok").filter("size(features) = 3").count()
        == 4
    )
    assert rows_of(
        spark.read.parquet(f"{output}/status=not_numeric").select("line")
    ) == [("x,y,z",)]


def test_cli_runs_jobs(spark, folder_of, output, capsys):
    main(["clean", folder_of(["t,1,2,3", "t,3,2,1", "junk"]), f"{output}/cleaned"])
    main(["cluster", f"{output}/cleaned", "1", "0.5", f"{output}/model"])
    assert capsys.readouterr().out == "Final centers:\nDenseVector(2.0, 2.0, 2.0)\n"
    for incomplete_args in (
        [],
        ["clean", "in"],
        ["cluster", "in", "3", "0.5"],
        ["sweep", "in", "k"],
    ):
        with pytest.raises(SystemExit):
            main(incomplete_args)


def test_model_from_stdout_log_labels_new_points_of_any_width(
    spark, folder_of, output, capsys
):
    source = folder_of(["1,1", "3,3", "9,9,9"])
    main(
        [
            "sweep",
            source,
            folder_of(["1", "2"], "k"),
            "0",
            f"{output}/a",
            "--width",
            "auto",
        ]
    )
    log = Path(output, "stdout.log")
    log.write_text(f"starting\n{capsys.readouterr().out}done\n")
    main(["label", folder_of(["2,5", "junk"]), str(log), f"{output}/b", "--k", "1"])
    assert rows_of(spark.read.parquet(f"{output}/b/clusters")) == [([2, 5], 9, 1)]
    with pytest.raises(SystemExit):
        main(["label", folder_of(["2,5"]), str(log), f"{output}/c"])


def test_report_round_trips_model_exactly(spark, folder_of, output):
    model = Centroids.of([(0.1 + 0.2, -1e-7), (2444977.495871904, 1e300)] * 6)
    write_report(cluster_report(model.to_table(spark)), output)
    assert read_report(spark, output)[12].to_json() == model.to_json()
    with pytest.raises(ValueError, match="no centroid report"):
        read_report(spark, folder_of(POINT_TEXT))


def test_job_does_not_overwrite_unrelated_files(spark, folder_of, output):
    notes = Path(output, "report", "notes.txt")
    notes.parent.mkdir(parents=True)
    notes.write_text("keep me")
    with pytest.raises(ValueError, match="no earlier run wrote"):
        cluster_job(spark, folder_of(POINT_TEXT), INITIAL_CENTROIDS, 1000, output)
    assert notes.read_text() == "keep me"


def test_detects_partially_overwritten_output(spark, folder_of, output):
    source = folder_of(POINT_TEXT)
    cluster_job(spark, source, INITIAL_CENTROIDS, 1000, output)
    assert not is_unfinished(spark, output)
    with pytest.raises(ValueError, match="holds a fitted model"):
        main(["label", source, f"{output}/report", output])
    with fail_before_commit(after=1):
        cluster_job(spark, source, INITIAL_CENTROIDS, 1000, output)
    assert is_unfinished(spark, output)
    with pytest.raises(SystemExit, match="has not finished"):
        main(["label", source, f"{output}/report", f"{output}-labels"])


def test_width_mismatch_raises_descriptive_error(spark, folder_of, output):
    with pytest.raises(
        ValueError, match="0 usable points.*1 not_numeric, 3 wrong_width.*--width auto"
    ):
        cluster_job(spark, folder_of(["x,y", "1,2", "3,4", "5,6"]), 2, 0.5, output)


def test_k_overflowing_int32_raises_instead_of_being_skipped(spark, folder_of, output):
    with pytest.raises(ValueError, match="2,147,483,647 or more"):
        sweep_job(
            spark,
            folder_of(POINT_TEXT),
            folder_of(["2", " 99999999999"], "k"),
            0.5,
            output,
        )


@pytest.mark.parametrize(
    ("ids", "complaint"),
    [((1, 2), "k=3 has 2 centroids"), ((1, 2, 2), "id of its own")],
)
def test_rejects_truncated_or_malformed_report_section(spark, tmp_path, ids, complaint):
    lines = [
        "********** Final centers computed for k=3 **********",
        *(f"{n} -> DenseVector(1.0)" for n in ids),
    ]
    (tmp_path / "log").write_text("\n".join(lines))
    with pytest.raises(ValueError, match=complaint):
        read_report(spark, str(tmp_path / "log"))


def test_audit_stores_valid_models_and_quarantines_invalid_ones(
    spark, folder_of, output, tmp_path
):
    log = tmp_path / "saved runs" / "May+June" / "run 1%.log"
    log.parent.mkdir(parents=True)
    valid_section = [
        "Final centers:",
        "DenseVector(0.0, 0.0, 0.0)",
        "DenseVector(10.0, 11.0, 10.0)",
    ]
    log.write_text(
        "\n".join(["starting", *valid_section, "Final centers:", "DenseVector(1.0, 2"])
    )
    main(["audit", str(tmp_path / "saved runs"), folder_of(POINT_TEXT), output])

    def read_output_rows(subdir: str) -> list[tuple]:
        df = spark.read.parquet(f"{output}/{subdir}")
        return sorted(
            rows_of(df.filter(df.report == "May+June/run 1%.log").drop("report"))
        )

    assert read_output_rows("sections") == [
        (2, 2, True, 3, 4, 6.0, 1.0),
        (5, 1, False, None, None, None, None),
    ]
    assert read_output_rows("centroids") == [(2, 0, [0, 0, 0]), (2, 1, [10, 11, 10])]
    assert read_output_rows("quarantine") == [
        (5, 5, "Final centers:", "bad_centroid"),
        (5, 6, "DenseVector(1.0, 2", "bad_centroid"),
    ]
