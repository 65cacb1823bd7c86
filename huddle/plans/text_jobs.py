"""Jobs that process directories of text files: clean raw lines, fit one or more values of k, and apply a model.

The clustering jobs write these output subdirectories, overwriting the results of any previous or interrupted run:

* ``quarantine``: lines that are not valid points, with their status;
* ``clusters``: every point with its cluster assignment;
* ``member_lists``: the assignments as text, if requested;
* ``report``: the centroids as text;
* ``centroids``: one row per cluster, written last.

``folders.is_unfinished`` returns true until a run has written all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.columns import with_computed_columns
from huddle.functions.draws import DEFAULT_SEED
from huddle.operators.assignment import members
from huddle.operators.cleaning import (
    READING_FIELDS,
    clean_lines,
    k_values,
    parse_k_lines,
    parse_points,
    vectorize,
)
from huddle.operators.kmeans import fit, sweep
from huddle.operators.lloyd import StopRule
from huddle.operators.points import infer_width
from huddle.operators.seeding import (
    seeds_to_centroids,
    draw_distinct,
    draw_rows,
    build_initial_centroids_by_k,
)
from huddle.runtime import require_no_rows
from huddle.sources import reports
from huddle.sources.folders import (
    Journal,
    mark_job_output,
    exists,
    replacing,
    require_disjoint_paths,
    require_safe_to_overwrite,
)
from huddle.sources.tables import write_model, write_parquet, write_table
from huddle.sources.text import read_lines, read_lines_in_parallel, write_lines

_MODEL_PARTS = (
    "quarantine",
    "k_quarantine",
    "clusters",
    "member_lists",
    "report",
    "centroids",
)


@dataclass(frozen=True)
class JobOptions:
    """Optional settings for the clustering jobs.

    Attributes:
        width: the number of fields per point line. ``None`` infers the most frequent width with an extra scan.
        seed: the random seed for sampling initial centroids.
        max_iterations: the iteration limit, or ``None`` for no limit.
        strict: fail on the first invalid line instead of quarantining it.
        member_lists: also write the members of each cluster as text.
    """

    width: int | None = 3
    seed: int = DEFAULT_SEED
    max_iterations: int | None = 300
    strict: bool = False
    member_lists: bool = False


def clean_job(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    positions: Sequence[int] = READING_FIELDS,
    separator: str = ",",
    finite_only: bool = False,
    single_file: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Extract the fields at ``positions`` from each raw line, keeping only lines where they are all numeric.

    Returns the contents of the output directory as the column ``cleaned``.
    """
    require_disjoint_paths(spark, source, output)
    cleaned_lines = clean_lines(
        read_lines(spark, source), positions, separator, finite_only
    )
    write_lines(
        cleaned_lines, output, "cleaned", single_file=single_file, overwrite=overwrite
    )
    return read_lines(spark, output).withColumnRenamed("line", "cleaned")


def cluster_job(
    spark: SparkSession,
    source: str,
    k: int | Centroids,
    tolerance: float,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Fit one model to points in text files, initialized from k randomly sampled rows or the given centroids.

    Points are assigned to the final centroids. Returns the written cluster table.
    """
    require_disjoint_paths(spark, source, output)
    return _run_cluster_job(
        spark, source, k, StopRule(tolerance, options.max_iterations), output, options
    )


def sweep_job(
    spark: SparkSession,
    source: str,
    k_file: str,
    tolerance: float,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Fit one model per k in ``k_file`` to points in text files, sharing each pass over the data.

    Each model is initialized from the first k of a shared sample of distinct vectors, with cluster ids from 1.
    Assignments come from the last iteration, before its centroid update. Invalid lines in ``k_file`` are written to
    ``k_quarantine``. Returns the written cluster table.
    """
    require_disjoint_paths(spark, source, output)
    require_disjoint_paths(spark, k_file, output)
    require_safe_to_overwrite(spark, output, _MODEL_PARTS)
    stop = StopRule(tolerance, options.max_iterations)
    k_lines = read_lines(spark, k_file)
    invalid_k_lines = parse_k_lines(k_lines).filter(F.isnull("k")).select("line")
    if options.strict:
        require_no_rows(invalid_k_lines, "bad line in the list of cluster counts")
    ks = k_values(k_lines)
    with _open_parsed_points(spark, source, options) as parsed:
        with _add_reject_counts_to_errors(parsed):
            seeds = draw_distinct(
                parsed.points, parsed.width, max(ks), seed=options.seed
            )
        clustering = sweep(
            parsed.points, build_initial_centroids_by_k(seeds, ks, first_id=1), stop
        )
        with replacing(spark, output, _MODEL_PARTS):
            write_parquet(invalid_k_lines, f"{output}/k_quarantine", overwrite=True)
            _write_members(
                parsed,
                clustering.label(parsed.points, "previous"),
                output,
                ["k"],
                options,
            )
            return _write_centroids(clustering.clusters(), reports.sweep_report, output)


def clean_and_cluster_job(
    spark: SparkSession,
    source: str,
    k: int | Centroids,
    tolerance: float,
    output: str,
    options: JobOptions = JobOptions(),
    positions: Sequence[int] = READING_FIELDS,
) -> DataFrame:
    """Clean raw lines into ``<output>/cleaned``, keeping only finite points, and cluster them into ``<output>/model``.

    A rerun skips cleaning if it already completed for the same input files. Returns the cluster table with
    ``dropped_lines``, the number of raw lines that did not produce a valid point.
    """
    require_disjoint_paths(spark, source, output)
    stop = StopRule(tolerance, options.max_iterations)
    mark_job_output(spark, output, ["cleaned", "journal", "model"])
    raw_line_count = _clean_if_stale(spark, source, output, positions)
    clusters = _run_cluster_job(
        spark,
        f"{output}/cleaned",
        k,
        stop,
        f"{output}/model",
        replace(options, width=len(positions)),
    )
    return clusters.withColumn(
        "dropped_lines", F.lit(raw_line_count) - F.col("total_points")
    )


def label_job(
    spark: SparkSession,
    source: str,
    model: Centroids,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Apply an existing model to points in text files. Returns the written ``clusters`` table of labelled points."""
    require_disjoint_paths(spark, source, output)
    require_safe_to_overwrite(spark, output, _MODEL_PARTS)
    if exists(spark, f"{output}/centroids"):
        raise ValueError(
            f"{output} holds a fitted model and its members; choose another output"
        )
    with _open_parsed_points(
        spark, source, replace(options, width=model.width)
    ) as parsed:
        with replacing(spark, output, _MODEL_PARTS):
            return _write_members(
                parsed, members(parsed.points, model), output, [], options
            )


def load_points(
    lines: DataFrame, output: str, width: int = 3, strict: bool = False
) -> DataFrame:
    """Parse text lines into a typed table of points, write it and return it.

    The table is partitioned by ``status``. ``status=ok`` holds the valid points, and the other partitions hold
    quarantined rows, which also keep their original ``line``.
    """
    parsed = parse_points(lines, width)
    if strict:
        require_no_rows(
            parsed.filter(F.col("status") != "ok").drop("features"), "bad point line"
        )
    return write_table(
        parsed.withColumn("line", _line_if_rejected()), output, ["status"]
    )


def _run_cluster_job(
    spark: SparkSession,
    source: str,
    k: int | Centroids,
    stop: StopRule,
    output: str,
    options: JobOptions,
) -> DataFrame:
    require_safe_to_overwrite(spark, output, _MODEL_PARTS)
    with _open_parsed_points(spark, source, options) as parsed:
        with _add_reject_counts_to_errors(parsed):
            has_centroids = isinstance(k, Centroids)
            initial_centroids = (
                k
                if has_centroids
                else seeds_to_centroids(
                    draw_rows(parsed.points, parsed.width, k, seed=options.seed)
                )
            )
            clustering = fit(parsed.points, initial_centroids, stop)
        with replacing(spark, output, _MODEL_PARTS):
            _write_members(
                parsed,
                members(parsed.points, clustering.centroids),
                output,
                [],
                options,
            )
            return _write_centroids(
                clustering.clusters(), reports.cluster_report, output
            )


def _write_members(
    text: _ParsedPoints,
    assignments: DataFrame,
    output: str,
    key_cols: list[str],
    options: JobOptions,
) -> DataFrame:
    """Write assignments and rejected lines. ``key_cols`` identifies each model in a sweep and is empty otherwise."""
    write_parquet(text.rejected, f"{output}/quarantine", overwrite=True)
    stored_assignments = write_table(
        assignments, f"{output}/clusters", key_cols or ["cluster_id"], overwrite=True
    )
    line_format = (
        reports.format_arrow_line() if key_cols else reports.format_list_line()
    )
    _replace_member_lists(
        stored_assignments, output, line_format, key_cols, options.member_lists
    )
    return stored_assignments


def _write_centroids(
    clusters: DataFrame, build_report: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    reports.write_report(build_report(clusters), f"{output}/report", overwrite=True)
    return write_model(clusters, f"{output}/centroids", overwrite=True)


def _clean_if_stale(
    spark: SparkSession, source: str, output: str, positions: Sequence[int]
) -> int:
    """Ensure ``<output>/cleaned`` is complete and up to date, and return the raw line count."""
    cleaned_path = f"{output}/cleaned"
    journal = Journal(spark, f"{output}/journal")
    stage = {"input": _fingerprint(spark, source), "positions": list(positions)}
    last_entry = journal.last() or {}
    if last_entry.get("finished") == stage and exists(spark, cleaned_path):
        return last_entry["raw_lines"]
    journal.append({"started": stage})
    observation = Observation()
    raw_lines = read_lines(spark, source).observe(
        observation, F.count("*").alias("lines")
    )
    write_lines(
        clean_lines(raw_lines, positions, finite_only=True),
        cleaned_path,
        "cleaned",
        overwrite=True,
    )
    journal.append({"finished": stage, "raw_lines": observation.get["lines"]})
    return observation.get["lines"]


def _line_if_rejected() -> Column:
    return F.when(F.col("status") != "ok", F.col("line"))


class _ParsedPoints(NamedTuple):
    points: DataFrame
    rejected: DataFrame
    width: int


@contextmanager
def _open_parsed_points(
    spark: SparkSession, source: str, options: JobOptions
) -> Iterator[_ParsedPoints]:
    """Yield a directory's points and rejected lines, parsed once and persisted for the ``with`` block.

    They are only read before and after the fit, so they are persisted to disk to leave memory for the fit's own cache.
    """
    lines = read_lines_in_parallel(spark, source)
    width = options.width or infer_width(
        with_computed_columns(lines, {"features": vectorize(F.col("line"))})
    )
    parsed = parse_points(lines, width).select(
        "features", "status", _line_if_rejected().alias("line")
    )
    parsed.persist(StorageLevel.DISK_ONLY)
    try:
        rejected = parsed.filter(F.col("status") != "ok").select("line", "status")
        if options.strict:
            require_no_rows(rejected, "bad point line")
        yield _ParsedPoints(parsed.select("features"), rejected, width)
    finally:
        parsed.unpersist()


@contextmanager
def _add_reject_counts_to_errors(text: _ParsedPoints) -> Iterator[None]:
    """Add rejected line counts by status to any ``ValueError``, since an incorrect width is the usual cause."""
    try:
        yield
    except ValueError as error:
        counts = dict(text.rejected.groupBy("status").count().collect())
        if not counts:
            raise
        summary = ", ".join(
            f"{count:,} {status}" for status, count in sorted(counts.items())
        )
        if "wrong_width" in counts:
            summary += f". Points have {text.width} fields; for others use --width N or --width auto"
        raise ValueError(f"{error}; lines set aside: {summary}") from error


def _format_member_lines(
    stored_assignments: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Build member lines. Parsed points have no id, so use their stored row position, which is stable across scans."""
    return reports.build_member_lines(
        stored_assignments.withColumn("row", F.monotonically_increasing_id()),
        "row",
        key_cols,
    )


def _replace_member_lists(
    stored_assignments: DataFrame,
    output: str,
    line_format: Column,
    key_cols: list[str],
    enabled: bool,
) -> None:
    """Write the stored assignments as text if enabled; otherwise clear any stale lists from a previous model."""
    path = f"{output}/member_lists"
    if enabled:
        reports.write_member_lines(
            _format_member_lines(stored_assignments, key_cols),
            path,
            line_format,
            key_cols,
            overwrite=True,
        )
    elif exists(stored_assignments.sparkSession, path):
        write_lines(
            stored_assignments.limit(0).select(F.lit("").alias("line")),
            path,
            overwrite=True,
        )


def _fingerprint(spark: SparkSession, source: str) -> str:
    """Hash a directory's file metadata to detect added, removed or rewritten files without reading their contents."""
    files = spark.read.format("binaryFile").load(source)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
