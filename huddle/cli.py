"""CLI for the text jobs. Run ``python -m huddle``, or pass ``huddle/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from huddle.operators.cleaning import READING_FIELDS
from huddle.plans.audit import audit_reports_job
from huddle.plans.text_jobs import (
    JobOptions,
    clean_and_cluster_job,
    clean_job,
    cluster_job,
    label_job,
    sweep_job,
)
from huddle.sources.folders import is_unfinished
from huddle.sources.reports import read_report
from huddle.sources.text import read_lines


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session or a new one. Logs progress and prints centroids to stdout."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("huddle").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName(f"huddle {args.command}").getOrCreate(), args)


def _run_clean(spark: SparkSession, given: Namespace) -> None:
    flags = {
        "finite_only": given.finite_only,
        "single_file": given.single_file,
        "overwrite": given.overwrite,
    }
    clean_job(
        spark,
        given.input,
        given.output,
        positions=given.fields,
        separator=given.separator,
        **flags,
    )


def _run_fit(spark: SparkSession, given: Namespace) -> None:
    options = JobOptions(
        given.width, given.seed, given.max_iterations, given.strict, given.member_lists
    )
    given.job(spark, given.input, given.k, given.tolerance, given.output, options)
    for row in read_lines(spark, f"{given.output}/{given.report}").toLocalIterator():
        print(row["line"])


def _run_label(spark: SparkSession, given: Namespace) -> None:
    if is_unfinished(spark, f"{given.report}/.."):
        raise SystemExit(f"the job that writes {given.report} has not finished")
    models = read_report(spark, given.report)
    k = next(iter(models)) if given.k is None and len(models) == 1 else given.k
    if k not in models:
        raise SystemExit(f"choose a model of the report with --k: {sorted(models)}")
    options = JobOptions(strict=given.strict, member_lists=given.member_lists)
    label_job(spark, given.input, models[k], given.output, options)


def _run_audit(spark: SparkSession, given: Namespace) -> None:
    audit_reports_job(spark, given.reports, given.input, given.output)


def _width(text: str) -> int | None:
    return None if text == "auto" else int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="huddle", description="Clean and cluster folders of comma-separated text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    defaults = JobOptions()

    clean = subparsers.add_parser(
        "clean", help="keep fields 1 to 3 of the raw lines in which they are numbers"
    )
    clean.set_defaults(run=_run_clean)
    clean.add_argument("input")
    clean.add_argument("output")
    clean.add_argument(
        "--fields",
        type=int,
        nargs="+",
        default=READING_FIELDS,
        help="which to keep, counted from 0",
    )
    clean.add_argument(
        "--separator", default=",", help="the character between raw fields"
    )
    clean.add_argument(
        "--finite-only",
        action="store_true",
        help="also drop lines with NaN or an infinity",
    )
    clean.add_argument(
        "--single-file",
        action="store_true",
        help="write one file instead of one per task",
    )
    clean.add_argument(
        "--overwrite", action="store_true", help="replace existing output"
    )

    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument("input")
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of quarantining it",
    )
    common_parser.add_argument(
        "--member-lists",
        action="store_true",
        help="also write each cluster's members as text",
    )

    for name, job, report, k_name, k_type, help_text in [
        ("cluster", cluster_job, "report", "k", int, "fit k clusters to point lines"),
        (
            "sweep",
            sweep_job,
            "report",
            "k_file",
            str,
            "fit one model for each k in a file to point lines",
        ),
        (
            "clean-and-cluster",
            clean_and_cluster_job,
            "model/report",
            "k",
            int,
            "clean raw lines, then fit k clusters",
        ),
    ]:
        fit = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        fit.set_defaults(run=_run_fit, job=job, report=report)
        fit.add_argument("k", metavar=k_name, type=k_type)
        fit.add_argument(
            "tolerance",
            type=float,
            help="stop once the summed squared moves are at most this",
        )
        fit.add_argument("output")
        fit.add_argument(
            "--width",
            type=_width,
            default=defaults.width,
            help="fields per point, or auto",
        )
        fit.add_argument(
            "--seed",
            type=int,
            default=defaults.seed,
            help="decides which points are the starts",
        )
        fit.add_argument("--max-iterations", type=int, default=defaults.max_iterations)

    label = subparsers.add_parser(
        "label",
        parents=[common_parser],
        help="label point lines by the model in a report",
    )
    label.set_defaults(run=_run_label)
    label.add_argument(
        "report", help="a job's report folder, or a log of what it printed"
    )
    label.add_argument("output")
    label.add_argument("--k", type=int, help="which model, if the report has several")

    audit = subparsers.add_parser(
        "audit", help="check the models in saved console output against point lines"
    )
    audit.set_defaults(run=_run_audit)
    audit.add_argument("reports", help="a folder with one file for each run")
    audit.add_argument("input")
    audit.add_argument("output")
    return parser
