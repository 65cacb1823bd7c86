"""Audit the saved console output of past runs by validating and evaluating the printed models.

The job writes these subdirectories of its output path, overwriting the results of any previous run:

* ``centroids``: ``report``, ``section``, ``cluster_id`` and ``centroid`` of the valid sections;
* ``quarantine``: the lines of the invalid sections, with the ``reason``;
* ``sections``: one row per section, which the job also returns.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.columns import with_computed_columns
from huddle.functions.text import parse_number, split_line
from huddle.functions.vectors import is_valid_vector
from huddle.operators.blocks import PointBlocks
from huddle.operators.cleaning import vectorize
from huddle.operators.tallies import tally
from huddle.runtime import cached, collect_small, create_local_dataframe
from huddle.sources.folders import qualify_path, replacing, require_disjoint_paths
from huddle.sources.reports import CLUSTER_HEADING, SWEEP_HEADING
from huddle.sources.tables import write_parquet, write_table
from huddle.sources.text import read_lines_in_parallel

_PARTS = ("centroids", "quarantine", "sections")
_SECTION = ["report", "section"]
_SWEEP_HEADING_PATTERN = rf"^{re.escape(SWEEP_HEADING).replace('%d', '([0-9]+)')}\z"


def audit_reports_job(
    spark: SparkSession, reports_path: str, source_path: str, output_path: str
) -> DataFrame:
    """Validate each report section under ``reports_path`` and evaluate the valid ones on the points in ``source_path``.

    Both inputs are text. A ``report`` is identified by its relative path, and a ``section`` by the 1-based line number
    of its heading. A section is valid (``is_sound``) if it has ``centroids``, all are complete, equal-length lists of
    finite numbers, and their ids are 1 to k when the heading specifies a k. Only valid sections have a ``width``, the
    count ``n`` of points of that width, their ``sse``, and ``delta``, the sum of squared centroid shifts that one more
    iteration would produce.
    """
    require_disjoint_paths(spark, reports_path, output_path)
    require_disjoint_paths(spark, source_path, output_path)
    with cached(_parse_section_lines(spark, reports_path)) as lines_df, replacing(
        spark, output_path, _PARTS
    ):
        validation_df = _validate_sections(lines_df)
        annotated_df = lines_df.join(validation_df, _SECTION)
        invalid_df = annotated_df.filter(F.isnotnull("reason")).select(
            *_SECTION, "line_no", "line", "reason"
        )
        write_parquet(invalid_df, f"{output_path}/quarantine", overwrite=True)
        valid_df = annotated_df.filter(
            F.isnull("reason") & F.col("is_centroid")
        ).select(*_SECTION, "cluster_id", "centroid")
        centroids_df = write_table(valid_df, f"{output_path}/centroids", overwrite=True)
        sections_df = validation_df.select(
            *_SECTION, "centroids", F.isnull("reason").alias("is_sound")
        )
        metrics_df = sections_df.join(
            _evaluate_models(centroids_df, read_lines_in_parallel(spark, source_path)),
            _SECTION,
            "left",
        )
        return write_table(metrics_df, f"{output_path}/sections", overwrite=True)


def _parse_section_lines(spark: SparkSession, reports_path: str) -> DataFrame:
    """Return each report's lines from its first heading onward, with the section's ``k`` and any parsed centroid."""
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines_df = spark.read.text(reports_path, recursiveFileLookup=True).select(
        F.substr(file_path, F.lit(len(qualify_path(spark, reports_path)) + 1)).alias(
            "report"
        ),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )
    line = F.col("line")
    report_window = Window.partitionBy("report").orderBy("place")
    is_heading = (line == CLUSTER_HEADING) | line.rlike(_SWEEP_HEADING_PATTERN)
    heading = F.struct(
        F.col("line_no").alias("section"),
        F.regexp_extract(line, _SWEEP_HEADING_PATTERN, 1).alias("k"),
    )
    numbered_df = lines_df.withColumn(
        "line_no", F.row_number().over(report_window).cast("long")
    )
    with_heading_df = numbered_df.withColumn(
        "heading", F.max(F.when(is_heading, heading)).over(report_window)
    )

    has_ids = F.col("k") != ""
    is_centroid = F.when(has_ids, line.rlike(r"^[0-9]+ -> DenseVector\(")).otherwise(
        line.startswith("DenseVector(")
    )
    positional_id = (
        F.count_if(is_centroid).over(Window.partitionBy(*_SECTION).orderBy("line_no"))
        - 1
    )
    coordinates = F.transform(
        split_line(F.regexp_extract(line, r"(?s)\((.*)\)\z", 1)), parse_number
    )
    section_lines_df = with_heading_df.filter(F.isnotnull("heading")).select(
        "report", "heading.*", "line_no", "line"
    )
    return section_lines_df.withColumns(
        {
            "is_centroid": is_centroid,
            "cluster_id": F.when(
                has_ids, F.substring_index(line, " ", 1).try_cast("long")
            ).otherwise(positional_id),
            "centroid": F.when(is_centroid, coordinates),
        }
    )


def _validate_sections(lines_df: DataFrame) -> DataFrame:
    """Return each section's number of ``centroids`` and its failure ``reason``, which is null if it is valid."""
    is_centroid = F.col("is_centroid")
    width = F.array_size("centroid")
    k = F.col("k").try_cast("long")
    centroid_count = F.count_if(is_centroid)
    valid_id_count = F.count_distinct(
        F.when(is_centroid & F.col("cluster_id").between(1, k), F.col("cluster_id"))
    )
    reason = (
        F.when(centroid_count == 0, "no_centroids")
        .when(
            F.bool_or(is_centroid & ~is_valid_vector("centroid", width)), "bad_centroid"
        )
        .when(F.min(width) < F.max(width), "mixed_widths")
        .when(
            (F.col("k") != "")
            & ~((valid_id_count == centroid_count) & k.eqNullSafe(centroid_count)),
            "wrong_ids",
        )
    )
    return (
        lines_df.groupBy(*_SECTION, "k")
        .agg(centroid_count.cast("int").alias("centroids"), reason.alias("reason"))
        .drop("k")
    )


def _evaluate_models(centroids_df: DataFrame, point_lines_df: DataFrame) -> DataFrame:
    """Compute each model's metrics. The points are parsed once, and models of the same width share one pass."""
    sections_by_width = defaultdict(lambda: defaultdict(dict))
    for row in collect_small(centroids_df, "centroids"):
        sections_by_width[len(row["centroid"])][row["report"], row["section"]][
            row["cluster_id"]
        ] = row["centroid"]
    rows = []
    with cached(
        with_computed_columns(
            point_lines_df, {"features": vectorize(F.col("line"))}, dropping=["line"]
        )
    ) as points_df:
        for width, sections in sections_by_width.items():
            models = {
                section: Centroids.of(list(vectors_by_id.values()), vectors_by_id)
                for section, vectors_by_id in sections.items()
            }
            for section, aggregates in tally(
                PointBlocks(points_df, width), models
            ).items():
                delta = np.square(
                    aggregates.means(models[section]) - models[section].vectors
                ).sum()
                rows.append(
                    (*section, width, aggregates.n.sum(), aggregates.sse.sum(), delta)
                )
    schema = "report string, section long, width int, n long, sse double, delta double"
    return create_local_dataframe(points_df.sparkSession, rows, schema)
