"""Text reports of centroids and cluster members."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.vectors import format_vector
from huddle.operators.ordering import paginate, with_row_numbers
from huddle.runtime import collect_small
from huddle.sources.tables import to_single_partition
from huddle.sources.text import read_lines, write_lines

# Format strings for the reports and member lists.
CLUSTER_HEADING = "Final centers:"
SWEEP_HEADING = "********** Final centers computed for k=%d **********"
ARROW_LINE = "%d -> %s"
ARROW_SEPARATOR = " | "
LIST_LINE = "(%d,List(%s))"
LIST_SEPARATOR = ", "

MEMBERS_PER_LINE = 1000

_HEADING_PATTERN = r"^(\*+ )?Final centers"
_CENTROID_PATTERN = r"^(?:(-?\d+) -> )?DenseVector\(([^()]*)\)\s*$"


def cluster_report(centroids: DataFrame) -> DataFrame:
    """Format one model as ``line_no`` and ``line``: a heading followed by its centroids in id order."""
    return _prepend_heading(
        centroids, [], F.lit(CLUSTER_HEADING), format_vector(F.col("centroid"))
    )


def sweep_report(centroids: DataFrame) -> DataFrame:
    """Format models as ``k``, ``line_no`` and ``line``: a heading per k followed by ``id -> centroid`` in id order."""
    line = F.format_string(ARROW_LINE, "cluster_id", format_vector(F.col("centroid")))
    return _prepend_heading(centroids, ["k"], F.format_string(SWEEP_HEADING, "k"), line)


def write_report(report: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a report, which has one line per centroid, as a single sorted text file."""
    sort_cols = [name for name in report.columns if name != "line"]
    write_lines(
        to_single_partition(report).sortWithinPartitions(*sort_cols),
        path,
        overwrite=overwrite,
    )


def read_report(spark: SparkSession, path: str) -> dict[int, Centroids]:
    """Parse a cluster or sweep report into models keyed by k, skipping unrelated lines such as log output.

    Raises an error if a section has duplicate ids or its centroid count does not match its heading.
    """
    lines = read_lines(spark, path).select(
        "line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    rows = collect_small(
        lines.filter(F.col("line").rlike(f"{_HEADING_PATTERN}|{_CENTROID_PATTERN}")),
        "centroids",
    )
    sections: list[tuple[str, list[re.Match]]] = []
    for row in sorted(
        rows, key=lambda row: (row["file_path"], row["file_block_start"], row["row"])
    ):
        centroid_match = re.match(_CENTROID_PATTERN, row["line"])
        if not centroid_match:
            sections.append((row["line"], []))
        elif sections:
            sections[-1][1].append(centroid_match)
    if not sections:
        raise ValueError(f"there is no centroid report in {path}")
    return {
        len(centroids): _parse_model(heading, centroids)
        for heading, centroids in sections
    }


def build_member_lines(
    assignments: DataFrame,
    id_col: str,
    key_cols: Sequence[str] = (),
    per_line: int = MEMBERS_PER_LINE,
) -> DataFrame:
    """Paginate each cluster's members, in id order, into lines of at most ``per_line`` members.

    Returns one row per ``key_cols``, ``cluster_id`` and ``line_no``, in that order, with ``n``, ``first_id``,
    ``last_id`` and the formatted ``vectors``. Members are shuffled once, and row and task sizes stay bounded
    regardless of cluster size.
    """
    group_cols = [*key_cols, "cluster_id"]
    members = assignments.select(*group_cols, F.col(id_col).alias("_id"), "features")
    return paginate(members, group_cols, "_id", per_line).select(
        *group_cols,
        F.col("page").alias("line_no"),
        F.size("rows").cast("long").alias("n"),
        F.element_at("rows", 1)["_id"].alias("first_id"),
        F.element_at("rows", -1)["_id"].alias("last_id"),
        F.transform("rows.features", format_vector).alias("vectors"),
    )


def build_member_line_index(
    assignments: DataFrame,
    id_col: str,
    key_cols: Sequence[str] = (),
    per_line: int = MEMBERS_PER_LINE,
) -> DataFrame:
    """Like ``build_member_lines``, but omit the vectors to avoid shuffling and storing them."""
    group_cols = [*key_cols, "cluster_id"]
    numbered = with_row_numbers(
        assignments.select(*group_cols, id_col), group_cols, [id_col], "_place"
    )
    grouped = numbered.groupBy(
        *group_cols, F.expr(f"_place div {per_line}").alias("line_no")
    )
    agg_exprs = (
        F.count("*").alias("n"),
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
    )
    return grouped.agg(*agg_exprs).orderBy(*group_cols, "line_no")


def format_members() -> Column:
    """Format the vectors of a member line as ``a | b``."""
    return F.array_join("vectors", ARROW_SEPARATOR)


def format_arrow_line() -> Column:
    """Format a member line as ``id -> a | b``."""
    return F.format_string(ARROW_LINE, "cluster_id", format_members())


def format_list_line() -> Column:
    """Format a member line as ``(id,List(a, b))``."""
    return F.format_string(
        LIST_LINE, "cluster_id", F.array_join("vectors", LIST_SEPARATOR)
    )


def write_member_lines(
    lines: DataFrame,
    path: str,
    line_expr: Column,
    partition_cols: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write ``build_member_lines`` output as partitioned text. Reading files in name order preserves line order."""
    text_df = lines.select(*partition_cols, line_expr.alias("line"))
    text_df.write.partitionBy(*partition_cols).mode(
        "overwrite" if overwrite else "errorifexists"
    ).text(path)


def _parse_model(heading: str, centroids: list[re.Match]) -> Centroids:
    k_match = re.search(r"k=(\d+)", heading)
    if k_match and int(k_match[1]) != len(centroids):
        raise ValueError(
            f"the report's section for k={k_match[1]} has {len(centroids)} centroids"
        )
    ids = [
        index if centroid[1] is None else int(centroid[1])
        for index, centroid in enumerate(centroids)
    ]
    return Centroids.of(
        [[float(value) for value in centroid[2].split(",")] for centroid in centroids],
        ids,
    )


def _prepend_heading(
    centroids: DataFrame, key_cols: list[str], heading: Column, line: Column
) -> DataFrame:
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("cluster_id", line.alias("line")))
    )["line"]
    sections = (
        to_single_partition(centroids)
        .groupBy(*key_cols)
        .agg(sorted_lines.alias("lines"))
    )
    return sections.select(
        *key_cols,
        F.posexplode(F.array_prepend("lines", heading)).alias("line_no", "line"),
    )
