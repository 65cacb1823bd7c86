"""Queries that read, parse and clean uploaded text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import MAX_MODEL_VALUES
from huddle.functions import text
from huddle.operators import cleaning
from huddle.operators.seeding import sample_distinct_up_to
from huddle.plans.text_jobs import load_points
from huddle.queries import inputs, sql
from huddle.runtime import cached, materialize, new_scratch_path
from huddle.sources.tables import read_table, write_parquet
from huddle.sources.text import export_lines, read_lines, write_lines


def scan_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw lines to a directory of text files and read them back unchanged."""
    output = output or new_scratch_path(spark, "lines")
    return read_lines(
        spark, export_lines(read_table(spark, data_dir, "raw_lines"), output)
    )


SCAN_LINES_SQL = "SELECT line FROM raw_lines"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw lines into zero-indexed fields. Quoting is not supported, and trailing empty fields are dropped."""
    fields = F.posexplode(text.split_fields(F.col("line"))).alias("position", "field")
    return read_table(spark, data_dir, "raw_lines").select("line_id", fields)


SPLIT_FIELDS_SQL = f"""
SELECT line_id, (generate_subscripts(parts, 1) - 1)::INT AS position, unnest(parts) AS field
FROM (SELECT line_id, {sql.fields("line")} AS parts FROM raw_lines)
"""


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines whose three reading fields are all numeric."""
    return cleaning.clean_lines(read_table(spark, data_dir, "raw_lines")).select(
        "line_id", "line"
    )


FILTER_NUMERIC_SQL = f"SELECT line_id, line FROM ({sql.NUMERIC_LINES})"


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three reading fields of each numeric raw line, preserving their original formatting."""
    return cleaning.clean_lines(read_table(spark, data_dir, "raw_lines")).select(
        "line_id", "cleaned"
    )


PROJECT_FIELDS_SQL = f"SELECT line_id, cleaned FROM ({sql.NUMERIC_LINES})"


def sink_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw lines' finite readings as point text suitable for a strict fit, and return the written lines."""
    output = output or new_scratch_path(spark, "cleaned")
    write_lines(
        cleaning.clean_lines(
            read_table(spark, data_dir, "raw_lines"), finite_only=True
        ),
        output,
        "cleaned",
    )
    return read_lines(spark, output).withColumnRenamed("line", "cleaned")


SINK_CLEANED_SQL = (
    f"SELECT cleaned FROM ({sql.CLASSIFIED_LINES}) WHERE outcome = 'kept'"
)


def clean_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw lines by day and outcome, and quarantine the rejected lines unchanged in ``output``.

    The text is read and parsed once for both outputs.
    """
    with cached(
        cleaning.line_outcomes(read_table(spark, data_dir, "raw_lines"))
    ) as outcomes:
        write_parquet(
            outcomes.filter(~cleaning.is_valid_line()),
            output or new_scratch_path(spark, "quarantine"),
        )
        report = materialize(
            cleaning.outcome_report(
                outcomes, F.to_date("received_at"), "sensor_id", "line_id"
            )
        )
    return report.withColumnsRenamed(
        {"period": "received_day", "senders": "sensors", "first_id": "first_line_id"}
    )


CLEAN_REJECT_REPORT_SQL = f"""
SELECT received_at::DATE AS received_day, outcome, count(*) AS n, count(DISTINCT sensor_id) AS sensors,
       min(line_id) AS first_line_id
FROM ({sql.CLASSIFIED_LINES}) GROUP BY ALL
"""


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse point lines of any width into one row per coordinate. Non-numeric fields become null."""
    coordinates = inputs.explode_vector(cleaning.vectorize(F.col("line")))
    return read_table(spark, data_dir, "point_lines").select("line_id", coordinates)


VECTORIZE_SQL = f"""
SELECT line_id, (generate_subscripts(features, 1) - 1)::INT AS dim, unnest(features) AS coordinate
FROM ({sql.LINE_VECTORS})
"""


def scan_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the point lines into a typed table and return each line with its validation status."""
    points = load_points(
        read_table(spark, data_dir, "point_lines"),
        output or new_scratch_path(spark, "points"),
    )
    return points.select("line_id", "status", "width", *inputs.xyz("features"))


SCAN_POINTS_SQL = f"""
SELECT line_id, status, len(features)::INT AS width, {sql.xyz("(CASE WHEN status = 'ok' THEN features END)")}
FROM (SELECT *, CASE WHEN len(features) = 0 THEN 'empty'
                     WHEN list_count(features) < len(features) THEN 'not_numeric'
                     WHEN len(features) <> 3 THEN 'wrong_width'
                     WHEN {sql.is_valid_point("features")} THEN 'ok'
                     ELSE 'not_finite' END AS status
      FROM ({sql.LINE_VECTORS}))
"""


def scan_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the k values for a sweep: count each k's occurrences and check for at least k distinct points."""
    k_values = cleaning.parse_k_lines(read_table(spark, data_dir, "k_lines")).filter(
        F.isnotnull("k")
    )
    max_k = (
        k_values.filter(F.col("k") <= MAX_MODEL_VALUES // inputs.POINT_WIDTH)
        .agg(F.max("k"))
        .first()[0]
    )
    seeds = sample_distinct_up_to(
        inputs.points(spark, data_dir), inputs.POINT_WIDTH, max_k or 1, "point_id"
    )
    return k_values.groupBy("k").agg(
        F.count("*").alias("times_listed"),
        (F.col("k") <= len(seeds)).alias("is_feasible"),
    )


SCAN_K_VALUES_SQL = f"""
SELECT k, times_listed, k <= (SELECT count(DISTINCT features) FROM ({sql.POINTS})) AS is_feasible FROM ({sql.K_LIST})
"""
