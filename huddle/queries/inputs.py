"""Table loaders, settings and output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.vectors import coordinates
from huddle.operators.assignment import members
from huddle.operators.blocks import PointBlocks
from huddle.operators.lloyd import StopRule
from huddle.sources.tables import read_table

AXES = ("x", "y", "z")
POINT_WIDTH = len(AXES)
SPECTRUM_WIDTH = 32
EMBEDDING_WIDTH = 64

STRICT_STOP_RULE = StopRule(0.001)
LOOSE_STOP_RULE = StopRule(0.5)

HOLDOUT_START_DATE = "2024-10-01"
NOISE_FLOOR = 1e-9


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed readings, including invalid ones."""
    return read_table(spark, data_dir, "points")


def load_point_blocks(
    spark: SparkSession, data_dir: str, id_col: str | None = None
) -> PointBlocks:
    """Load the valid readings, packed into blocks for repeated passes."""
    return PointBlocks(points(spark, data_dir), POINT_WIDTH, id_col=id_col)


def load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the readings into those received before the holdout date and those received on or after it."""
    readings = points(spark, data_dir)
    is_train = F.col("received_at") < F.lit(HOLDOUT_START_DATE).cast("timestamp_ntz")
    return readings.filter(is_train), readings.filter(~is_train)


def load_initial_centroids_by_k(
    spark: SparkSession, data_dir: str
) -> dict[int, Centroids]:
    """Load the initial centroids for every k."""
    return Centroids.sets_from_table(
        read_table(spark, data_dir, "start_centroids"), "k"
    )


def load_initial_centroids(
    spark: SparkSession, data_dir: str, k: int = 10
) -> Centroids:
    """Load the initial centroids for the given k."""
    return Centroids.from_table(
        read_table(spark, data_dir, "start_centroids").filter(F.col("k") == k)
    )


def load_models_by_name(spark: SparkSession, data_dir: str) -> dict[str, Centroids]:
    """Load all stored models, keyed by name."""
    return Centroids.sets_from_table(
        read_table(spark, data_dir, "model_centroids"), "model_name"
    )


def model(spark: SparkSession, data_dir: str, name: str = "live") -> Centroids:
    """Load a model by name, defaulting to the live model."""
    return Centroids.from_table(
        read_table(spark, data_dir, "model_centroids").filter(
            F.col("model_name") == name
        )
    )


def load_live_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings and assign them to the live model's clusters."""
    return members(points(spark, data_dir), model(spark, data_dir))


def xyz(vector: str, prefix: str = "") -> list[Column]:
    """Split a three-dimensional vector into x, y and z columns."""
    return [
        value.alias(prefix + axis)
        for axis, value in zip(AXES, coordinates(vector, POINT_WIDTH))
    ]


def explode_vector(vector: Column | str) -> Column:
    """Explode a vector of any width into one row per ``dim`` with its ``coordinate``."""
    return F.posexplode(vector).alias("dim", "coordinate")


def zero_below_noise_floor(col_name: str) -> Column:
    """Set a sum-of-squares column to 0 where it is below ``NOISE_FLOOR``, to suppress rounding error."""
    return (
        F.when(F.col(col_name) < NOISE_FLOOR, 0.0)
        .otherwise(F.col(col_name))
        .alias(col_name)
    )
