"""Incremental maintenance of stored labels and cluster statistics as points change and models are replaced.

Points have a unique ``point_id`` and ``features``. Change records have ``point_id``, ``changed_at``, ``change_id``,
``is_deleted`` and ``features``. Only the latest change per point applies, ordered by timestamp and then id. The last
applied change is tracked per point, including deletes, so changes may be batched arbitrarily, reordered or replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.vectors import mean_from_sum, scale, vector_sum
from huddle.operators.assignment import assign, members
from huddle.runtime import broadcast_keys
from huddle.sources.versions import KeyedTable, VersionedTable

_CHANGE_ORDER_COLS = ["changed_at", "change_id"]
_COUNT_COLS = ["n_before", "n_left", "n_joined", "n_after"]


def get_latest_unapplied_changes(
    changes: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return each point's latest change, unless ``applied`` has it or a newer one. Deletes have null features."""
    change_struct = F.struct(
        *_CHANGE_ORDER_COLS,
        F.when(~F.col("is_deleted"), F.col("features")).alias("features"),
    )
    typed_changes = changes.withColumn(
        "changed_at", F.col("changed_at").cast("timestamp_ntz")
    )
    latest = (
        typed_changes.groupBy("point_id")
        .agg(F.max(change_struct).alias("change"))
        .select("point_id", "change.*")
    )
    if applied is None:
        return latest
    applied_versions = applied.filter(F.isnotnull("change_id")).select(
        "point_id", F.struct(*_CHANGE_ORDER_COLS).alias("applied")
    )
    is_newer = F.isnull("applied") | (F.struct(*_CHANGE_ORDER_COLS) > F.col("applied"))
    return (
        latest.join(applied_versions, "point_id", "left")
        .filter(is_newer)
        .drop("applied")
    )


class LabelTable:
    """A stored table of labelled points, together with the model that labelled them.

    Merges and model changes are atomic: readers never see a partial update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["point_id"], F.col("point_id"))

    @classmethod
    def create(cls, points: DataFrame, model: Centroids, path: str) -> LabelTable:
        """Label the valid points and write them to ``path``, replacing any existing table."""
        label_table = cls(points.sparkSession, path)
        null_change_cols = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("long"),
        }
        rows = members(points.select("point_id", "features"), model).withColumns(
            null_change_cols | _null_old_label_columns()
        )
        label_table._table.replace(rows, model=model.to_json())
        return label_table

    @property
    def model(self) -> Centroids:
        """The model that produced the stored labels."""
        return Centroids.of(**self._table.notes()["model"])

    def read(self) -> DataFrame:
        """Return each point's ``point_id``, ``features``, ``cluster_id``, ``sq_dist`` and last applied change."""
        return (
            self._table.read()
            .filter(F.isnotnull("cluster_id"))
            .drop("old_cluster_id", "old_sq_dist")
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes. Only the id ranges with changes are read."""
        pending_changes = get_latest_unapplied_changes(
            changes, self._table.read(around=changes.select("point_id"))
        )
        self._table.upsert(
            assign(pending_changes, self.model).withColumns(_null_old_label_columns())
        )

    def relabel(self, model: Centroids) -> DataFrame:
        """Relabel the table with a new model. Returns the reassigned points, including their ``old_`` label columns."""
        rows = self._table.read().withColumns(
            {"old_cluster_id": F.col("cluster_id"), "old_sq_dist": F.col("sq_dist")}
        )
        self._table.replace(assign(rows, model), model=model.to_json())
        return self._table.read().filter(F.col("cluster_id") != F.col("old_cluster_id"))


class IncrementalClusterStats:
    """Stored per-cluster counts and means, updated incrementally without relabelling unchanged points.

    The statistics start from a baseline of the original points, subtract the old values of changed points and add
    their current values. Sums are bucketed by order of magnitude, so subtracting a very large faulty reading does not
    lose the precision of the normal ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._baseline = VersionedTable(spark, f"{path}/baseline")
        self._changed = KeyedTable(
            spark, f"{path}/changed", ["point_id"], F.col("point_id")
        )
        self._figures = VersionedTable(spark, f"{path}/figures")

    @classmethod
    def create(
        cls, points: DataFrame, model: Centroids, path: str
    ) -> IncrementalClusterStats:
        """Label all points once and write the baseline cluster statistics."""
        stats = cls(points.sparkSession, path)
        if stats._baseline.notes():
            raise ValueError(f"there are figures at {path} already")
        entries = members(points.select("features"), model).select(
            F.inline(F.array(_entry("", 1, n_before=F.lit(True))))
        )
        stats._baseline.replace(
            _aggregate_entries(entries, model.width), model=model.to_json()
        )
        return stats

    @property
    def model(self) -> Centroids:
        """The model these statistics describe."""
        return Centroids.of(**self._baseline.notes()["model"])

    def apply(self, changes: DataFrame, original_points: DataFrame) -> None:
        """Update the statistics. Old values are looked up in ``original_points``, the points passed to ``create``."""
        model = self.model
        applied = (
            None
            if self._changed.notes() is None
            else self._changed.read(around=changes.select("point_id"))
        )
        new_assignments = assign(get_latest_unapplied_changes(changes, applied), model)
        changed_ids = broadcast_keys(
            changes.select("point_id").distinct(), at_most=changes.count()
        )
        affected_points = original_points.join(changed_ids, "point_id", "left_semi")
        old_assignments = members(affected_points, model).selectExpr(
            "point_id", "features old_features", "cluster_id old_cluster_id"
        )
        self._changed.upsert(
            new_assignments.join(old_assignments, "point_id", "left").drop("sq_dist")
        )
        cluster_changed = ~F.col("cluster_id").eqNullSafe(F.col("old_cluster_id"))
        deltas = F.inline(
            F.array(
                _entry("old_", -1, n_left=cluster_changed),
                _entry("", 1, n_joined=cluster_changed),
            )
        )
        entries = self._changed.read().select(deltas).filter(F.isnotnull("cluster_id"))
        self._figures.replace(
            _aggregate_entries(entries.unionByName(self._baseline.read()), model.width)
        )

    def read(self) -> DataFrame:
        """Return ``n_before``, ``n_left``, ``n_joined``, ``n_after`` and ``mean`` per ``cluster_id``.

        The mean of an empty cluster falls back to its centroid.
        """
        model = self.model
        stats_table = self._baseline if self._figures.notes() is None else self._figures
        total = vector_sum(
            F.when(F.col("n_after") > 0, F.col("total")), model.width
        ).alias("total")
        totals = (
            stats_table.read()
            .groupBy("cluster_id")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLS], total)
        )
        clusters = (
            model.to_table(self._spark)
            .join(totals, "cluster_id", "left")
            .fillna(0, _COUNT_COLS)
        )
        mean = F.coalesce(mean_from_sum("total", F.col("n_after")), "centroid")
        return clusters.select("cluster_id", *_COUNT_COLS, mean.alias("mean"))


def _null_old_label_columns() -> dict[str, Column]:
    return {
        "old_cluster_id": F.lit(None).cast("long"),
        "old_sq_dist": F.lit(None).cast("double"),
    }


def _entry(prefix: str, sign: int, **count_flags: Column) -> Column:
    """Build the statistics delta for adding (``sign=1``) or removing (``sign=-1``) a labelled point."""
    features = F.col(f"{prefix}features")
    max_abs = F.greatest(F.array_max(features), -F.array_min(features), F.lit(1.0))
    counts = (
        {name: F.lit(0) for name in _COUNT_COLS}
        | count_flags
        | {"n_after": F.lit(sign)}
    )
    return F.struct(
        F.col(f"{prefix}cluster_id").alias("cluster_id"),
        F.rint(F.log10(max_abs) / 4).alias("magnitude"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
        (features if sign > 0 else scale(features, -1.0)).alias("total"),
    )


def _aggregate_entries(entries: DataFrame, width: int) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLS]
    return entries.groupBy("cluster_id", "magnitude").agg(
        *sums, vector_sum("total", width).alias("total")
    )
