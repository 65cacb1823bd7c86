"""Streaming ingestion that cleans and labels raw lines. Input rows have a ``line_id`` and a ``line``.

Redelivered lines are deduplicated however late they arrive, so a watermark could never evict their ids from a state
store. The output table already contains every id, so it is used for deduplication instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from huddle.centroids import Centroids
from huddle.operators.assignment import assign
from huddle.operators.cleaning import classify_lines, clean_lines, is_valid_line
from huddle.runtime import broadcast_keys, cached
from huddle.sources.versions import VersionedTable


class DeduplicatedLineTable:
    """An append-only table of lines processed by ``transform`` and deduplicated on ``line_id``.

    Ids above the high-water mark are guaranteed to be new. Only the others are looked up, by scanning the id column of
    the range partitions they fall in. This also makes replaying a batch after a restart idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._table = VersionedTable(spark, path, F.col("line_id"), by)
        self._convert = transform

    def following(self, lines: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch of lines."""
        return lines.writeStream.foreachBatch(lambda batch_df, _: self.append(batch_df))

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._table.read()

    def append(self, lines: DataFrame) -> None:
        """Append the lines of a batch that are not already in the table.

        Candidate duplicate ids are scanned separately, so existing lines are filtered out before the rest are sorted.
        """
        rows = self._convert(lines).dropDuplicates(["line_id"])
        with ExitStack() as stack:
            if metadata := self._table.notes():
                is_candidate = F.col("line_id") <= metadata["highest_id"]
                candidate_ids = stack.enter_context(
                    cached(lines.filter(is_candidate).select("line_id"))
                )
                rows = self._without_stored(rows, candidate_ids)
            self._table.append(rows, highest_as="highest_id")

    def _without_stored(self, rows: DataFrame, candidate_ids: DataFrame) -> DataFrame:
        n_ids = candidate_ids.count()
        if not n_ids:
            return rows
        stored_ids = self._table.read(around=candidate_ids).select("line_id")
        duplicate_ids = stored_ids.join(
            broadcast_keys(candidate_ids.distinct(), at_most=n_ids),
            "line_id",
            "left_semi",
        )
        return rows.join(
            broadcast_keys(duplicate_ids, at_most=n_ids), "line_id", "left_anti"
        )


class CleanedLineTable(DeduplicatedLineTable):
    """Lines partitioned by ``verdict``: valid lines are cleaned and invalid lines are quarantined unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["verdict"], _classify_and_clean)

    def kept(self) -> DataFrame:
        """Return the ``line_id`` and ``cleaned`` text of the valid lines."""
        return (
            self.read().filter(F.col("verdict") == "kept").select("line_id", "cleaned")
        )

    def quarantined(self) -> DataFrame:
        """Return the ``line_id``, ``line`` and ``outcome`` of the invalid lines."""
        return (
            self.read()
            .filter(F.col("verdict") == "quarantined")
            .select("line_id", "line", "outcome")
        )


class LabelledLineTable(DeduplicatedLineTable):
    """Lines that parse to a finite point, with their ``sensor_id``, ``features`` and label, partitioned by cluster."""

    def __init__(self, spark: SparkSession, path: str, model: Centroids):
        def assign_clusters(lines: DataFrame) -> DataFrame:
            return assign(
                clean_lines(lines, finite_only=True).select(
                    "line_id", "sensor_id", "features"
                ),
                model,
            )

        super().__init__(spark, path, ["cluster_id"], assign_clusters)


def _classify_and_clean(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).select(
        "line_id",
        F.when(is_valid_line(), F.col("cleaned")).alias("cleaned"),
        F.when(~is_valid_line(), F.col("line")).alias("line"),
        "outcome",
        F.when(is_valid_line(), "kept").otherwise("quarantined").alias("verdict"),
    )
