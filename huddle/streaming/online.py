"""Streaming k-means with monthly updates and exponential decay."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from huddle.centroids import Centroids
from huddle.operators.blocks import PointBlocks
from huddle.operators.tallies import ClusterAggregates, aggregate_single_model
from huddle.runtime import create_local_dataframe
from huddle.sources.tables import to_single_partition
from huddle.sources.versions import KeyedTable
from huddle.streaming.arrivals import get_batch_key

_EPOCH = date(1970, 1, 1)
_VERSION_SCHEMA = "month_start date, cluster_id bigint, n bigint, centroid array<double>, weight double"


@dataclass
class _MonthState:
    """The centroids and weights at the start of a month, and the running counts and sums of its points."""

    start: date
    opening: Centroids
    prior: np.ndarray
    n: np.ndarray
    sums: np.ndarray

    @classmethod
    def beginning(
        cls, start: date, centroids: Centroids, weights: np.ndarray
    ) -> _MonthState:
        return cls(
            start,
            centroids,
            weights,
            np.zeros(len(centroids), np.int64),
            np.zeros_like(centroids.vectors),
        )

    @classmethod
    def from_json(cls, data: dict) -> _MonthState:
        arrays = [np.array(data[name]) for name in ("prior", "n", "sums")]
        return cls(
            date.fromisoformat(data["start"]), Centroids.of(**data["opening"]), *arrays
        )

    def to_json(self) -> dict:
        arrays = {
            "prior": self.prior.tolist(),
            "n": self.n.tolist(),
            "sums": self.sums.tolist(),
        }
        return {
            "start": self.start.isoformat(),
            "opening": self.opening.to_json(),
            **arrays,
        }

    @property
    def centroids(self) -> Centroids:
        return self.opening.moved_to(
            ClusterAggregates(self.n, self.n, self.sums).means(self.opening, self.prior)
        )

    @property
    def weights(self) -> np.ndarray:
        return self.prior + self.n


class OnlineModel:
    """A streaming k-means model that stores one version for each calendar month with data.

    Each month multiplies the centroid weights by ``decay``, assigns its points to the start-of-month centroids, and
    updates each centroid to the weighted mean of itself and its points. The current month's running sums are committed
    atomically with its version, so the result does not depend on batch boundaries or restarts.
    """

    def __init__(
        self, spark: SparkSession, path: str, start: Centroids, decay: float = 0.5
    ):
        if not 0 <= decay <= 1:
            raise ValueError(f"the decay must be between 0 and 1, not {decay}")
        self._table = KeyedTable(spark, path, ["month_start", "cluster_id"])
        self._start = start
        self._decay = decay

    def following(
        self, points: DataFrame, time_col: str = "received_at"
    ) -> DataStreamWriter:
        """Return a writer that trains on batches arriving in ``time_col`` order. Data for a closed month raises."""
        first_day = F.unix_date(F.trunc(F.to_date(time_col), "month"))
        training_df = points.filter(F.isnotnull(time_col)).select(
            "features", first_day.alias("first_day")
        )
        return training_df.writeStream.foreachBatch(self._learn)

    def read(self) -> DataFrame:
        """Return the monthly ``n`` and updated ``centroid`` and ``weight`` per ``month_start`` and ``cluster_id``."""
        return self._table.read()

    def _learn(self, points: DataFrame, batch_id: int) -> None:
        metadata = self._table.notes()
        batch_key = get_batch_key(points, batch_id)
        if metadata is None:
            state = _MonthState.beginning(
                date.min, self._start, np.zeros(len(self._start))
            )
        elif metadata["batch"] == batch_key:
            return
        else:
            state = _MonthState.from_json(metadata["month"])
        rows = []
        with PointBlocks(points, self._start.width, group_col="first_day") as blocks:
            for first_day in blocks.groups():
                state = self._reach(state, _EPOCH + timedelta(days=first_day))
                totals = aggregate_single_model(
                    blocks.of_groups(first_day, first_day),
                    state.opening,
                    with_sse=False,
                )
                state.n += totals.n
                state.sums += totals.sums
                clusters = zip(
                    state.opening.ids, state.n, state.centroids.vectors, state.weights
                )
                rows += [(state.start, *cluster) for cluster in clusters]
        versions_df = to_single_partition(
            create_local_dataframe(points.sparkSession, rows, _VERSION_SCHEMA)
        )
        self._table.upsert(versions_df, batch=batch_key, month=state.to_json())

    def _reach(self, state: _MonthState, start: date) -> _MonthState:
        """Return ``state`` if its month begins at ``start``, otherwise roll over to that month with decayed weights."""
        if start < state.start:
            raise ValueError(
                f"points of {start:%Y-%m} came after those of {state.start:%Y-%m}"
            )
        return (
            state
            if start == state.start
            else _MonthState.beginning(
                start, state.centroids, state.weights * self._decay
            )
        )
