"""Fit k-means models to a DataFrame and build the result tables."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from huddle.centroids import Centroids, get_common_width
from huddle.operators.assignment import assign_each
from huddle.operators.blocks import PointBlocks
from huddle.operators.lloyd import FitState, StopRule, fit_until_converged
from huddle.operators.points import usable
from huddle.operators.seeding import draw_starts
from huddle.operators.tallies import ClusterAggregates, BlockTransform, tally
from huddle.runtime import create_local_dataframe


@dataclass(frozen=True, eq=False)
class Clustering:
    """Fitted models and the cluster aggregates for their final centroids. ``key`` is the model key column's DDL."""

    spark: SparkSession
    fits: Mapping[Hashable, FitState]
    tallies: Mapping[Hashable, ClusterAggregates]
    stop: StopRule
    key: str = "k int"

    @property
    def centroids(self) -> Centroids:
        """The final centroids. Requires exactly one model."""
        if len(self.fits) != 1:
            raise ValueError(
                f"there are {len(self.fits)} models; pick one from models()"
            )
        return next(iter(self.fits.values())).centroids

    def models(
        self, which: Literal["final", "previous"] = "final"
    ) -> dict[Hashable, Centroids]:
        """Return each model's final centroids, or those used in its last assignment step."""
        if which not in ("final", "previous"):
            raise ValueError(f"which must be 'final' or 'previous', not {which!r}")
        return {
            name: fit.centroids if which == "final" else fit.previous
            for name, fit in self.fits.items()
        }

    def label(
        self, points: DataFrame, which: Literal["final", "previous"] = "final"
    ) -> DataFrame:
        """Return one row per valid point and model: the input columns, model key, ``cluster_id`` and ``sq_dist``."""
        return assign_each(points, self.models(which), self.key.split()[0])

    def best(self, tie: float = 1e-9) -> Hashable:
        """Return the lowest model key whose SSE is within the relative tolerance ``tie`` of the minimum."""
        sse_by_model = {name: aggs.sse.sum() for name, aggs in self.tallies.items()}
        threshold = min(sse_by_model.values()) * (1 + tie)
        return min(name for name, sse in sse_by_model.items() if sse <= threshold)

    def clusters(self) -> DataFrame:
        """Return one row per model and cluster.

        ``n``, ``weight`` and ``sse`` aggregate the points nearest the final ``centroid``, and ``n_last_round`` is the
        cluster size before the last centroid update. The columns from ``rounds`` onward are model-level metrics.
        """
        rows = []
        for name, fit in self.fits.items():
            aggs, model_metrics = self.tallies[name], self._overall(name)
            columns = (
                fit.start.vectors,
                fit.centroids.vectors,
                aggs.n,
                aggs.weight,
                aggs.sse,
                fit.sizes,
            )
            rows += [
                (name, *cluster, *model_metrics)
                for cluster in zip(fit.centroids.ids, *columns)
            ]
        schema = (
            f"{self.key}, cluster_id bigint, start array<double>, centroid array<double>, n bigint, weight double, "
            "sse double, n_last_round bigint, rounds int, converged boolean, total_points bigint, model_sse double"
        )
        return create_local_dataframe(self.spark, rows, schema)

    def summary(self) -> DataFrame:
        """Return one row per model with its iteration count, convergence flag, point count and SSE."""
        schema = f"{self.key}, rounds int, converged boolean, n bigint, sse double"
        return create_local_dataframe(
            self.spark, [(name, *self._overall(name)) for name in self.fits], schema
        )

    def trace(self) -> DataFrame:
        """Return one row per model and iteration. ``sse`` and ``switched`` are null unless fitted with ``trace``."""
        rows = [
            (name, i, *metrics)
            for name, fit in self.fits.items()
            for i, metrics in enumerate(fit.steps)
        ]
        schema = f"{self.key}, iteration int, delta double, empty_clusters int, sse double, switched bigint"
        return create_local_dataframe(self.spark, rows, schema)

    def _overall(self, name: Hashable) -> tuple[int, bool, int, float]:
        fit, aggs = self.fits[name], self.tallies[name]
        return (
            len(fit.steps),
            self.stop.converged(fit),
            int(aggs.n.sum()),
            float(aggs.sse.sum()),
        )


def sweep(
    points: DataFrame,
    initial_centroids: Mapping[Hashable, Centroids] | Iterable[int],
    stop: StopRule = StopRule(),
    *,
    key: str = "k int",
    weight_col: str | None = None,
    strict: bool = False,
    on_empty: Literal["keep", "error"] = "keep",
    allow_no_points: bool = False,
    trace: bool = False,
    tie: float = 0.0,
) -> Clustering:
    """Fit an independent model per initialization, sharing passes over the data until the slowest one finishes.

    Args:
        points: rows with ``features``. Duplicate rows are counted, and features are never scaled.
        initial_centroids: each model's initial centroids, or values of k to initialize from random distinct vectors.
        stop: the stopping criterion, applied to each model independently.
        key: name and SQL type of the result column that holds the keys of ``initial_centroids``.
        weight_col: a column of positive point weights.
        strict: fail on a null, wrong-length or non-finite vector instead of skipping it.
        on_empty: whether an empty cluster keeps its centroid or raises an error.
        allow_no_points: keep the initial centroids instead of failing if there are no valid points.
        trace: also record each iteration's SSE and number of reassigned points, at about twice the cost.
        tie: centroids within this relative distance of the nearest count as tied. Ties are broken by lowest id.
    """
    if not isinstance(initial_centroids, Mapping):
        initial_centroids = draw_starts(points, initial_centroids)
    width = get_common_width(initial_centroids.values())
    with PointBlocks(
        usable(points, width, strict), width, weight_col=weight_col
    ) as blocks:
        return fit_sweep_on_blocks(
            blocks,
            initial_centroids,
            stop,
            key=key,
            on_empty=on_empty,
            allow_no_points=allow_no_points,
            trace=trace,
            tie=tie,
        )


def fit_sweep_on_blocks(
    blocks: PointBlocks,
    initial_centroids: Mapping[Hashable, Centroids],
    stop: StopRule,
    *,
    key: str = "k int",
    views: Mapping[Hashable, BlockTransform] | None = None,
    tie: float = 0.0,
    **options,
) -> Clustering:
    """Run ``sweep`` on existing, shared blocks. ``options`` are forwarded to ``lloyd.run_iterations``."""
    fits = fit_until_converged(
        blocks, initial_centroids, stop, views=views, tie=tie, **options
    )
    aggs_by_model = tally(
        blocks,
        {name: state.centroids for name, state in fits.items()},
        views=views,
        tie=tie,
    )
    return Clustering(blocks.spark, fits, aggs_by_model, stop, key)


def fit(
    points: DataFrame, init: Centroids | int, stop: StopRule = StopRule(), **options
) -> Clustering:
    """Fit one model from ``init``: initial centroids or the number to sample. ``options`` are passed to ``sweep``."""
    return sweep(
        points,
        {len(init): init} if isinstance(init, Centroids) else [init],
        stop,
        **options,
    )
