"""Lloyd's algorithm for multiple models, which share a single pass over the points per iteration.

Tasks emit only per-cluster sums, and every pass starts from the cached blocks, so the lineage does not grow.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np

from huddle.centroids import Centroids
from huddle.operators.blocks import PointBlocks
from huddle.operators.points import require_points
from huddle.operators.tallies import ClusterAggregates, BlockTransform, tally

_log = logging.getLogger(__name__)


class IterationMetrics(NamedTuple):
    """Metrics for one iteration. ``sse`` (before the centroid update) and ``switched`` are computed only on request."""

    delta: float
    empty_clusters: int
    sse: float | None = None
    switched: int | None = None


@dataclass(frozen=True)
class StopRule:
    """Stopping criterion that ends a fit once the metric named by ``watch`` is at most ``tolerance``.

    ``delta`` is the sum of squared centroid shifts, and ``switched`` is the number of reassigned points.
    At least one iteration runs, and the last centroid update is applied. ``max_iterations=None`` sets no limit.
    """

    tolerance: float = 0.001
    max_iterations: int | None = 300
    watch: Literal["delta", "switched"] = "delta"

    def __post_init__(self) -> None:
        if not self.tolerance >= 0:
            raise ValueError(
                f"the tolerance must be zero or more, not {self.tolerance}"
            )
        if self.max_iterations is not None and self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be at least 1, not {self.max_iterations}"
            )
        if self.watch not in ("delta", "switched"):
            raise ValueError(f"watch must be 'delta' or 'switched', not {self.watch!r}")

    def converged(self, fit: FitState) -> bool:
        """Return whether the last iteration met the tolerance."""
        metric = getattr(fit.steps[-1], self.watch) if fit.steps else None
        return metric is not None and metric <= self.tolerance

    def finished(self, fit: FitState) -> bool:
        """Return whether a fit has converged or reached ``max_iterations``."""
        return self.converged(fit) or (
            self.max_iterations is not None and len(fit.steps) >= self.max_iterations
        )


@dataclass(frozen=True, eq=False)
class FitState:
    """Training state of one model. ``previous`` and ``sizes`` hold the values from before the last centroid update."""

    start: Centroids
    centroids: Centroids
    previous: Centroids | None = None
    sizes: np.ndarray | None = None
    steps: tuple[IterationMetrics, ...] = ()

    @classmethod
    def starting_at(cls, start: Centroids) -> FitState:
        return cls(start, start)

    def advance(self, aggs: ClusterAggregates, new_vectors: np.ndarray) -> FitState:
        """Return the next state, with the centroids updated to ``new_vectors`` and the iteration's metrics appended."""
        if not np.isfinite(new_vectors).all():
            raise ValueError(
                "the coordinates of a cluster add up to more than a double can hold"
            )
        metrics = IterationMetrics(
            delta=float(np.square(new_vectors - self.centroids.vectors).sum()),
            empty_clusters=int((aggs.n == 0).sum()),
            sse=None if aggs.sse is None else float(aggs.sse.sum()),
            switched=aggs.switched,
        )
        return FitState(
            self.start,
            self.centroids.moved_to(new_vectors),
            self.centroids,
            aggs.n,
            (*self.steps, metrics),
        )


def run_iterations(
    blocks: PointBlocks,
    fits: Mapping[Hashable, FitState],
    stop: StopRule,
    *,
    trace: bool = False,
    on_empty: Literal["keep", "error"] = "keep",
    allow_no_points: bool = False,
    move: Callable[
        [ClusterAggregates, Centroids], np.ndarray
    ] = ClusterAggregates.means,
    views: Mapping[Hashable, BlockTransform] | None = None,
    by_group: bool = False,
    tie: float = 0.0,
) -> Iterator[dict[Hashable, FitState]]:
    """Yield the state of all fits after each pass. Finished fits are left unchanged and skipped in later passes.

    ``trace`` records each iteration's SSE and number of reassigned points, and ``on_empty`` controls whether an empty
    cluster keeps its centroid. Empty input raises an error unless ``allow_no_points``. ``move`` computes the updated
    centroids. The remaining options are forwarded to ``tally``.
    """
    if on_empty not in ("keep", "error"):
        raise ValueError(f"on_empty must be 'keep' or 'error', not {on_empty!r}")
    fits = dict(fits)
    track_reassignments = trace or stop.watch == "switched"
    while active_fits := {
        key: fit for key, fit in fits.items() if not stop.finished(fit)
    }:
        models = {key: fit.centroids for key, fit in active_fits.items()}
        previous = {
            key: fit.previous
            for key, fit in active_fits.items()
            if fit.steps and track_reassignments
        }
        aggs_by_model = tally(
            blocks,
            models,
            with_sse=trace,
            earlier=previous,
            views=views,
            by_group=by_group,
            tie=tie,
        )
        for key, aggs in aggs_by_model.items():
            if not allow_no_points:
                require_points(aggs.n.sum())
            if on_empty == "error" and not aggs.n.all():
                cluster_id = models[key].ids[aggs.n.argmin()]
                raise ValueError(
                    f"cluster {cluster_id} of model {key} is empty in iteration {len(fits[key].steps)}"
                )
            fits[key] = fits[key].advance(aggs, move(aggs, models[key]))
            _log.info(
                "model %s, iteration %d: delta %g",
                key,
                len(fits[key].steps) - 1,
                fits[key].steps[-1].delta,
            )
        yield dict(fits)


def fit_until_converged(
    blocks: PointBlocks,
    initial_centroids: Mapping[Hashable, Centroids],
    stop: StopRule,
    **options,
) -> dict[Hashable, FitState]:
    """Fit every model until it meets the stopping criterion. ``options`` are forwarded to ``run_iterations``."""
    fits = {
        key: FitState.starting_at(centroids)
        for key, centroids in initial_centroids.items()
    }
    for state in run_iterations(blocks, fits, stop, **options):
        fits = state
    return fits
