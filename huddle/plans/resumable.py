"""Long-running fits that checkpoint their progress and resume after a restart."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids, get_common_width
from huddle.operators.blocks import PointBlocks
from huddle.operators.kmeans import fit_sweep_on_blocks
from huddle.operators.lloyd import FitState, IterationMetrics, StopRule, run_iterations
from huddle.operators.tallies import aggregate_single_model
from huddle.runtime import create_local_dataframe
from huddle.sources.folders import Journal
from huddle.sources.tables import to_single_partition
from huddle.sources.versions import KeyedTable, VersionedTable

_VERSION_SCHEMA = "period date, cluster_id bigint, centroid array<double>, n bigint, sse double, rounds int"


def resumable_sweep(
    points: DataFrame,
    initial_centroids: Mapping[int, Centroids],
    output_dir: str,
    stop_rule: StopRule = StopRule(),
    max_passes: int | None = None,
) -> DataFrame | None:
    """Fit every k, checkpointing to ``<output_dir>/progress`` after each pass and resuming from the last checkpoint.

    ``max_passes`` caps the passes in this run, for example to fit a maintenance window. Returns ``None`` if any fit
    is unfinished, and otherwise the versioned table ``<output_dir>/centroids``: ``k``, ``cluster_id``, ``centroid``,
    the total ``rounds`` for that k and ``rounds_this_run``. Raises ``ValueError`` if the checkpoint was created with
    different initial centroids or a different stop rule.
    """
    journal = Journal(points.sparkSession, f"{output_dir}/progress")
    config_hash = _hash_config(initial_centroids, stop_rule)
    checkpoint = journal.last()
    _require_same_config(checkpoint, config_hash, output_dir)
    fits = {
        k: FitState.starting_at(initial) for k, initial in initial_centroids.items()
    }
    if checkpoint:
        fits = {
            k: _deserialize_state(initial, checkpoint["fits"][str(k)])
            for k, initial in initial_centroids.items()
        }
    prior_iterations = {k: len(state.steps) for k, state in fits.items()}
    if not all(map(stop_rule.finished, fits.values())):
        with PointBlocks(
            points, get_common_width(initial_centroids.values())
        ) as blocks:
            for updated_fits in islice(
                run_iterations(blocks, fits, stop_rule), max_passes
            ):
                fits = updated_fits
                journal.append(
                    {
                        "setup": config_hash,
                        "fits": {
                            k: _serialize_state(state) for k, state in fits.items()
                        },
                    }
                )
    if not all(map(stop_rule.finished, fits.values())):
        return None
    rows = [
        (k, *cluster, len(state.steps), len(state.steps) - prior_iterations[k])
        for k, state in fits.items()
        for cluster in zip(state.centroids.ids, state.centroids.vectors)
    ]
    schema = "k int, cluster_id bigint, centroid array<double>, rounds int, rounds_this_run int"
    centroids_table = VersionedTable(points.sparkSession, f"{output_dir}/centroids")
    centroids_table.replace(
        to_single_partition(create_local_dataframe(points.sparkSession, rows, schema))
    )
    return centroids_table.read()


def refit_by_period(
    points: DataFrame,
    initial_centroids: Centroids,
    period: Column,
    output_dir: str,
    stop_rule: StopRule = StopRule(),
) -> DataFrame:
    """For each non-empty period, refit on all points up to and including it, warm-starting from the previous model.

    ``period`` evaluates to each row's period as a date. Each model is upserted into a version table, and a rerun
    resumes after the last complete version. That version is refitted and replaced if its point count has changed.
    Returns all versions: ``period``, ``cluster_id``, ``centroid``, ``n``, ``sse`` and ``rounds``.
    """
    versions = KeyedTable(points.sparkSession, output_dir, ["period", "cluster_id"])
    config_hash = _hash_config({0: initial_centroids}, stop_rule)
    checkpoint = versions.notes()
    _require_same_config(checkpoint, config_hash, output_dir)
    dated_points = points.filter(period.isNotNull()).withColumn(
        "_day", F.unix_date(period)
    )
    with PointBlocks(dated_points, initial_centroids.width, group_col="_day") as blocks:
        days = blocks.groups()
        model, pending_days = (
            _get_resume_state(blocks, days, checkpoint)
            if checkpoint
            else (initial_centroids, days)
        )
        for day in pending_days:
            clustering = fit_sweep_on_blocks(
                blocks.of_groups(days[0], day), {day: model}, stop_rule, key="day int"
            )
            clusters = clustering.clusters().withColumn(
                "period", F.date_from_unix_date("day")
            )
            version = to_single_partition(
                clusters.select(
                    "period", "cluster_id", "centroid", "n", "sse", "rounds"
                )
            )
            models = {
                "opening": model.to_json(),
                "model": clustering.centroids.to_json(),
            }
            versions.upsert(
                version,
                day=day,
                points=int(clustering.tallies[day].n.sum()),
                setup=config_hash,
                **models,
            )
            model = clustering.centroids
    return (
        versions.read()
        if checkpoint or days
        else create_local_dataframe(points.sparkSession, [], _VERSION_SCHEMA)
    )


def _get_resume_state(
    blocks: PointBlocks, days: list[int], checkpoint: dict
) -> tuple[Centroids, list[int]]:
    """Return the model to resume from and the periods left to fit."""
    last_day = checkpoint["day"]
    model = Centroids.of(**checkpoint["model"])
    if (
        last_day in days
        and aggregate_single_model(
            blocks.of_groups(days[0], last_day), model, with_sse=False
        ).n.sum()
        != checkpoint["points"]
    ):
        return Centroids.of(**checkpoint["opening"]), days[days.index(last_day) :]
    return model, [day for day in days if day > last_day]


def _hash_config(
    initial_centroids: Mapping[int, Centroids], stop_rule: StopRule
) -> str:
    config = [
        {**asdict(stop_rule), "tolerance": float(stop_rule.tolerance)},
        {k: c.to_json() for k, c in initial_centroids.items()},
    ]
    return hashlib.sha256(json.dumps(config, sort_keys=True).encode()).hexdigest()


def _require_same_config(
    checkpoint: dict | None, config_hash: str, output_dir: str
) -> None:
    if checkpoint and checkpoint["setup"] != config_hash:
        raise ValueError(
            f"the progress in {output_dir} was made with other starts or another stop rule"
        )


def _serialize_state(state: FitState) -> dict:
    return {
        "centroids": state.centroids.vectors.tolist(),
        "previous": state.previous.vectors.tolist(),
        "sizes": state.sizes.tolist(),
        "steps": state.steps,
    }


def _deserialize_state(initial_centroids: Centroids, data: dict) -> FitState:
    centroids, previous = (
        initial_centroids.moved_to(np.array(data[name]))
        for name in ("centroids", "previous")
    )
    return FitState(
        initial_centroids,
        centroids,
        previous,
        np.array(data["sizes"]),
        tuple(IterationMetrics(*step) for step in data["steps"]),
    )
