"""Bisecting k-means: hierarchical clustering that repeatedly splits the leaf with the largest squared error."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.centroids import Centroids
from huddle.functions.geometry import pairwise_squared_distances, to_vectors
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.lloyd import StopRule, fit_until_converged
from huddle.operators.tallies import count_and_mean
from huddle.runtime import collect_small, create_local_dataframe

_Path = tuple[tuple[np.ndarray, int], ...]
"""The path from the root to a node: for each split, its two centroids and the branch taken."""


class _Node(NamedTuple):
    path: _Path
    n: int
    mean: np.ndarray
    sse: float = 0.0
    least: tuple[float, ...] = ()
    greatest: tuple[float, ...] = ()


def bisect(
    points: DataFrame,
    width: int,
    n_leaves: int,
    stop: StopRule = StopRule(),
    axis_order: Sequence[int] | None = None,
) -> DataFrame:
    """Split clusters until there are ``n_leaves`` leaves, or no leaf has two distinct vectors.

    Node 0 holds all points, and split s creates nodes 2s-1 and 2s. Their centroids are initialized to the parent's
    lexicographic min and max vectors, comparing coordinates in ``axis_order``, and they keep the assignments from the
    split's last iteration. Returns one row per ``node_id`` with ``parent_id``, ``n``, ``mean``, ``sse`` and
    ``is_leaf``.

    Labels are not stored: a node's members are recomputed from its path. The result of splitting a leaf does not
    depend on the split order, so all candidate leaves are fitted in the same passes.
    """
    order = list(range(width) if axis_order is None else axis_order)
    if n_leaves < 1 or sorted(order) != list(range(width)):
        raise ValueError(
            "bisecting needs at least one leaf, and an axis order that names each coordinate once"
        )
    with PointBlocks(points, width) as blocks:
        nodes = _compute_node_stats(blocks, [_Node((), *count_and_mean(blocks))], order)
        parents: list[int | None] = [None]
        children_by_parent: dict[int, list[_Node]] = {}
        for splits_left in range(n_leaves - 1, 0, -1):
            splittable = [
                i
                for i, node in enumerate(nodes)
                if i not in parents and node.least != node.greatest
            ]
            queue = sorted(splittable, key=lambda i: -nodes[i].sse)[:splits_left]
            if not queue:
                break
            if queue[0] not in children_by_parent:
                children_by_parent |= _split_nodes(
                    blocks,
                    {i: nodes[i] for i in queue if i not in children_by_parent},
                    stop,
                    order,
                )
            nodes += children_by_parent[queue[0]]
            parents += [queue[0], queue[0]]
    rows = [
        (i, parents[i], node.n, node.mean, node.sse, i not in parents)
        for i, node in enumerate(nodes)
    ]
    schema = "node_id int, parent_id int, n bigint, mean array<double>, sse double, is_leaf boolean"
    return create_local_dataframe(points.sparkSession, rows, schema)


def _filter_by_path(block: Block, path: _Path) -> Block:
    on_path = np.ones(block.size, bool)
    for centroids, branch in path:
        on_path &= block.nearest(centroids) == branch
    return block.take(np.flatnonzero(on_path)) if path else block


def _split_nodes(
    blocks: PointBlocks, parents: dict[int, _Node], stop: StopRule, order: list[int]
) -> dict[int, list[_Node]]:
    initial_models = {
        i: Centroids.of([node.least, node.greatest]) for i, node in parents.items()
    }
    fits = fit_until_converged(
        blocks,
        initial_models,
        stop,
        views={
            i: partial(_filter_by_path, path=node.path) for i, node in parents.items()
        },
    )
    children = [
        _Node(
            (*parents[i].path, (fit.previous.vectors, branch)),
            fit.sizes[branch],
            fit.centroids.vectors[branch],
        )
        for i, fit in fits.items()
        for branch in (0, 1)
    ]
    children_with_stats = _compute_node_stats(blocks, children, order)
    return {
        i: children_with_stats[2 * fit_idx : 2 * fit_idx + 2]
        for fit_idx, i in enumerate(fits)
    }


def _compute_node_stats(
    blocks: PointBlocks, nodes: list[_Node], order: list[int]
) -> list[_Node]:
    """Compute each node's sum of squared errors and lexicographic min and max vectors in one pass."""

    def compute_block_stats(task_blocks: Iterator[Block]) -> Iterator[list]:
        for block in task_blocks:
            for node_idx, node in enumerate(nodes):
                members = _filter_by_path(block, node.path).points
                if members.size:
                    extremes = [
                        to_vectors(_lexicographic_extreme(members, order, agg))
                        for agg in (np.min, np.max)
                    ]
                    yield [
                        [node_idx],
                        [pairwise_squared_distances(members, node.mean[None]).sum()],
                        *extremes,
                    ]

    stats = (
        blocks.to_rows(
            compute_block_stats,
            "node long, sse double, least array<double>, greatest array<double>",
        )
        .groupBy("node")
        .agg(
            F.sum("sse").alias("sse"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    nodes_with_stats = list(nodes)
    for row in collect_small(stats, "nodes"):
        min_vector, max_vector = (
            tuple(np.take(row[field], np.argsort(order)))
            for field in ("least", "greatest")
        )
        sse = row["sse"] if min_vector != max_vector else 0.0
        nodes_with_stats[row["node"]] = nodes[row["node"]]._replace(
            sse=sse, least=min_vector, greatest=max_vector
        )
    return nodes_with_stats


def _lexicographic_extreme(
    points: np.ndarray, order: list[int], agg: Callable
) -> np.ndarray:
    """Return the min or max point, comparing coordinates in ``order``, as a column vector permuted to that order."""
    for axis in order:
        points = points.compress(points[axis] == agg(points[axis]), axis=1)
    return points[order, :1]
