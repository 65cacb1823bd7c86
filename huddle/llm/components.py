"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.tables import stored


def connected_components(
    raw_edges: DataFrame, links_per_task: int = 10_000
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each round attaches every node to its smallest neighbour, flattens the resulting trees by pointer doubling, and
    contracts the graph to their roots. The node count at least halves every two rounds, and no step collects a node's
    adjacency list. The first round is always distributed, regardless of graph size. Once the graph is contracted to
    ``links_per_task`` edges or fewer, the remaining rounds run in a single task.
    """
    edges = _normalize_edges(raw_edges)
    return (
        edges.toDF("node", "root")
        if edges.isEmpty()
        else _contract_graph(edges, links_per_task)
    )


def map_to_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are left unchanged."""
    joined = rows.join(
        roots.toDF("_node", "_root"), F.col(column) == F.col("_node"), "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest(*edges.columns).alias("high"),
        F.least(*edges.columns).alias("low"),
    ]
    return stored(edges.select(*endpoints).filter("high != low").distinct(), "links")


def _contract_graph(edges: DataFrame, links_per_task: int) -> DataFrame:
    roots = _compress_paths(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    )
    contracted = _normalize_edges(
        map_to_roots(map_to_roots(edges, "high", roots), "low", roots)
    )
    if not (n_edges := contracted.count()):
        return roots
    if n_edges <= links_per_task:
        final_roots = stored(
            contracted.coalesce(1).mapInArrow(
                _contract_in_task, "node long, root long"
            ),
            "components",
        )
    else:
        final_roots = _contract_graph(contracted, links_per_task)
    return stored(
        map_to_roots(roots, "root", final_roots).union(final_roots), "components"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents = stored(parents, "parents")
    while True:
        grandparents = stored(
            map_to_roots(parents.withColumn("before", F.col("root")), "root", parents),
            "parents",
        )
        parents = grandparents.drop("before")
        if grandparents.filter("root != before").isEmpty():
            return parents


def _contract_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.hstack(
        [np.empty((2, 0), np.int64), *(np.vstack(batch.columns) for batch in batches)]
    )
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_mask = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
    )
