"""Exact top-k search by inner product, with columnar branch-and-bound.

The method follows de Vries et al., "Efficient k-NN search on vertically decomposed data" (SIGMOD 2002).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.arrays import lengths_to_offsets, owners, ranges
from huddle.llm.tables import deduplicate_by_id, num_partitions_for

_BLOCK_DIMENSIONS = 8
_QUERY_BATCH_SIZE = 16
_FIRST_SLAB, _LARGEST_SLAB = 256, 8192
_NO_SCORE = -(1 << 62)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Each is partitioned into blocks of about
    ``block_values`` components, and each pair of blocks is searched independently, so neither side is broadcast or
    has to fit in memory.

    Ranks start at 1 and ties go to the smaller id. Rows with a null id, vector or component are dropped, duplicate
    ids are resolved by keeping the lexicographically greatest vector, and short vectors are zero-padded. The search
    fails if the vectors are large enough that a score could exceed 62 bits.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")
    queries, candidates = _usable(queries), _usable(candidates)
    sizes = (
        df.agg(F.sum(F.size("vector") + 1)).first()[0] for df in (queries, candidates)
    )
    n_rows, n_columns = (num_partitions_for(size, block_values) for size in sizes)
    query_tiles = _group_by_tile(queries, "row", n_rows, "column", n_columns)
    candidate_tiles = _group_by_tile(candidates, "column", n_columns, "row", n_rows)
    local_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda query_table, candidate_table: _search_tile(
            query_table, candidate_table, k, skip_own_id
        ),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _usable(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_id(typed.filter(F.forall("vector", lambda x: x.isNotNull())))


def _group_by_tile(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
):
    """Group vectors by tile, hashing each to one block on its own side and replicating it across the other side's."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(block_col)
    replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col)
    replicated = vectors.select(
        F.col("vec_id").alias("id"), F.col("vector").alias("values"), block, replicas
    )
    return replicated.groupBy("row", "column")


@dataclass(frozen=True)
class _ColumnarVectors:
    """Vectors in dimension-major layout, sorted by id.

    ``remaining[b]`` is an upper bound on each vector's L2 norm over the dimension blocks after ``b``.
    """

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> _ColumnarVectors:
        blocks = matrix.reshape(-1, _BLOCK_DIMENSIONS, len(ids))
        sq_norms = np.square(blocks, dtype=np.float64).sum(axis=1)
        remaining_sq_norms = np.cumulative_sum(
            sq_norms[:0:-1], axis=0, include_initial=True
        )[::-1]
        return cls(
            ids,
            blocks,
            np.ceil(np.sqrt(remaining_sq_norms) * (1 + 1e-9)).astype(blocks.dtype),
        )

    def part(self, start: int, size: int) -> _ColumnarVectors:
        selection = slice(start, start + size)
        return _ColumnarVectors(
            self.ids[selection],
            self.blocks[..., selection],
            self.remaining[:, selection],
        )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        queries, candidates = _to_columnar(
            query_table.sort_by("id"), candidate_table.sort_by("id")
        )
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            results.append(
                _search(
                    queries.part(start, _QUERY_BATCH_SIZE), candidates, k, skip_own_id
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_columnar(*tables: pa.Table) -> list[_ColumnarVectors]:
    """Convert both tables to columnar vectors, with the dimensions that contribute most to the scores first.

    Uses float64 when it can represent every sum exactly, and int64 otherwise.
    """
    vectors = [table["values"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    n_dimensions = _BLOCK_DIMENSIONS * num_partitions_for(
        max(map(np.max, lengths)), _BLOCK_DIMENSIONS
    )
    matrices = [np.zeros((n_dimensions, len(table)), np.int64) for table in tables]
    for matrix, column, sizes in zip(matrices, vectors, lengths):
        matrix[ranges(0, sizes), owners(lengths_to_offsets(sizes))] = (
            column.flatten().to_numpy()
        )
    left_sq, right_sq = (np.square(matrix, dtype=np.float64) for matrix in matrices)
    score_bound = np.sqrt(
        (left_sq.sum(axis=0).max() + 1) * (right_sq.sum(axis=0).max() + 1)
    )
    if score_bound >= -_NO_SCORE:
        raise ValueError(
            "the vectors are too large for 64-bit scores; quantize them more coarsely"
        )
    order = np.argsort(-left_sq.sum(axis=1) * right_sq.sum(axis=1))
    dtype = np.float64 if score_bound < 1 << 51 else np.int64
    return [
        _ColumnarVectors.of(table["id"].to_numpy(), matrix[order].astype(dtype))
        for table, matrix in zip(tables, matrices)
    ]


def _search(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return the top ``k`` matches per query as three rows: query ids, candidate ids and scores.

    Candidate batches start small to establish a pruning threshold early.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), _NO_SCORE, candidates.blocks.dtype)
    start, batch_size = 0, _FIRST_SLAB
    while start < len(candidates.ids):
        matches = _prune_candidates(
            queries, candidates.part(start, batch_size), thresholds
        )
        top_k = np.hstack(
            [
                top_k,
                (
                    matches[:, queries.ids[matches[0]] != matches[1]]
                    if skip_own_id
                    else matches
                ),
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = ranges(1, np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _LARGEST_SLAB)
    return np.vstack([queries.ids[top_k[0]], top_k[1:]])


def _prune_candidates(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> np.ndarray:
    """Accumulate scores block by block, pruning candidates that cannot exceed any query's threshold.

    By Cauchy-Schwarz, the remaining blocks add at most the product of the remaining norms. Ties with the threshold
    are pruned too, because candidates are scanned by ascending id.
    """
    active = np.arange(len(candidates.ids))
    scores = np.zeros((len(queries.ids), len(active)), candidates.blocks.dtype)
    for block, dimensions in enumerate(candidates.blocks):
        columns = slice(None) if len(active) == len(candidates.ids) else active
        scores += queries.blocks[block].T @ dimensions[:, columns]
        can_exceed = (
            scores
            + np.outer(queries.remaining[block], candidates.remaining[block, columns])
            > thresholds[:, None]
        )
        keep_mask = can_exceed.any(axis=0)
        if not keep_mask.all():
            active = active[keep_mask]
            scores = scores[:, keep_mask]
    rows, columns = np.nonzero(scores > thresholds[:, None])
    return np.vstack(
        [rows, candidates.ids[active[columns]], scores[rows, columns].astype(np.int64)]
    )
