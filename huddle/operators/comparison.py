"""Compare the cluster assignments of two models on the same points. Only counts per cluster pair are shuffled."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.centroids import Centroids, require_single_batch
from huddle.operators.blocks import Block, PointBlocks
from huddle.operators.tallies import require_matching_width
from huddle.runtime import create_local_dataframe

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def count_cluster_overlaps(
    blocks: PointBlocks,
    models: Mapping[Hashable, Centroids],
    pairs: Sequence[tuple[Hashable, Hashable]],
    key_type: Literal["long", "string"],
) -> DataFrame:
    """Count the points ``n`` shared by ``cluster_a`` and ``cluster_b`` for each model pair, omitting zero counts."""
    require_matching_width(blocks, models.values())
    require_single_batch(models)

    def count_block_overlaps(partition_blocks: Iterator[Block]) -> Iterator[list]:
        for block in partition_blocks:
            assignments = {
                name: block.nearest(model.vectors) for name, model in models.items()
            }
            for a, b in pairs:
                cells, counts = np.unique(
                    assignments[a] * len(models[b]) + assignments[b], return_counts=True
                )
                indices_a, indices_b = np.divmod(cells, len(models[b]))
                yield [
                    [a] * len(cells),
                    [b] * len(cells),
                    models[a].ids[indices_a],
                    models[b].ids[indices_b],
                    counts,
                ]

    schema = f"model_a {key_type}, model_b {key_type}, cluster_a long, cluster_b long, n long"
    return (
        blocks.to_rows(count_block_overlaps, schema)
        .groupBy(*_MODEL_PAIR_COLUMNS, "cluster_a", "cluster_b")
        .agg(F.sum("n").alias("n"))
    )


def compute_cluster_transitions(
    blocks: PointBlocks, models: Mapping[int, Centroids]
) -> DataFrame:
    """Return cluster transitions from k to k+1, with the point count ``n`` and its ``share`` of the source cluster."""
    overlaps = count_cluster_overlaps(
        blocks, models, [(k, k + 1) for k in models if k + 1 in models], "long"
    )
    return overlaps.select(
        F.col("model_a").cast("int").alias("k"),
        F.col("cluster_a").alias("from_cluster_id"),
        F.col("cluster_b").alias("to_cluster_id"),
        "n",
        (
            F.col("n") / F.sum("n").over(Window.partitionBy("model_a", "cluster_a"))
        ).alias("share"),
    )


def compute_agreement_metrics(
    blocks: PointBlocks, models: Mapping[str, Centroids]
) -> DataFrame:
    """Compute the point count ``n``, the ``adjusted_rand`` index and the ``nmi`` for every pair of named models.

    Mutual information is normalized by the mean of the two entropies. A score with a zero denominator defaults to 1.
    """
    pairs = list(combinations(sorted(models), 2))
    marginals = {"size_a": ["cluster_a"], "size_b": ["cluster_b"], "total": []}
    contingency = (
        count_cluster_overlaps(blocks, models, pairs, "string")
        .repartition(*_MODEL_PAIR_COLUMNS)
        .withColumns(
            {
                name: F.sum("n").over(Window.partitionBy(*_MODEL_PAIR_COLUMNS, *cols))
                for name, cols in marginals.items()
            }
        )
    )
    n = F.col("n").cast("double")
    total = F.col("total")

    def count_ordered_pairs(size_col: str) -> Column:
        return F.sum(n * (F.col(size_col) - 1))

    def entropy(size_col: str) -> Column:
        return F.sum(n / total * F.log(total / F.col(size_col)))

    expected_index = count_ordered_pairs("size_a") * F.try_divide(
        count_ordered_pairs("size_b"), count_ordered_pairs("total")
    )
    max_index = (count_ordered_pairs("size_a") + count_ordered_pairs("size_b")) / 2
    entropy_sum = entropy("size_a") + entropy("size_b")
    scores = contingency.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        F.max("total").alias("n"),
        F.try_divide(
            count_ordered_pairs("n") - expected_index, max_index - expected_index
        ).alias("adjusted_rand"),
        F.try_divide(entropy_sum - entropy("n"), entropy_sum / 2).alias("nmi"),
    )
    pairs_df = create_local_dataframe(
        blocks.spark, pairs, "model_a string, model_b string"
    )
    return pairs_df.join(scores, _MODEL_PAIR_COLUMNS, "left").fillna(
        {"n": 0, "adjusted_rand": 1.0, "nmi": 1.0}
    )


def match_clusters(blocks: PointBlocks, old: Centroids, new: Centroids) -> DataFrame:
    """Match each non-empty new cluster to the old cluster with the highest Jaccard similarity of members.

    Returns one row per ``new_cluster_id`` with ``old_cluster_id`` (the lowest on a tie), ``n``, ``n_shared`` and
    ``jaccard``. ``is_mutual`` is true if the new cluster is also the old one's best match, and so can reuse its id.
    """
    overlaps = count_cluster_overlaps(
        blocks, {"old": old, "new": new}, [("old", "new")], "string"
    ).select(
        F.col("cluster_b").alias("new_cluster_id"),
        F.col("cluster_a").alias("old_cluster_id"),
        F.col("n").alias("n_shared"),
    )
    new_window = Window.partitionBy("new_cluster_id")
    old_window = Window.partitionBy("old_cluster_id")
    union_size = F.col("n") + F.sum("n_shared").over(old_window) - F.col("n_shared")
    return (
        overlaps.withColumn("n", F.sum("n_shared").over(new_window))
        .withColumn("jaccard", F.col("n_shared") / union_size)
        .withColumn(
            "is_mutual",
            F.row_number().over(old_window.orderBy(F.desc("jaccard"), "new_cluster_id"))
            == 1,
        )
        .withColumn(
            "is_best",
            F.row_number().over(new_window.orderBy(F.desc("jaccard"), "old_cluster_id"))
            == 1,
        )
        .filter("is_best")
        .select(
            "new_cluster_id", "old_cluster_id", "n", "n_shared", "jaccard", "is_mutual"
        )
    )
