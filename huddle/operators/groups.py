"""Per-group weighting and clustering (for example, by sensor) that handles heavily skewed group sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from huddle.centroids import MAX_MODEL_VALUES, Centroids
from huddle.functions.draws import DEFAULT_SEED, random_sort_key
from huddle.functions.geometry import (
    argmin_with_tolerance,
    sums_by_position,
    to_matrix,
    to_vectors,
)
from huddle.operators.blocks import PointBlocks
from huddle.operators.lloyd import StopRule, fit_until_converged
from huddle.operators.points import usable
from huddle.operators.seeding import require_valid_k
from huddle.runtime import (
    SMALL_TABLE_ROWS,
    broadcast_if_small,
    materialize,
    create_local_dataframe,
)

MAX_VALUES_PER_GROUP = 750_000

_VALUES_PER_TASK = 6_000_000
_VALUES_PER_BUCKET = 100_000
_SAMPLES_PER_INITIAL_CENTROID = 100


def with_equal_group_weights(
    points: DataFrame, width: int, group_col: str, max_broadcast: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Return the valid points with a ``weight`` of 1 / group size. All null keys form one group.

    The sizes of up to ``max_broadcast`` groups are broadcast to avoid shuffling their rows. If there are more groups,
    only the sizes of the large ones are broadcast, and the remaining rows are shuffled and counted with a window.
    """
    rows = usable(points, width)
    sizes = rows.groupBy(F.col(group_col).alias("_group")).agg(
        F.count("*").alias("_size")
    )
    collected_sizes = sizes.limit(max_broadcast + 1).toArrow()
    can_broadcast_all = collected_sizes.num_rows <= max_broadcast
    if not can_broadcast_all:
        collected_sizes = sizes.filter(
            F.col("_size") >= points.count() / max_broadcast
        ).toArrow()
    broadcast_sizes = F.broadcast(
        points.sparkSession.createDataFrame(collected_sizes, sizes.schema)
    )
    join_cond = F.col(group_col).eqNullSafe(F.col("_group"))
    weighted = (
        rows.join(broadcast_sizes, join_cond)
        .withColumn("weight", 1.0 / F.col("_size"))
        .drop("_group", "_size")
    )
    if can_broadcast_all:
        return weighted
    window_weight = 1.0 / F.count("*").over(Window.partitionBy(group_col))
    return weighted.unionByName(
        rows.join(broadcast_sizes, join_cond, "left_anti").withColumn(
            "weight", window_weight
        )
    )


@dataclass(frozen=True)
class _Settings:
    width: int
    k: int
    stop: StopRule
    tie: float
    max_group_rows: int
    schema: StructType


def fit_per_group(
    points: DataFrame,
    width: int,
    k: int,
    group_col: str,
    id_col: str,
    *,
    max_iterations: int = 300,
    tie: float = 1e-9,
    seed: int = DEFAULT_SEED,
    max_group_rows: int | None = None,
    groups_per_wave: int | None = None,
) -> DataFrame:
    """Fit an independent model for every non-null group, iterating until cluster assignments stop changing.

    Each group is initialized from its first k distinct vectors in seeded random order, or from all if it has fewer.
    Returns one row per group and ``cluster_id``, with the ``centroid`` and the cluster size ``n``.

    Groups of up to ``max_group_rows`` are shuffled once and fitted many at a time inside tasks. Larger groups stay
    distributed and share each pass over the data, in batches of as many models as can be sent to a task.
    Both paths produce the same model.
    """
    require_valid_k(k, width)
    rows = usable(points.filter(F.isnotnull(group_col)), width).select(
        F.col(group_col).alias("key"),
        random_sort_key(id_col, seed).alias("draw"),
        F.col("features").cast("array<double>").alias("features"),
    )
    settings = _Settings(
        width=width,
        k=k,
        stop=StopRule(0, max_iterations, watch="switched"),
        tie=tie,
        max_group_rows=max_group_rows or max(1, MAX_VALUES_PER_GROUP // width),
        schema=StructType(
            [
                rows.schema["key"],
                *StructType.fromDDL("cluster_id long, centroid array<double>, n long"),
            ]
        ),
    )
    sizes = rows.groupBy("key").count()
    is_large = F.col("count") > settings.max_group_rows
    num_small_rows, num_large_groups = sizes.agg(
        F.sum(F.when(~is_large, F.col("count"))), F.count_if(is_large)
    ).first()
    if not num_large_groups:
        return _fit_small_groups(rows, num_small_rows or 0, settings).withColumnRenamed(
            "key", group_col
        )

    large_keys = pending_keys = broadcast_if_small(sizes.filter(is_large).select("key"))
    models = _fit_small_groups(
        rows.join(large_keys, "key", "left_anti"), num_small_rows or 0, settings
    )
    batch_size = groups_per_wave or max(
        1, min(SMALL_TABLE_ROWS, MAX_MODEL_VALUES // width) // k
    )
    for _ in range(0, num_large_groups, batch_size):
        batch_keys = (
            pending_keys.orderBy("key").limit(batch_size).toArrow()["key"].to_pylist()
        )
        models = models.unionByName(
            materialize(_fit_large_groups(rows, batch_keys, settings))
        )
        pending_keys = large_keys.filter(F.col("key") > batch_keys[-1])
    return models.withColumnRenamed("key", group_col)


def _fit_large_groups(rows: DataFrame, keys: list, settings: _Settings) -> DataFrame:
    spark = rows.sparkSession
    group_ids = create_local_dataframe(
        spark,
        enumerate(keys),
        StructType([StructField("number", LongType()), rows.schema["key"]]),
    )
    # The rows with the lowest sort keys almost always contain k distinct vectors. Otherwise, scan the whole group.
    sample_fraction = (
        _SAMPLES_PER_INITIAL_CENTROID * settings.k / settings.max_group_rows
    )
    sample = rows.filter(
        F.col("draw") < f"{min(int(sample_fraction * 16**8), 16**8 - 1):08x}"
    )
    initial_centroids = _first_distinct_vectors(sample, group_ids, settings.k)
    seeded_ids = [
        (group_id,)
        for group_id, centroids in initial_centroids.items()
        if len(centroids) == settings.k
    ]
    if len(seeded_ids) < len(keys):
        remaining_ids = group_ids.join(
            create_local_dataframe(spark, seeded_ids, "number long"),
            "number",
            "left_anti",
        )
        initial_centroids |= _first_distinct_vectors(rows, remaining_ids, settings.k)

    with PointBlocks(
        rows.join(F.broadcast(group_ids), "key"), settings.width, group_col="number"
    ) as blocks:
        fits = fit_until_converged(
            blocks, initial_centroids, settings.stop, by_group=True, tie=settings.tie
        )
    model_rows = [
        (keys[group_id], *cluster)
        for group_id, fit in fits.items()
        for cluster in zip(fit.centroids.ids, fit.centroids.vectors, fit.sizes)
    ]
    return create_local_dataframe(spark, model_rows, settings.schema)


def _first_distinct_vectors(
    rows: DataFrame, group_ids: DataFrame, k: int
) -> dict[int, Centroids]:
    vectors = (
        rows.join(F.broadcast(group_ids), "key")
        .groupBy("number", "features")
        .agg(F.min("draw").alias("draw"))
    )
    ranked = vectors.withColumn(
        "place", F.row_number().over(Window.partitionBy("number").orderBy("draw"))
    )
    first_k = ranked.filter(F.col("place") <= k).selectExpr(
        "number", "place - 1 AS cluster_id", "features AS centroid"
    )
    return Centroids.sets_from_table(first_k, "number")


def _fit_small_groups(rows: DataFrame, num_rows: int, settings: _Settings) -> DataFrame:
    """Fit groups in hash buckets to amortize each Python UDF call over hundreds of small groups."""
    num_values = num_rows * settings.width
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_values // _VALUES_PER_TASK,
    )
    num_buckets = max(4 * num_partitions, num_values // _VALUES_PER_BUCKET)
    bucketed = rows.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), num_buckets)
    ).repartition(num_partitions, "bucket")
    return bucketed.groupBy("bucket").applyInArrow(
        lambda table: _fit_bucket(table, settings), settings.schema
    )


def _fit_bucket(table: pa.Table, settings: _Settings) -> pa.Table:
    """Fit all groups in a bucket with vectorized operations. A centroid's slot is ``group_id * k + cluster_id``."""
    k = settings.k
    table = table.combine_chunks().sort_by(
        [("key", "ascending"), ("draw", "ascending")]
    )
    keys = table["key"].combine_chunks().dictionary_encode()
    group_ids = keys.indices.to_numpy().astype(np.intp)
    points = to_matrix(table["features"].combine_chunks(), settings.width)
    centroids = _init_group_centroids(points, group_ids, k)
    used_slots = np.flatnonzero(np.isfinite(centroids[0]))
    sizes = np.zeros(centroids.shape[1], np.int64)
    previous_slots = np.full(len(group_ids), -1)
    for _ in range(settings.stop.max_iterations):
        sq_dists = [
            np.square(points - centroids.take(group_ids * k + j, axis=1)).sum(axis=0)
            for j in range(k)
        ]
        slots = group_ids * k + argmin_with_tolerance(np.array(sq_dists), settings.tie)
        counts = np.bincount(slots, minlength=len(sizes))
        np.divide(
            sums_by_position(points, slots, len(sizes)).T,
            counts,
            out=centroids,
            where=counts > 0,
        )
        np.copyto(sizes, counts, where=counts.reshape(-1, k).any(axis=1).repeat(k))
        unconverged_rows = np.flatnonzero(
            np.bincount(group_ids, slots != previous_slots)[group_ids]
        )
        if not len(unconverged_rows):
            break
        points = points.take(unconverged_rows, axis=1)
        group_ids = group_ids[unconverged_rows]
        previous_slots = slots[unconverged_rows]
    columns = [
        keys.dictionary.take(used_slots // k),
        used_slots % k,
        to_vectors(centroids[:, used_slots]),
        sizes[used_slots],
    ]
    return pa.table(columns, names=settings.schema.names)


def _init_group_centroids(
    points: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return a width x slots matrix of each group's first k distinct vectors. Unused slots are set to infinity."""
    centroids = np.full((len(points), (group_ids[-1] + 1) * k), np.inf)
    for j in range(k):
        group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        centroids[:, group_ids[group_offsets] * k + j] = points[:, group_offsets]
        is_distinct = (points != centroids.take(group_ids * k + j, axis=1)).any(axis=0)
        points = points[:, is_distinct]
        group_ids = group_ids[is_distinct]
    return centroids
