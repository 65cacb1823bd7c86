"""Centroid initialization. All methods are reproducible and independent of the input partitioning."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.centroids import MAX_MODEL_VALUES, Centroids
from huddle.functions.draws import DEFAULT_SEED, random_sort_key
from huddle.operators.points import infer_width, usable
from huddle.operators.profiles import collect_coordinate_stats
from huddle.runtime import create_local_dataframe

_HASH_BUCKETS = 1 << 16
_OVERSAMPLING_FACTOR = 4


class Seed(NamedTuple):
    """A selected point, with an optional id and selection score."""

    id: int | None
    features: list[float]
    score: float | None = None


def seeds_to_centroids(seeds: list[Seed], first_id: int = 0) -> Centroids:
    """Convert seeds to centroids with sequential ids starting at ``first_id``."""
    return Centroids.of(
        [seed.features for seed in seeds], range(first_id, first_id + len(seeds))
    )


def build_initial_centroids_by_k(
    seeds: list[Seed], ks: Iterable[int], first_id: int = 0
) -> dict[int, Centroids]:
    """Build centroids from the first k seeds for each k, so one sample initializes a whole sweep."""
    return {k: seeds_to_centroids(seeds[:k], first_id) for k in ks}


def seeds_to_dataframe(
    spark: SparkSession, seeds: list[Seed], id_col: str
) -> DataFrame:
    """Convert seeds to a DataFrame of ``cluster_id`` (their zero-based index), the id, ``features`` and ``score``."""
    schema = f"cluster_id bigint, {id_col} bigint, features array<double>, score double"
    return create_local_dataframe(
        spark, [(cluster_id, *seed) for cluster_id, seed in enumerate(seeds)], schema
    )


def draw_starts(
    points: DataFrame,
    ks: Iterable[int],
    *,
    width: int | None = None,
    distinct: bool = True,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
) -> dict[int, Centroids]:
    """Sample initial centroids for a sweep, deduplicated if ``distinct``. ``width`` defaults to the most frequent."""
    ks = sorted(set(ks))
    if not ks or ks[0] < 1:
        raise ValueError(f"at least one k is needed, and none below 1, not {ks}")
    sample_fn = draw_distinct if distinct else draw_rows
    return build_initial_centroids_by_k(
        sample_fn(points, width or infer_width(points), ks[-1], id_col, seed), ks
    )


def draw_rows(
    points: DataFrame,
    width: int,
    k: int,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Seed]:
    """Sample k valid rows without replacement. The result may contain duplicate vectors.

    Takes one scan with a unique ``id_col`` and two without.
    """
    require_valid_k(k, width)
    seeds = _draw(usable(points, width), k, id_col, seed)
    if len(seeds) < k:
        raise ValueError(f"k={k} is more than the {len(seeds)} usable points")
    return seeds


def draw_distinct(
    points: DataFrame,
    width: int,
    k: int,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Seed]:
    """Sample valid rows until k distinct vectors are found, so frequent vectors are more likely to be selected.

    Rows are oversampled. Only if duplicates leave fewer than k is another sample taken from the remaining vectors.
    """
    require_valid_k(k, width)
    seeds = sample_distinct_up_to(points, width, k, id_col, seed)
    if len(seeds) < k:
        raise ValueError(f"k={k} is more than the {len(seeds)} distinct points")
    return seeds


def sample_distinct_up_to(
    points: DataFrame,
    width: int,
    k: int,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Seed]:
    """Sample like ``draw_distinct``, but return all distinct vectors if there are fewer than k."""
    unique_seeds: dict[tuple, Seed] = {}
    valid_df = remaining_df = usable(points, width)
    while True:
        candidates = _draw(
            remaining_df,
            _OVERSAMPLING_FACTOR * k,
            id_col,
            seed if id_col else seed + len(unique_seeds),
        )
        for candidate in candidates:
            unique_seeds.setdefault(tuple(candidate.features), candidate)
        if len(unique_seeds) >= k or len(candidates) < _OVERSAMPLING_FACTOR * k:
            return list(unique_seeds.values())[:k]
        selected_df = create_local_dataframe(
            points.sparkSession,
            [(list(vector),) for vector in unique_seeds],
            "features array<double>",
        )
        remaining_df = valid_df.join(F.broadcast(selected_df), "features", "left_anti")


def init_along_diagonal(points: DataFrame, width: int, k: int) -> Centroids:
    """Space k initial centroids evenly along the diagonal of the valid points' bounding box. Requires no ids."""
    require_valid_k(k, width)
    low, high = collect_coordinate_stats(points, width, "min_value", "max_value")
    return Centroids.of([low + (high - low) * (i + 0.5) / k for i in range(k)])


def require_valid_k(k: int, width: int) -> None:
    """Raise ``ValueError`` if k is below 1 or the model would be too large to send to a task."""
    if not 1 <= k <= MAX_MODEL_VALUES // width:
        raise ValueError(
            f"k must be between 1 and {MAX_MODEL_VALUES // width:,}, not {k}"
        )


def _draw(
    rows: DataFrame, sample_size: int, id_col: str | None, seed: int
) -> list[Seed]:
    """Sample up to ``sample_size`` rows in random order."""
    if id_col is None:
        return _sample_by_rank(rows.select("features"), sample_size, seed)
    keyed_df = rows.select(
        random_sort_key(id_col, seed).alias("place"),
        F.col(id_col).alias("id"),
        "features",
    )
    return [
        Seed(row["id"], row["features"])
        for row in keyed_df.orderBy("place").limit(sample_size).toArrow().to_pylist()
    ]


def _sample_by_rank(rows: DataFrame, sample_size: int, seed: int) -> list[Seed]:
    """Sample rows that have no id by choosing random ranks in hash-bucket order and looking up the matching vectors."""
    hashed_df = rows.withColumn(
        "bucket", F.xxhash64("features").bitwiseAND(_HASH_BUCKETS - 1)
    )
    bucket_counts = hashed_df.groupBy("bucket").count().toArrow().sort_by("bucket")
    bucket_ends = np.cumsum(bucket_counts["count"].to_numpy())
    if not len(bucket_ends):
        return []
    ranks = np.random.default_rng(seed % 2**64).choice(
        bucket_ends[-1], min(sample_size, bucket_ends[-1]), replace=False
    )
    bucket_indices = np.searchsorted(bucket_ends, ranks, side="right")
    targets = zip(
        range(sample_size),
        bucket_counts["bucket"].to_numpy()[bucket_indices],
        bucket_ends[bucket_indices] - ranks,
    )
    targets_df = F.broadcast(
        create_local_dataframe(
            rows.sparkSession, targets, "place int, bucket long, rank long"
        )
    )
    matched_df = (
        hashed_df.join(targets_df, "bucket", "left_semi")
        .groupBy("bucket", "features")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "last_rank",
            F.sum("copies").over(Window.partitionBy("bucket").orderBy("features")),
        )
        .join(targets_df, "bucket")
        .filter("rank > last_rank - copies AND rank <= last_rank")
    )
    return [
        Seed(None, vector)
        for vector in matched_df.toArrow().sort_by("place")["features"].to_pylist()
    ]
