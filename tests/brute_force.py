"""Brute-force reference implementations on in-memory n x width arrays. They share no code with the library."""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def load(
    data_dir: str, table: str = "points", width: int = 3
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the valid rows of a table, sorted by its first column, and their feature vectors."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    rows = rows[
        [
            vector is not None and len(vector) == width and np.isfinite(vector).all()
            for vector in rows.features
        ]
    ]
    rows = rows.sort_values(rows.columns[0], ignore_index=True)
    return rows, np.stack(rows.features)


def load_centroid_sets(data_dir: str, table: str) -> dict:
    """Return the cluster ids and vectors of each set in a centroid table."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").sort_values("cluster_id")
    return {
        key: (group.cluster_id.to_numpy(), np.stack(group.centroid))
        for key, group in pdf.groupby(pdf.columns[0])
    }


def argsort_by_hash(ids) -> np.ndarray:
    return np.argsort(
        [hashlib.md5(f"42:{row_id}".encode()).hexdigest() for row_id in ids]
    )


def first_distinct_points(points: np.ndarray, count: int) -> np.ndarray:
    return np.array(list(dict.fromkeys(map(tuple, points)))[:count])


def parse_vectors(text: str) -> list[list[float]]:
    return [
        [float(value) for value in match.split(", ")]
        for match in re.findall(r"DenseVector\(([^)]*)\)", text)
    ]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centroids[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def assign(
    points: np.ndarray, centroids: np.ndarray, tie: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    sq_dists = squared_distances(points, centroids)
    labels = (sq_dists <= sq_dists.min(axis=1, keepdims=True) * (1 + tie)).argmax(
        axis=1
    )
    return labels, sq_dists[np.arange(len(points)), labels]


def cost(points: np.ndarray, centroids: np.ndarray) -> float:
    return assign(points, centroids)[1].sum()


def cluster_sizes_and_sse(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels, errors = assign(points, centroids)
    return np.bincount(labels, minlength=len(centroids)), np.bincount(
        labels, errors, len(centroids)
    )


def means(points: np.ndarray, labels: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[labels == j].mean(axis=0) if j in labels else old
            for j, old in enumerate(centroids)
        ]
    )


class FitResult(NamedTuple):
    centroids: np.ndarray
    last_labels: np.ndarray
    iterations: int


def fit_lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float, tie: float = 0.0
) -> FitResult:
    for iteration in range(1, 301):
        labels = assign(points, centroids, tie)[0]
        prev_centroids = centroids
        centroids = means(points, labels, centroids)
        if ((centroids - prev_centroids) ** 2).sum() <= tolerance:
            break
    return FitResult(centroids, labels, iteration)


def fit_trimmed_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float, percent: int = 1
) -> list[tuple]:
    """Return the centroid, n, sse, n_trimmed and iterations of each cluster. Points must be sorted by id."""

    def trim() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels, errors = assign(points, centroids)
        return labels, *np.split(
            np.argsort(errors, kind="stable"),
            [len(points) - len(points) * percent // 100],
        )

    for iteration in range(1, 301):
        labels, inliers, _ = trim()
        prev_centroids, centroids = centroids, means(
            points[inliers], labels[inliers], centroids
        )
        if ((centroids - prev_centroids) ** 2).sum() <= tolerance:
            break
    labels, inliers, trimmed = trim()
    stats = (
        *cluster_sizes_and_sse(points[inliers], centroids),
        np.bincount(labels[trimmed], minlength=len(centroids)),
    )
    return [(*centroid, *row, iteration) for centroid, *row in zip(centroids, *stats)]


def fit_reseeded_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> list[tuple]:
    """Return the centroid, n, reseed count and iterations of each cluster. Points must be sorted by id."""
    reseeds = np.zeros(len(centroids), int)
    for iteration in range(1, 301):
        labels, errors = assign(points, centroids)
        prev_centroids, centroids = centroids, means(points, labels, centroids)
        empty = [j for j in range(len(centroids)) if j not in labels]
        for j, vector in zip(
            empty,
            first_distinct_points(
                points[np.argsort(-errors, kind="stable")], len(empty)
            ),
        ):
            centroids[j] = vector
            reseeds[j] += 1
        if ((centroids - prev_centroids) ** 2).sum() <= tolerance:
            break
    return [
        (*row[0], *row[1:], iteration)
        for row in zip(centroids, cluster_sizes_and_sse(points, centroids)[0], reseeds)
    ]


def fit_bisecting_kmeans(
    points: np.ndarray, max_leaves: int, tolerance: float
) -> list[tuple]:
    """Return the id, parent, n, mean, sse and leaf flag of each node."""

    def compute_sse(members: np.ndarray) -> float:
        return ((members - members.mean(axis=0)) ** 2).sum()

    nodes, parents = [points], [None]
    for _ in range(max_leaves - 1):
        divisible_leaves = [
            i
            for i, members in enumerate(nodes)
            if i not in parents and (members != members[0]).any()
        ]
        if not divisible_leaves:
            break
        leaf_to_split = max(divisible_leaves, key=lambda i: (compute_sse(nodes[i]), -i))
        members = nodes[leaf_to_split]
        seed_indices = np.lexsort((members[:, 1], members[:, 0], members[:, 2]))[
            [0, -1]
        ]
        labels = fit_lloyd(members, members[seed_indices], tolerance).last_labels
        nodes += [members[labels == 0], members[labels == 1]]
        parents += [leaf_to_split, leaf_to_split]
    return [
        (i, parents[i], len(m), *m.mean(axis=0), compute_sse(m), i not in parents)
        for i, m in enumerate(nodes)
    ]


def farthest_first(points: np.ndarray, count: int) -> list[tuple[int, float | None]]:
    """Return each seed's row index and squared distance to the nearest earlier seed. Points must be sorted by id."""
    seeds = [(assign(points, points.mean(axis=0, keepdims=True))[1].argmax(), None)]
    while (
        len(seeds) < count
        and (sq_dists := assign(points, points[[row for row, _ in seeds]])[1]).any()
    ):
        seeds.append((sq_dists.argmax(), sq_dists.max()))
    return seeds


def silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute the mean silhouette score from all pairwise squared distances."""
    if len(set(labels)) < 2:
        return None
    scores = []
    for label, row in zip(labels, squared_distances(points, points)):
        n_other_members = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0.0
        )
    return np.mean(scores)
