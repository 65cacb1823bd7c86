"""Centroid sets. They are the only state sent to every task, so a size limit is enforced."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.runtime import collect_small, create_local_dataframe

MAX_MODEL_VALUES = 4_000_000


@dataclass(frozen=True, eq=False)
class Centroids:
    """A centroid set with one row of ``vectors`` per id. Sorted by id, so ties resolve to the lowest id."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, vectors: Sequence[Sequence[float]], ids: Iterable[int] | None = None
    ) -> Centroids:
        """Validate the vectors and build a centroid set sorted by id. Ids default to a sequence starting at 0."""
        if len(vectors) == 0:
            raise ValueError("the model has no centroids")
        widths = {0 if vector is None else len(vector) for vector in vectors}
        if len(widths) > 1 or 0 in widths:
            raise ValueError(
                f"centroids need one positive width, but have widths {sorted(widths)}"
            )
        matrix = np.array(vectors, dtype=np.float64)
        if matrix.size > MAX_MODEL_VALUES:
            raise ValueError(
                f"the model has {matrix.size:,} coordinates; at most {MAX_MODEL_VALUES:,} go to a task"
            )
        if not np.isfinite(matrix).all():
            raise ValueError("centroids must hold finite numbers")
        cluster_ids = (
            np.arange(len(matrix))
            if ids is None
            else np.array(list(ids), dtype=np.int64)
        )
        if len(cluster_ids) != len(matrix) or len(np.unique(cluster_ids)) != len(
            matrix
        ):
            raise ValueError("every centroid needs a cluster id of its own")
        order = np.argsort(cluster_ids)
        return cls(cluster_ids[order], matrix[order])

    @classmethod
    def from_table(cls, df: DataFrame) -> Centroids:
        """Load a centroid set from a DataFrame with ``cluster_id`` and ``centroid`` columns."""
        return cls._from_rows(
            collect_small(df.select("cluster_id", "centroid"), "centroids")
        )

    @classmethod
    def sets_from_table(cls, df: DataFrame, key: str) -> dict[Hashable, Centroids]:
        """Load one centroid set per ``key`` value from the ``cluster_id`` and ``centroid`` columns, sorted by key."""
        rows_by_key = defaultdict(list)
        for row in collect_small(df.select(key, "cluster_id", "centroid"), "centroids"):
            rows_by_key[row[key]].append(row)
        return {
            model_key: cls._from_rows(rows_by_key[model_key])
            for model_key in sorted(rows_by_key)
        }

    @classmethod
    def _from_rows(cls, rows: list[dict]) -> Centroids:
        return cls.of(
            [row["centroid"] for row in rows], [row["cluster_id"] for row in rows]
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def moved_to(self, vectors: np.ndarray) -> Centroids:
        """Return a centroid set with the same ids and the given vectors."""
        return Centroids(self.ids, vectors)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame with ``cluster_id`` and ``centroid`` columns."""
        return create_local_dataframe(
            spark,
            zip(self.ids, self.vectors),
            "cluster_id bigint, centroid array<double>",
        )

    def to_column(self) -> Column:
        """Return the centroids as a constant array of structs with ``cluster_id`` and ``centroid`` fields."""
        entries = [
            {"cluster_id": i, "centroid": v}
            for i, v in zip(self.ids.tolist(), self.vectors.tolist())
        ]
        return F.from_json(
            F.lit(json.dumps(entries)),
            "array<struct<cluster_id: bigint, centroid: array<double>>>",
        )

    def to_json(self) -> dict:
        """Return a JSON-serializable dict that round-trips exactly through ``Centroids.of(**values)``."""
        return {"vectors": self.vectors.tolist(), "ids": self.ids.tolist()}


def get_common_width(models: Iterable[Centroids]) -> int:
    """Return the vector width shared by all models. Raise if the widths differ or there are no models."""
    models = list(models)
    if not models:
        raise ValueError("no centroid set was given")
    widths = {model.width for model in models}
    if len(widths) > 1:
        raise ValueError(f"the centroid sets have different widths: {sorted(widths)}")
    return widths.pop()


def split_into_batches(
    models: Mapping[Hashable, Centroids],
) -> list[dict[Hashable, Centroids]]:
    """Split models into batches of at most ``MAX_MODEL_VALUES`` coordinates each."""
    batches, remaining_capacity = [], 0
    for key, model in models.items():
        if model.vectors.size > remaining_capacity:
            batches.append({})
            remaining_capacity = MAX_MODEL_VALUES
        batches[-1][key] = model
        remaining_capacity -= model.vectors.size
    return batches


def require_single_batch(models: Mapping[Hashable, Centroids]) -> None:
    """Raise if the models are too large to send to a task in a single batch."""
    if len(split_into_batches(models)) > 1:
        raise ValueError(
            f"the centroid sets have more than {MAX_MODEL_VALUES:,} coordinates together"
        )
