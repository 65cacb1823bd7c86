"""Nearest-centroid assignment, implemented as a projection with no join or shuffle.

Small models are inlined as SQL expressions that stay in whole-stage codegen. When the generated method would be too
large for the JIT compiler, an Arrow UDF runs the same computation in NumPy. In both cases, ties are broken by the
lowest cluster id, and rows without a valid vector get nulls.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.centroids import (
    MAX_MODEL_VALUES,
    Centroids,
    get_common_width,
    require_single_batch,
)
from huddle.functions.columns import with_computed_columns
from huddle.functions.geometry import (
    pairwise_squared_distances,
    locate,
    iter_point_slices,
    to_matrix,
)
from huddle.functions.vectors import is_valid_vector
from huddle.operators.points import usable
from huddle.runtime import SMALL_TABLE_ROWS, materialize

MAX_CODEGEN_TERMS = 96


def assign(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each row's nearest ``cluster_id`` and ``sq_dist``, the squared distance to that centroid."""
    return with_labels(points, {"": centroids})


def members(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Like ``assign``, but drop rows without a valid vector."""
    return assign(usable(points, centroids.width), centroids)


def with_labels(points: DataFrame, models: Mapping[str, Centroids]) -> DataFrame:
    """Add ``<prefix>cluster_id`` and ``<prefix>sq_dist`` for each prefix in ``models``, in one scan."""
    require_single_batch(models)
    width = get_common_width(models.values())
    label_fn = (
        _label_in_codegen
        if _fits_codegen(sum(map(len, models.values())), width)
        else _label_in_numpy
    )
    return label_fn(points, models, width)


def assign_each(
    points: DataFrame, models: Mapping[Hashable, Centroids], key: str = "k"
) -> DataFrame:
    """Return one row per valid point and model, with the model's ``key``, ``cluster_id`` and ``sq_dist``."""
    prefixes = {name: f"_model{model_idx}_" for model_idx, name in enumerate(models)}
    valid_points = usable(points, get_common_width(models.values())).drop(
        key, "cluster_id", "sq_dist"
    )
    labelled = with_labels(
        valid_points, {prefixes[name]: model for name, model in models.items()}
    )
    labels = [
        F.struct(
            F.lit(name).alias(key),
            *[
                F.col(prefix + field).alias(field)
                for field in ("cluster_id", "sq_dist")
            ],
        )
        for name, prefix in prefixes.items()
    ]
    return labelled.select(
        *[f"`{name}`" for name in valid_points.columns], F.inline(F.array(*labels))
    )


def assign_from_table(
    points: DataFrame, table: DataFrame, page_values: int = MAX_MODEL_VALUES // 2
) -> DataFrame:
    """Like ``assign``, but take the model as an arbitrarily large table of ``cluster_id`` and ``centroid``.

    A model too large to send to a task is applied one page at a time, and each row keeps its nearest centroid so far.
    """
    count, min_width, max_width = table.agg(
        F.count("*"), F.min(F.size("centroid")), F.max(F.size("centroid"))
    ).first()
    if min_width != max_width:
        raise ValueError(
            f"centroids need one positive width, but have widths {min_width} to {max_width}"
        )
    n_pages = math.ceil(
        max(count * (max_width or 0) / page_values, 2 * count / SMALL_TABLE_ROWS)
    )
    if n_pages <= 1:
        return assign(points, Centroids.from_table(table))
    labelled = points.withColumn(
        "_best", F.lit(None).cast("struct<sq_dist: double, cluster_id: bigint>")
    )
    remaining = table
    page_rows = math.ceil(count / n_pages)
    for _ in range(0, count, page_rows):
        page = Centroids.from_table(remaining.orderBy("cluster_id").limit(page_rows))
        remaining = table.filter(F.col("cluster_id") > int(page.ids[-1]))
        best = F.least("_best", F.struct("sq_dist", "cluster_id"))
        labelled = materialize(
            assign(labelled, page)
            .withColumn("_best", best)
            .drop("cluster_id", "sq_dist")
        )
    return labelled.select("*", "_best.cluster_id", "_best.sq_dist").drop("_best")


def assign_two_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Like ``members``, but also add ``second_cluster_id`` and ``second_sq_dist`` for the second-nearest centroid.

    Both are null if the model has only one centroid.
    """
    valid_points = usable(points, centroids.width)
    if len(centroids) == 1:
        null_cols = {
            "second_cluster_id": F.lit(None).cast("long"),
            "second_sq_dist": F.lit(None).cast("double"),
        }
        return assign(valid_points, centroids).withColumns(null_cols)
    label_fn = (
        _two_nearest_in_codegen
        if _fits_codegen(len(centroids), centroids.width)
        else _two_nearest_in_numpy
    )
    return label_fn(valid_points, centroids)


def _fits_codegen(n_centroids: int, width: int) -> bool:
    """Check whether the generated expressions stay within ``MAX_CODEGEN_TERMS``.

    Counts one term per centroid coordinate, one per centroid to select the nearest, and two per axis.
    """
    return n_centroids * (width + 1) + 2 * width <= MAX_CODEGEN_TERMS


def _two_nearest_in_codegen(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """Find the two nearest centroids with SQL expressions.

    The distances are stored in an array and searched in loops, so the generated code is no larger than for the
    nearest centroid alone.
    """
    axes = _axis_expressions(centroids.width)
    ids = f"array({', '.join(f'{cluster_id}L' for cluster_id in centroids.ids)})"
    next_tied_pos = f"_winner + array_position(slice(_distances, _winner + 1, {len(centroids)}), _ranked[0])"
    second_pos = f"if(_ranked[0] = _ranked[1], {next_tied_pos}, array_position(_distances, _ranked[1]))"
    projections = [
        axes,
        {
            "_distances": f"array({', '.join(_distance(axes, vector) for vector in centroids.vectors.tolist())})"
        },
        {"_ranked": "sort_array(_distances)"},
        {"_winner": "int(array_position(_distances, _ranked[0]))"},
    ]
    labels = {
        "cluster_id": f"element_at({ids}, _winner)",
        "sq_dist": "_ranked[0]",
        "second_cluster_id": f"element_at({ids}, int({second_pos}))",
        "second_sq_dist": "_ranked[1]",
    }
    return _with_sql_expressions(rows, projections, labels)


def _two_nearest_in_numpy(rows: DataFrame, centroids: Centroids) -> DataFrame:
    ids, vectors = centroids.ids, centroids.vectors

    @F.arrow_udf(
        "cluster_id bigint, sq_dist double, second_cluster_id bigint, second_sq_dist double"
    )
    def two_nearest(features: pa.Array) -> pa.Array:
        batch = to_matrix(features, vectors.shape[1])
        indices = np.empty((2, len(features)), np.intp)
        minima = np.empty((2, len(features)))
        for chunk in iter_point_slices(len(features), len(vectors)):
            distances = pairwise_squared_distances(batch[:, chunk], vectors)
            for rank in (0, 1):
                minima[rank, chunk] = np.fmin.reduce(distances)
                indices[rank, chunk] = (distances == minima[rank, chunk]).argmax(axis=0)
                np.put_along_axis(distances, indices[None, rank, chunk], np.nan, axis=0)
        names = ["cluster_id", "sq_dist", "second_cluster_id", "second_sq_dist"]
        return pa.StructArray.from_arrays(
            [ids[indices[0]], minima[0], ids[indices[1]], minima[1]], names
        )

    return _expand_struct_fields(
        rows,
        two_nearest(F.col("features").cast("array<double>")),
        two_nearest.returnType.names,
    )


def _label_in_codegen(
    points: DataFrame, models: Mapping[str, Centroids], width: int
) -> DataFrame:
    axes = _axis_expressions(width)
    distances = {}
    minima = {}
    labels = {}
    for model_idx, (prefix, model) in enumerate(models.items()):
        distance_cols = [
            f"_distance{model_idx}_{centroid_idx}" for centroid_idx in range(len(model))
        ]
        min_col = f"_least{model_idx}"
        for name, vector in zip(distance_cols, model.vectors.tolist()):
            distances[name] = _distance(axes, vector)
        minima[min_col] = f"least(double('Infinity'), {', '.join(distance_cols)})"
        when_clauses = " ".join(
            f"WHEN {name} THEN {cluster_id}L"
            for name, cluster_id in zip(distance_cols, model.ids)
        )
        labels[f"{prefix}cluster_id"] = (
            f"if(_usable, CASE {min_col} {when_clauses} END, NULL)"
        )
        labels[f"{prefix}sq_dist"] = f"if(_usable, {min_col}, NULL)"
    flagged = points.withColumn("_usable", is_valid_vector("features", width))
    return _with_sql_expressions(flagged, [axes, distances, minima], labels).drop(
        "_usable"
    )


def _axis_expressions(width: int) -> dict[str, str]:
    return {
        f"_axis{axis}": f"coalesce(double(get(features, {axis})), 0D)"
        for axis in range(width)
    }


def _distance(axes: Iterable[str], centroid: list[float]) -> str:
    return " + ".join(
        f"({a} - {c!r}D) * ({a} - {c!r}D)" for a, c in zip(axes, centroid)
    )


def _with_sql_expressions(
    rows: DataFrame, projections: list[dict[str, str]], outputs: dict[str, str]
) -> DataFrame:
    """Add the ``outputs`` columns, computed through successive ``projections`` of temporary columns.

    SQL text is parsed in one JVM call, whereas building a Column tree of this size would take hundreds.
    """
    for projection in projections:
        rows = rows.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in projection.items()]
        )
    temp_cols = [name for projection in projections for name in projection]
    return with_computed_columns(
        rows, {name: F.expr(expr) for name, expr in outputs.items()}, dropping=temp_cols
    )


def _label_in_numpy(
    points: DataFrame, models: Mapping[str, Centroids], width: int
) -> DataFrame:
    model_arrays = [(model.ids, model.vectors) for model in models.values()]
    names = [prefix + field for prefix in models for field in ("cluster_id", "sq_dist")]

    @F.arrow_udf(
        ", ".join(
            f"{prefix}cluster_id bigint, {prefix}sq_dist double" for prefix in models
        )
    )
    def nearest_centroid(features: pa.Array) -> pa.Array:
        batch, columns = to_matrix(features, width), []
        for ids, vectors in model_arrays:
            indices, distances = locate(batch, vectors)
            columns += [ids[indices], distances]
        labels = pa.StructArray.from_arrays(columns, names)
        if features.null_count == 0:
            return labels
        not_null = features.is_valid().to_numpy(zero_copy_only=False)
        return labels.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    vectors_or_null = F.when(
        is_valid_vector("features", width), F.col("features").cast("array<double>")
    )
    return _expand_struct_fields(points, nearest_centroid(vectors_or_null), names)


def _expand_struct_fields(
    rows: DataFrame, struct: Column, names: list[str]
) -> DataFrame:
    fields = {name: F.col("_labels")[name] for name in names}
    return with_computed_columns(
        rows.withColumn("_labels", struct), fields, dropping=["_labels"]
    )
