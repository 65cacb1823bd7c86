"""Points packed into dense blocks for iterative jobs.

Converting Spark rows to Arrow costs far more than an iteration's computation, and SQL with new centroid literals has
to be planned and compiled again each time. The points are therefore converted once, in the tasks that read them and
without a shuffle, into rows that each hold a matrix of about 2 MB. A pass then only copies bytes and multiplies
matrices. The blocks are an ordinary cached DataFrame: they spill to disk, and lost ones are recomputed from lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from huddle.functions.geometry import nearest, assigned_squared_distances, to_matrix
from huddle.functions.tiles import MAX_TILED_WIDTH, Tiles, spatial_order, should_tile
from huddle.operators.points import usable
from huddle.runtime import collect_small, default_settings, materialize

BLOCK_VALUES = 200_000
MAX_UNCOMBINED_VALUES = 1_000_000

_TOLERATED_EXTRA_BLOCKS = 24

# One block per Arrow batch lets the JVM send the next block while Python processes the current one.
_ONE_BLOCK_PER_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_PACKED_SCHEMA = "place long, points binary, bytes_per_value long, ids binary, weights binary, group long"
_SUM_SCHEMA = StructType(
    [StructField("slot", LongType()), StructField("value", DoubleType())]
)


@dataclass(eq=False)
class Block:
    """A width x n matrix of points, with optional ids, weights and group id."""

    points: np.ndarray
    ids: np.ndarray | None = None
    weights: np.ndarray | None = None
    group: int | None = None

    @property
    def size(self) -> int:
        """The number of points."""
        return self.points.shape[1]

    @cached_property
    def tiles(self) -> Tiles:
        """The tile bounding boxes, shared by all models in a pass."""
        return Tiles(self.points)

    def take(self, rows: np.ndarray) -> Block:
        """Return a block of the points at the given indices."""
        ids = None if self.ids is None else self.ids.take(rows)
        weights = None if self.weights is None else self.weights.take(rows)
        return Block(self.points.take(rows, axis=1), ids, weights, self.group)

    def in_spatial_order(self) -> Block:
        """Return the block sorted for spatial locality, or unchanged if it has too many dimensions for tiling."""
        return (
            self.take(spatial_order(self.points))
            if len(self.points) <= MAX_TILED_WIDTH
            else self
        )

    def with_weights(self, weights: np.ndarray) -> Block:
        """Return a block with new weights that shares this block's points and tiles."""
        weighted = replace(self, weights=weights)
        weighted.tiles = self.tiles
        return weighted

    def weigh(self, values: np.ndarray) -> np.ndarray:
        """Multiply per-point values by the point weights, if any."""
        return values if self.weights is None else values * self.weights

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid."""
        if should_tile(self.points, centroids):
            return self.tiles.nearest(centroids)
        return nearest(self.points, centroids)

    def locate(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid, and the squared distance to it."""
        indices = self.nearest(centroids)
        return indices, assigned_squared_distances(self.points, centroids, indices)


class PointBlocks:
    """The valid rows of a DataFrame, packed into blocks.

    When used as a context manager, the blocks are cached between passes; otherwise each pass rereads the input. The
    optional columns are a unique integer id, a weight and an integer group id, none of which may be null. A block
    never spans groups. ``tasks`` is the number of partitions that hold cached blocks.
    """

    def __init__(
        self,
        points: DataFrame,
        width: int,
        *,
        id_col: str | None = None,
        weight_col: str | None = None,
        group_col: str | None = None,
    ):
        self.spark = points.sparkSession
        self.width = width
        columns = [F.col("features").cast("array<double>").alias("features")]
        optional_cols = {
            "id": (id_col, "long"),
            "weight": (weight_col, "double"),
            "group": (group_col, "long"),
        }
        for name, (column, dtype) in optional_cols.items():
            if column:
                null_error = F.raise_error(f"a usable point has a null {column}")
                columns.append(
                    F.coalesce(F.col(column).cast(dtype), null_error).alias(name)
                )
        valid_points = usable(points, width).select(*columns)
        self._source = (
            valid_points.sortWithinPartitions("group") if group_col else valid_points
        )
        self._read_blocks = _split_into_blocks
        self.tasks: int | None = None
        self._cleanup = ExitStack()

    def __enter__(self) -> PointBlocks:
        """Pack and cache the points, repartitioning if the input is skewed (e.g. by an unsplittable file)."""
        parallelism = self.spark.sparkContext.defaultParallelism
        with ExitStack() as cleanup:
            cleanup.enter_context(default_settings(self.spark, _ONE_BLOCK_PER_BATCH))
            packed = self.to_rows(
                lambda blocks: starmap(_pack_block, enumerate(blocks, 1)),
                _PACKED_SCHEMA,
            ).persist()
            cleanup.callback(packed.unpersist)
            partition_stats = packed.selectExpr(
                "count(*)", "count_if(place = 1)", "coalesce(max(place), 0)"
            )
            n_blocks, self.tasks, max_blocks_per_partition = partition_stats.first()
            if (
                max_blocks_per_partition
                > 2 * n_blocks / parallelism + _TOLERATED_EXTRA_BLOCKS
            ):
                # Materialize before repartitioning, since a recomputed partition may have different block boundaries.
                self.tasks = min(parallelism, n_blocks)
                materialized = materialize(packed)
                packed.unpersist()
                packed = materialized.repartition(self.tasks).persist()
                cleanup.callback(packed.unpersist)
            self._source = packed.drop("place")
            self._read_blocks = _unpack_blocks
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def groups(self) -> list[int]:
        """Return the ids of the non-empty groups in ascending order."""
        return sorted(
            row["group"]
            for row in collect_small(self._source.select("group").distinct(), "groups")
        )

    def of_groups(self, first: int, last: int) -> PointBlocks:
        """Return the blocks of groups ``first`` to ``last`` inclusive, backed by the same cache."""
        subset = copy(self)
        subset._source = self._source.filter(F.col("group").between(first, last))
        return subset

    def to_rows(
        self,
        convert: Callable[[Iterator[Block]], Iterable[Sequence]],
        schema: StructType | str,
    ) -> DataFrame:
        """Map each partition's blocks to rows in one pass. ``convert`` yields lists with one array per column."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names = struct.names
        width = self.width
        read_blocks = self._read_blocks

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in convert(read_blocks(batches, width)):
                yield pa.record_batch(list(columns), names=names)

        return self._source.mapInArrow(map_partition, struct)

    def add_up(
        self,
        accumulate: Callable[[Block, list[np.ndarray]], None],
        shapes: Sequence[tuple[int, ...]],
    ) -> list[np.ndarray]:
        """Sum arrays of the given shapes in one pass. ``accumulate`` adds a block's contribution to them in place.

        Each task emits one partial sum. These are combined in a shuffle, unless the number of non-empty partitions is
        known to be small enough that collecting the partial sums to the driver is cheaper.
        """
        size = sum(map(math.prod, shapes))

        def sum_partition(blocks: Iterator[Block]) -> Iterator[list[np.ndarray]]:
            values = np.zeros(size)
            totals = _split_by_shapes(values, shapes)
            for block in blocks:
                accumulate(block, totals)
            slots = np.flatnonzero(values)
            yield [slots, values[slots]]

        sums = self.to_rows(sum_partition, _SUM_SCHEMA)
        if self.tasks is None or self.tasks * size > MAX_UNCOMBINED_VALUES:
            sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
        collected = sums.toArrow()
        total = np.bincount(
            collected["slot"].to_numpy(), collected["value"].to_numpy(), size
        )
        return _split_by_shapes(total.astype(np.float64), shapes)


def _split_by_shapes(
    values: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(values, ends), shapes)]


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if count:
        yield pa.Table.from_batches(buffer)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Block]:
    for table in _rebatch_by_rows(batches, max(1, BLOCK_VALUES // width)):
        points = np.hstack(
            [to_matrix(chunk, width) for chunk in table["features"].chunks]
        )
        optional_cols = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "features"
        }
        block = Block(points, optional_cols.get("id"), optional_cols.get("weight"))
        if "group" not in optional_cols:
            yield block.in_spatial_order()
            continue
        groups = optional_cols["group"]
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
        ):
            yield replace(
                block.take(np.arange(start, end)), group=int(groups[start])
            ).in_spatial_order()


def _pack_block(place: int, block: Block) -> list[pa.Array]:
    """Serialize a block to one row, where ``place`` is its 1-based position in its partition.

    Points are downcast to float32 when that is lossless, which halves their size.
    """

    def serialize(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else values.tobytes()], pa.binary())

    with np.errstate(over="ignore"):
        points_f32 = block.points.astype(np.float32)
    points = points_f32 if np.array_equal(points_f32, block.points) else block.points
    group = pa.array([block.group], pa.int64())
    return [
        [place],
        serialize(points),
        [points.itemsize],
        serialize(block.ids),
        serialize(block.weights),
        group,
    ]


def _unpack_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    def deserialize(scalar: pa.Scalar, dtype: str) -> np.ndarray | None:
        return np.frombuffer(scalar.as_buffer(), dtype) if scalar.is_valid else None

    for batch in batches:
        for points, bytes_per_value, ids, weights, group in zip(*batch.columns):
            matrix = (
                deserialize(points, f"f{bytes_per_value}")
                .astype(np.float64, copy=False)
                .reshape(width, -1)
            )
            yield Block(
                matrix,
                deserialize(ids, "i8"),
                deserialize(weights, "f8"),
                group.as_py(),
            )
