"""Pack many small records into binary payloads (parcels) for shuffling.

Spark's per-row overhead dominates for records of only two or three numbers. Each task therefore shuffles one parcel
per destination, which reduces the shuffle size to a few bytes per record.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from huddle.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    cache_slices,
    row_change_mask,
    hash_rows,
    rebatch_by_size,
    sort_with_indices,
)

FAN_OUT = 512

_RELAY_BATCH_BYTES = 8 << 20
_ARRAY_HEADER = "<IBc?8s"
_OFFSETS_TYPE_CODE = b"o"

Values = np.ndarray | pa.Array
"""A column of values: a NumPy integer or boolean array, or an Arrow binary array."""


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to approximately ``n_shards`` shards.

    Partitioning a batch across too many shards would leave only one or two records per parcel, so fan-out is capped
    at ``FAN_OUT``. Above that, records are first routed to shard groups, where they are merged and repartitioned.
    """

    n_shards: int

    def shard_of(self, *keys: np.ndarray) -> np.ndarray:
        """Hash the key columns to a uniformly distributed shard id per row."""
        return _hash_partition(self.n_shards, *keys)

    def deal(self, shards: np.ndarray, *columns: Values, **tags: int) -> pa.RecordBatch:
        """Partition records into rows of ``shard``, ``parcel`` and ``tags``, which must then go through ``deliver``.

        Records sent to the same shard in a single call stay contiguous and in order.
        """
        return self._deal(FAN_OUT, shards, columns, tags)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Repartition parcels until each holds a single shard's records. A no-op for up to ``FAN_OUT`` shards."""
        n_groups = FAN_OUT
        while n_groups < self.n_shards:
            n_groups *= FAN_OUT
            parcels = self._relay(parcels, n_groups)
        return parcels

    def _relay(self, parcels: DataFrame, n_groups: int) -> DataFrame:
        def repartition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for routing_key, (*columns, shards) in coalesce_payloads(
                batches, _RELAY_BATCH_BYTES
            ):
                del routing_key["shard"]
                yield self._deal(n_groups, shards, columns, routing_key)

        return side_by_side(parcels).mapInArrow(repartition_batches, parcels.schema)

    def _deal(
        self, n_groups: int, shards: np.ndarray, columns: Iterable[Values], tags: dict
    ) -> pa.RecordBatch:
        if n_groups < self.n_shards:
            shards, columns = _hash_partition(n_groups, shards), (*columns, shards)
        rows_by_shard = dict(group_by_shard(shards))
        # Process one column at a time so it stays in the CPU cache while rows are gathered for every shard.
        partitions = [
            [column.take(rows) for rows in rows_by_shard.values()] for column in columns
        ]
        parcels = {
            shard: pack(*shard_columns)
            for shard, *shard_columns in zip(rows_by_shard, *partitions)
        }
        output = {
            "shard": pa.array(parcels, pa.int64()),
            "parcel": pa.array(parcels.values(), pa.binary()),
        }
        return pa.record_batch(
            output
            | {name: np.full(len(parcels), tag, np.int64) for name, tag in tags.items()}
        )


def side_by_side(parcels: DataFrame) -> DataFrame:
    """Shuffle and sort parcels so that equal routing keys are adjacent. Skewed keys are split across tasks."""
    key_columns = parcels.drop("parcel").columns
    return parcels.hint("rebalance", *key_columns).sortWithinPartitions(*key_columns)


def coalesce_payloads(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[dict[str, int], list[Values]]]:
    """Merge adjacent parcels by routing key, yielding the key and unpacked columns about ``batch_bytes`` at a time."""
    for batch in rebatch_by_size(batches, batch_bytes, "parcel"):
        routing_keys = batch.drop_columns("parcel")
        starts = np.flatnonzero(
            row_change_mask(*(column.to_numpy() for column in routing_keys.columns))
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield routing_keys[start : start + 1].to_pylist()[0], unpack_all(
                batch["parcel"][start:end]
            )


def group_by_shard(shards: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct shard id with its row indices, both in ascending order."""
    sorted_shards, order = sort_with_indices(shards, stable=True)
    starts = np.flatnonzero(row_change_mask(sorted_shards))
    return list(zip(sorted_shards[starts].tolist(), np.split(order, starts[1:])))


def pack(*columns: Values) -> bytes:
    """Compress columns of arbitrary lengths one byte plane at a time. Sorted integer columns are delta-encoded."""
    params = zstandard.ZstdCompressionParameters(
        compression_level=1, window_log=17, hash_log=8, min_match=7
    )
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj()
    headers, body = [], []
    for values, type_code in _iter_column_buffers(columns):
        first = values[:1]
        is_delta = values.itemsize >= 4 and not (values[1:] < values[:-1]).any()
        if is_delta:
            values = np.diff(values, prepend=first)
        width = -(
            -int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() // 8
        )
        headers.append(
            struct.pack(
                _ARRAY_HEADER, len(values), width, type_code, is_delta, first.tobytes()
            )
        )
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T[:width]:
            body += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([bytes([len(headers)]), *headers, *body, stream.flush()])


def unpack(parcel: bytes) -> list[Values]:
    """Deserialize a parcel into its columns."""
    body_offset = 1 + parcel[0] * struct.calcsize(_ARRAY_HEADER)
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel[body_offset:]),
        np.uint8,
    )
    columns = []
    for length, width, type_code, is_delta, first in struct.iter_unpack(
        _ARRAY_HEADER, parcel[1:body_offset]
    ):
        values = np.zeros(
            length, np.int64 if type_code == _OFFSETS_TYPE_CODE else type_code.decode()
        )
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T[:width]:
            plane[:], planes = planes[:length], planes[length:]
        if is_delta:
            values[:1] = np.frombuffer(first, values.dtype, 1)
            values.cumsum(dtype=values.dtype, out=values)
        columns.append(
            to_binary_array(columns.pop(), values)
            if type_code == _OFFSETS_TYPE_CODE
            else values
        )
    return columns


def unpack_all(parcels: Iterable[pa.Scalar]) -> list[Values]:
    """Deserialize parcels and concatenate their records column by column."""
    columns = zip(*(unpack(parcel.as_py()) for parcel in parcels))
    return [
        (
            pa.concat_arrays(parts)
            if isinstance(parts[0], pa.Array)
            else np.concatenate(parts)
        )
        for parts in columns
    ]


def _iter_column_buffers(
    columns: Iterable[Values],
) -> Iterator[tuple[np.ndarray, bytes]]:
    for column in columns:
        if isinstance(column, pa.Array):
            yield from zip(to_byte_buffers(column), (b"B", _OFFSETS_TYPE_CODE))
        else:
            yield np.ascontiguousarray(column), column.dtype.char.encode()


def _hash_partition(n_partitions: int, *keys: np.ndarray) -> np.ndarray:
    """Hash rows to partition ids. Rows that share a partition also share one for any divisor of ``n_partitions``."""
    partition_ids = np.empty(len(keys[0]), np.uint64)
    for rows in cache_slices(len(partition_ids)):
        partition_ids[rows] = (
            hash_rows(*(key[rows].astype(np.int64) for key in keys)) >> 32
        ) * np.uint64(n_partitions) >> 32
    return partition_ids.view(np.int64)
