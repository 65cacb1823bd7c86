"""Exact substring deduplication across a corpus, using a sharded suffix array.

Suffixes are partitioned into shards by anchor (see ``fragments``). A first pass counts the anchors: a suffix with a
unique anchor cannot match any other, so its text does not need to be shuffled. The rest are sorted within their shards
with the difference-cover algorithm, and adjacent prefixes are compared byte for byte. Hashes are used only for
partitioning, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    row_change_mask,
    to_list_array,
    lengths_to_offsets,
    owners,
    ranges,
    segment_sums,
    rebatch_by_size,
)
from huddle.llm.difference_cover import find_repeated_starts
from huddle.llm.fragments import Fragments, extract_byte_ranges, find_fragments
from huddle.llm.parcels import ShardRouter, group_by_shard, unpack_all
from huddle.llm.tables import deduplicate_by_id, num_partitions_for, stored
from huddle.runtime import broadcast_if_small

_BATCH_BYTES = 8 << 20
_CENSUS_SHARD_BYTES = 24 << 20
_SHARD_BYTES = 16 << 20
_SORTED_TOGETHER_BYTES = 1 << 17
_WINDOW_BATCH_SIZE = 1 << 17
_SPAN_COLUMNS = ("doc_id", "start", "end")


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_anchor_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same document. Substrings
    never cross document boundaries and are always matched against the original input.

    The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and ``end`` in bytes), and the
    ``kept`` bytes, which may be cut mid-character. If an anchor has more than ``max_anchor_bytes`` of fragments, its
    suffixes are partitioned individually so that a common passage does not cause shard skew.

    Nothing is removed from null or empty texts. Rows with a null id are dropped, and duplicate ids are deduplicated
    by keeping the greatest text.
    """
    if min_length < 8:
        raise ValueError(f"strings must be 8 bytes or longer, not {min_length}")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_bytes))
    runs = stored(_find_shared_anchor_runs(texts, min_length), "runs")
    hot_anchors = runs.filter(F.col("anchor_bytes") > max_anchor_bytes).select(
        "anchor", F.lit(True).alias("crowded")
    )
    flagged_runs = runs.join(
        broadcast_if_small(hot_anchors.distinct()), "anchor", "left"
    ).fillna(False)
    run = F.struct("start", "size", "anchor", "periodic", "crowded")
    runs_by_doc = flagged_runs.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))

    router = ShardRouter(
        num_partitions_for(runs.agg(F.sum("size")).first()[0], _SHARD_BYTES)
    )
    shards = _partition_fragments(
        texts.join(runs_by_doc, "doc_id"), min_length, router
    ).groupBy("shard", "settled")
    spans = shards.applyInArrow(
        lambda shard: _find_shard_repeats(shard, min_length),
        "doc_id long, start long, end long",
    )
    repeats = stored(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        ),
        "repeats",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(repeats, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _find_shared_anchor_runs(texts: DataFrame, min_length: int) -> DataFrame:
    """Locate the fragments that share an anchor with another fragment or are periodic.

    Each batch routes only its first fragment per anchor to that anchor's shard, weighted by the anchor's total bytes
    in the batch. The rest are already known to share an anchor and can go to any shard. Rows are sorted so that task
    retries are deterministic.
    """
    router = ShardRouter(
        num_partitions_for(
            texts.agg(F.sum(F.length("text"))).first()[0], _CENSUS_SHARD_BYTES
        )
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            rows, starts, window_counts, anchors, periodic = find_fragments(
                *to_byte_buffers(batch["text"]), min_length
            )
            doc_ids = batch["doc_id"].to_numpy()[rows]
            sizes = window_counts + min_length - 1
            weights = _sum_at_first_occurrence(anchors, sizes)
            shards = np.where(
                weights > 0,
                router.shard_of(anchors),
                router.shard_of(doc_ids, starts >> 16),
            )
            yield router.deal(
                shards, periodic, doc_ids, starts, sizes, anchors, weights
            )

    def filter_shared_anchors(shard: pa.Table) -> pa.Table:
        periodic, doc_ids, starts, sizes, anchors, weights = unpack_all(shard["parcel"])
        anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchor_ids, weights).astype(np.int64)[anchor_ids]
        columns = {
            "doc_id": doc_ids,
            "start": starts,
            "size": sizes,
            "anchor": anchors,
            "anchor_bytes": totals,
        }
        return pa.table(columns | {"periodic": periodic}).filter(
            (weights == 0) | (totals > sizes) | periodic
        )

    shuffled = router.deliver(
        texts.sortWithinPartitions("doc_id").mapInArrow(
            route_batches, "shard long, parcel binary"
        )
    )
    schema = "doc_id long, start long, size long, anchor long, anchor_bytes long, periodic boolean"
    return shuffled.groupBy("shard").applyInArrow(filter_shared_anchors, schema)


def _sum_at_first_occurrence(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values by key, returning each sum at the key's first occurrence and 0 elsewhere."""
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.zeros(len(keys), np.int64)
    totals[row_change_mask(np.maximum.accumulate(key_ids))] = np.bincount(
        key_ids, values
    )
    return totals


def _partition_fragments(
    docs: DataFrame, min_length: int, router: ShardRouter
) -> DataFrame:
    """Partition fragments by anchor. Duplicates within a batch are marked ``settled`` and shuffled as merged spans."""

    def route_duplicates(duplicates: Fragments) -> pa.RecordBatch:
        spans = _merge_spans(*_fragments_to_spans(duplicates))
        return router.deal(router.shard_of(spans[0]), *spans, settled=1)

    def route_fragments(fragments: Fragments) -> Iterator[pa.RecordBatch]:
        distinct, duplicates = fragments.firsts_and_copies()
        yield route_duplicates(duplicates)
        yield router.deal(router.shard_of(distinct.anchors), *distinct, settled=0)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, is_hot in map(
            _extract_fragments, rebatch_by_size(batches, _BATCH_BYTES)
        ):
            yield from route_fragments(fragments.take(np.flatnonzero(~is_hot)))
            distinct, duplicates = fragments.take(
                np.flatnonzero(is_hot)
            ).firsts_and_copies()
            yield route_duplicates(duplicates)
            for _, rows in group_by_shard(
                np.cumsum(distinct.sizes - min_length + 1) // _WINDOW_BATCH_SIZE
            ):
                yield from route_fragments(
                    distinct.take(rows).single_windows(min_length)
                )

    sorted_docs = docs.sortWithinPartitions("doc_id")
    return router.deliver(
        sorted_docs.mapInArrow(route_batches, "shard long, parcel binary, settled long")
    )


def _extract_fragments(docs: pa.RecordBatch) -> tuple[Fragments, np.ndarray]:
    """Return the fragments for the ``runs`` of sorted documents in corpus order, and a mask of hot-anchor fragments."""
    data, offsets = to_byte_buffers(docs["text"])
    rows = owners(lengths_to_offsets(docs["runs"].value_lengths().to_numpy()))
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in docs["runs"].flatten().flatten()
    ]
    order = np.argsort(offsets[rows] + fields[0])
    starts, sizes, anchors, periodic, is_hot = (field[order] for field in fields)
    texts = extract_byte_ranges(data, offsets[rows] + starts, sizes)
    return (
        Fragments(texts, anchors, docs["doc_id"].to_numpy()[rows], starts, periodic),
        is_hot,
    )


def _find_shard_repeats(shard: pa.Table, min_length: int) -> pa.Table:
    """Find the repeated spans in one shard. Anchors are independent, so they are sorted in cache-sized chunks.

    Spans are merged before output. Otherwise a passage partitioned by window would produce one row per byte.
    """
    if shard["settled"][0].as_py():
        return pa.table(_merge_spans(*unpack_all(shard["parcel"])), names=_SPAN_COLUMNS)
    distinct, duplicates = (
        Fragments(*unpack_all(shard["parcel"])).in_corpus_order().firsts_and_copies()
    )
    anchor_ids = pa.array(distinct.anchors).dictionary_encode().indices.to_numpy()
    candidate_rows = np.flatnonzero(
        (np.bincount(anchor_ids)[anchor_ids] > 1) | distinct.periodic
    )
    distinct, anchor_ids = distinct.take(candidate_rows), anchor_ids[candidate_rows]
    chunk_ids = (
        lengths_to_offsets(np.bincount(anchor_ids, distinct.sizes).astype(np.int64))[
            anchor_ids
        ]
        // _SORTED_TOGETHER_BYTES
    )
    spans = [
        _fragments_to_spans(duplicates),
        *(
            _find_repeated_spans(distinct.take(rows), min_length)
            for _, rows in group_by_shard(chunk_ids)
        ),
    ]
    return pa.table(_merge_spans(*np.hstack(spans)), names=_SPAN_COLUMNS)


def _merge_spans(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans, and return them sorted by document and start."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[np.lexsort((ends, docs))]
    is_new_span = row_change_mask(docs) | (starts > np.roll(ends, 1))
    return [docs[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]]


def _fragments_to_spans(fragments: Fragments) -> np.ndarray:
    return np.vstack(
        [fragments.doc_ids, fragments.starts, fragments.starts + fragments.sizes]
    )


def _find_repeated_spans(fragments: Fragments, min_length: int) -> np.ndarray:
    """Return the spans covered by consecutive windows that occurred earlier. Fragments must be in corpus order."""
    data, offsets = to_byte_buffers(fragments.texts)
    is_start = np.zeros(len(data), bool)
    is_start[ranges(offsets[:-1], fragments.sizes - min_length + 1)] = True
    run_starts, run_ends = (
        np.flatnonzero(
            np.diff(find_repeated_starts(data, is_start, min_length), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(offsets, run_starts, side="right") - 1
    shifts = fragments.starts[rows] - offsets[rows]
    return np.vstack(
        [
            fragments.doc_ids[rows],
            run_starts + shifts,
            run_ends - 1 + min_length + shifts,
        ]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        data, offsets = to_byte_buffers(batch["text"])
        rows = owners(
            lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            field.to_numpy() + offsets[rows]
            for field in batch["spans"].flatten().flatten()
        )
        rows, starts, ends = _merge_spans(rows, starts, ends)
        span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        kept_starts = np.append(0, ends)
        kept_bytes, _ = to_byte_buffers(
            extract_byte_ranges(
                data, kept_starts, np.append(starts, len(data)) - kept_starts
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed_spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets
                    - lengths_to_offsets(segment_sums(ends - starts, span_offsets)),
                ),
            }
        )
