"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Only connected components are needed, so the candidate pairs in a bucket are never enumerated. Instead:

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Verify each document against one hub from its buckets. This connects nearly every cluster, regardless of size.
3. In buckets that still span multiple components, prune documents that share too few shingles with other components
   to reach the threshold. This eliminates buckets caused only by shared boilerplate.
4. Compare the remaining documents exactly, in tiles of bounded size, so no candidate is ever dropped.

Shingle sets, buckets, hubs and groups can be heavily skewed, so joins on these keys are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.arrays import (
    row_change_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    segment_sums,
    rebatch_by_size,
)
from huddle.llm.components import connected_components, map_to_roots
from huddle.llm.minhash import band_keys, shingle_sets
from huddle.llm.parcels import ShardRouter, unpack_all
from huddle.llm.tables import (
    deduplicate_by_id,
    filter_by_ids,
    salted_join,
    num_partitions_for,
    stored,
    select_texts,
)

_BATCH_BYTES = 1 << 19
_CENSUS_BATCH_BYTES = 4 << 20
_CENSUS_SHARD_SHINGLES = 1_000_000
_MAX_SHINGLE_OWNERS_SENT = 8
_IDS_PER_SALT = 250_000
_TEXTS_PER_SALT = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have at least ``percent`` Jaccard similarity.

    With the default bands, the LSH false negative rate is 1 in 190,000 at exactly 75% similarity and 1 in 20 million
    at 80%. ``tile_shingles`` bounds one side of a tile and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    tile_shingles: int = 250_000

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold given the intersection and set sizes. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by their 64-bit hashes.
    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words never match.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    texts = deduplicate_by_id(select_texts(docs))
    sketches = stored(_compute_sketches(texts, config), "sketches")
    representative_aggs = (
        F.min("doc_id").alias("doc_id"),
        F.first("buckets").alias("buckets"),
        _count(),
    )
    distinct_sets = stored(
        sketches.groupBy("digest", "size").agg(*representative_aggs), "sets"
    )

    members = _bucket_members(distinct_sets.filter("size > 0"))
    candidates = stored(filter_by_ids(texts, members), "candidates")
    hub_components = connected_components(
        _verify_pairs(_pair_with_hubs(members, config), candidates, config)
    )
    singletons = members.select(
        "bucket", "doc_id", "size", F.col("doc_id").alias("component")
    )
    labeled_members = map_to_roots(singletons, "component", hub_components)
    tile_components = connected_components(
        _find_cross_component_edges(labeled_members, candidates, config)
    )

    representatives = distinct_sets.select(
        "digest",
        "size",
        "count",
        F.when(F.col("size") > 0, F.col("doc_id")).alias("first"),
    )
    assignments = salted_join(
        sketches, representatives, ["digest", "size"], _IDS_PER_SALT
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"),
    )
    return map_to_roots(
        map_to_roots(assignments, "component_id", hub_components),
        "component_id",
        tile_components,
    )


def _count() -> Column:
    return F.count("*").alias("count")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], config.shingle_words)
            sums = [
                segment_sums(values, sets.offsets).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            ]
            keys = band_keys(sets, config.bands, config.rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.lengths,
                    "digest": pa.StructArray.from_arrays(sums, ["high", "low"]),
                    "buckets": to_list_array(
                        keys.ravel(), np.arange(len(sets) + 1) * config.bands
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, size long, digest struct<high: long, low: long>, buckets array<long>",
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``company`` is the total size of those buckets per document."""
    entries = sets.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = stored(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    members = salted_join(entries, shared_buckets, ["bucket"], _IDS_PER_SALT)
    return stored(
        members.select("bucket", "doc_id", "size", total_bucket_size), "members"
    )


def _pair_with_hubs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each document with its most frequent hub. A bucket's hub is the member with the highest ``company``."""
    hub = F.max(F.struct("company", (-F.col("size")).alias("brevity"), "doc_id"))
    hubs = members.groupBy("bucket").agg(
        hub["doc_id"].alias("hub"), (-hub["brevity"]).alias("hub_size"), _count()
    )
    size_compatible = config.is_met(
        F.least("size", "hub_size"), F.col("size"), F.col("hub_size")
    )
    pairs = salted_join(
        members, stored(hubs, "hubs"), ["bucket"], _IDS_PER_SALT
    ).filter("doc_id != hub")
    return stored(
        pairs.filter(size_compatible)
        .groupBy("doc_id")
        .agg(F.mode("hub", deterministic=True).alias("hub")),
        "pairs",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            hubs = pc.dictionary_encode(batch["hub_text"])
            doc_sets = shingle_sets(batch["text"], config.shingle_words)
            hub_sets = shingle_sets(hubs.dictionary, config.shingle_words)
            hub_indices = hubs.indices.to_numpy()
            overlaps = [
                len(np.intersect1d(doc_sets.of(row), hub_sets.of(hub), True))
                for row, hub in enumerate(hub_indices)
            ]
            is_match = config.is_met(
                np.array(overlaps), doc_sets.lengths, hub_sets.lengths[hub_indices]
            )
            yield batch.select(["doc_id", "hub"]).filter(is_match)

    hubs = pairs.groupBy("hub").count().join(texts.toDF("hub", "hub_text"), "hub")
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"), hubs, ["hub"], _TEXTS_PER_SALT
    )
    return text_pairs.mapInArrow(verify_batches, "doc_id long, hub long")


def _find_cross_component_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a bucket."""
    unresolved = _filter_multi_component_buckets(members)
    docs = stored(
        unresolved.select("doc_id", "size", "component")
        .distinct()
        .join(texts, "doc_id"),
        "unsettled",
    )
    unresolved = _filter_multi_component_buckets(
        unresolved.drop("lowest").join(
            _find_prunable_ids(docs, config), "doc_id", "left_anti"
        )
    )
    groups = connected_components(unresolved.select("component", "lowest").distinct())
    remaining = unresolved.select(
        "doc_id", "size", "component", F.col("component").alias("group")
    ).distinct()
    tiles = _assign_tiles(
        stored(map_to_roots(remaining, "group", groups), "groups"), config.tile_shingles
    )
    tile_docs = (
        tiles.join(docs.select("doc_id", "text"), "doc_id")
        .select("*", F.inline("tiles"))
        .drop("tiles")
    )
    by_tile = tile_docs.groupBy("group", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "a long, b long"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum component as ``lowest``."""
    members = stored(members, "placed")
    bounds = F.min("component").alias("lowest"), F.max("component").alias("highest")
    mixed_buckets = stored(
        members.groupBy("bucket")
        .agg(*bounds, _count())
        .filter("lowest < highest")
        .drop("highest"),
        "mixed",
    )
    return stored(
        salted_join(members, mixed_buckets, ["bucket"], _IDS_PER_SALT).drop("count"),
        "placed",
    )


def _find_prunable_ids(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ids of documents with too many private shingles (unique to their component) to match outside it.

    To avoid hot keys, a shingle that is frequent within a batch is emitted only once and treated as shared.
    """
    router = ShardRouter(
        num_partitions_for(docs.agg(F.sum("size")).first()[0], _CENSUS_SHARD_SHINGLES)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _CENSUS_BATCH_BYTES):
            sets = shingle_sets(batch["text"], config.shingle_words)
            order = np.argsort(sets.values)
            shingles, rows = sets.values[order], owners(sets.offsets)[order]
            is_first = row_change_mask(shingles)
            doc_freqs = np.diff(np.flatnonzero(is_first), append=len(shingles))
            is_frequent = np.repeat(doc_freqs > _MAX_SHINGLE_OWNERS_SENT, doc_freqs)
            emit_mask = is_first | ~is_frequent
            doc_columns = (
                batch[name].to_numpy()[rows[emit_mask]]
                for name in ("doc_id", "component")
            )
            yield router.deal(
                router.shard_of(shingles[emit_mask]),
                shingles[emit_mask],
                is_frequent[emit_mask],
                *doc_columns,
            )

    def count_private_shingles(shard: pa.Table) -> pa.Table:
        columns = unpack_all(shard["parcel"])
        order = np.argsort(columns[0])
        shingles, is_frequent, doc_ids, components = (
            column[order] for column in columns
        )
        is_first = row_change_mask(shingles)
        shingle_ids = np.cumsum(is_first)
        is_shared = (
            np.bincount(
                shingle_ids, is_frequent | (row_change_mask(components) & ~is_first)
            )
            > 0
        )
        return pa.table(
            list(np.unique(doc_ids[~is_shared[shingle_ids]], return_counts=True)),
            names=["doc_id", "private"],
        )

    parcels = router.deliver(
        docs.mapInArrow(partition_shingles, "shard long, parcel binary")
    )
    partial_counts = parcels.groupBy("shard").applyInArrow(
        count_private_shingles, "doc_id long, private long"
    )
    private_counts = partial_counts.groupBy("doc_id").agg(
        F.sum("private").alias("private")
    )
    totals = docs.select("doc_id", "size").join(private_counts, "doc_id")
    n_shared = F.col("size") - F.col("private")
    return totals.filter(~config.is_met(n_shared, F.col("size"), n_shared)).select(
        "doc_id"
    )


def _assign_tiles(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a ``block`` within its group and the ``tiles`` (block pairs) it is compared in.

    If a group's largest component exceeds one block, the last blocks are reserved for it. They need no comparison
    with each other, so the cost of a very large duplicate cluster is linear in its size.
    """
    weights = docs.groupBy("group", "component").agg(
        F.sum("size").alias("weight"), _count()
    )
    core_weight = F.when(F.max("weight") > block_shingles, F.max("weight")).otherwise(0)
    layouts = weights.groupBy("group").agg(
        F.when(
            core_weight > 0, F.max(F.struct("weight", "component"))["component"]
        ).alias("core"),
        F.ceil(core_weight / block_shingles).alias("n_core"),
        F.ceil((F.sum("weight") - core_weight) / block_shingles).alias("n_rest"),
        F.sum("count").alias("count"),
    )
    in_core = F.col("component") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    n_rest = F.col("n_rest")
    block = F.when(in_core, n_rest + F.pmod(doc_hash, "n_core")).otherwise(
        F.pmod(doc_hash, n_rest)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_rest).otherwise(n_rest + F.col("n_core")) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        ),
    )
    docs_with_layout = salted_join(
        docs, stored(layouts, "layouts"), ["group"], _IDS_PER_SALT
    )
    return docs_with_layout.select(
        "doc_id", "group", "component", block.alias("block"), tiles.alias("tiles")
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Find component edges by comparing documents in the low and high blocks, skipping already connected pairs."""
    sets = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
    shingles = pc.dictionary_encode(sets.values).indices.to_numpy()
    sizes = sets.lengths
    components = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_pending = blocks == tile["high"][0].as_py()
    in_doc, edges = np.zeros(len(shingles), bool), []
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[row] = False
        size_compatible = config.is_met(
            np.minimum(sizes, sizes[row]), sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            is_pending & size_compatible & (components != components[row])
        )
        if not len(candidates):
            continue
        doc_shingles = shingles[sets.offsets[row] : sets.offsets[row + 1]]
        in_doc[doc_shingles] = True
        overlaps = segment_sums(
            in_doc[shingles[ranges(sets.offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_doc[doc_shingles] = False
        matched = np.unique(
            components[
                candidates[config.is_met(overlaps, sizes[candidates], sizes[row])]
            ]
        )
        edges += [(components[row], component) for component in matched]
        components[np.isin(components, matched)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
