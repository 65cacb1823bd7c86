"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.arrays import rebatch_by_size
from huddle.llm.tables import (
    deduplicate_by_id,
    filter_by_ids,
    num_partitions_for,
    stored,
    select_texts,
)
from huddle.llm.tokenizer_files import (
    Encoding,
    JsonTokenizer,
    PieceTokenizer,
    read_tokenizer_file,
    get_tokenizer_class,
)

_BATCH_BYTES = 32 << 20
_CHUNK_BYTES_PER_TASK = 4 << 20
_REQUIRED_MATCHING_SEGMENTS = 2
_SYNC_POINTS_TYPE = pa.map_(pa.int64(), pa.int64())

TokenizerFactory = Callable[[], JsonTokenizer | PieceTokenizer]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document. Counts match the tokenizer library's output for
    the full text, without added special tokens, truncation or padding.

    Texts of up to ``chunk_chars`` are counted map-side as a single chunk. Longer texts are split into chunks that
    overlap by ``overlap_chars``. Adjacent chunks are merged at a sync point: a tokenizer restart point where both
    encodings agree. If any overlap has no sync point, the document is retried with four times the overlap. A document
    with no restart points is eventually encoded as a single chunk.

    Null or empty texts have 0 tokens. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    lexicographically greatest text.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_class = get_tokenizer_class(tokenizer)
    file_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer, folder)
    )

    def load_tokenizer() -> JsonTokenizer | PieceTokenizer:
        return tokenizer_class(file_broadcast.value)

    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    counts = _count_single_chunks(texts.filter(~needs_chunking), load_tokenizer)
    pending = texts.filter(needs_chunking)
    while n_bytes := pending.agg(F.sum("n_bytes")).first()[0]:
        n_tasks = max(
            num_partitions_for(n_bytes, _CHUNK_BYTES_PER_TASK),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        chunks = _split_into_chunks(pending, chunk_chars, overlap_chars).repartition(
            n_tasks, "doc_id", "start"
        )
        merged = stored(
            _merge_chunk_counts(
                _encode_chunks(chunks, load_tokenizer, chunk_chars, overlap_chars)
            ),
            "token-counts",
        )
        counts = counts.unionByName(merged.filter("n_tokens IS NOT NULL"))
        unaligned = merged.filter("n_tokens IS NULL")
        if unaligned.isEmpty():
            break
        pending = filter_by_ids(texts, unaligned)
        overlap_chars *= 4
        chunk_chars = max(chunk_chars, overlap_chars)
    return counts


def _count_single_chunks(
    texts: DataFrame, load_tokenizer: TokenizerFactory
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            tokenizer = tokenizer or load_tokenizer()
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(tokenizer.count(batch["text"]))
            )

    return texts.mapInArrow(count_batches, "doc_id long, n_bytes long, n_tokens long")


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into overlapping chunks.

    Python seeks to an offset in constant time, whereas Spark's ``substring`` rescans from the start for each chunk.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES_PER_TASK):
            yield pa.RecordBatch.from_pylist(
                [
                    doc
                    | {
                        "text": doc["text"][
                            start : start + chunk_chars + overlap_chars
                        ],
                        "start": start,
                    }
                    for doc in batch.to_pylist()
                    for start in range(
                        0, max(len(doc["text"]) - overlap_chars, 1), chunk_chars
                    )
                ]
            )

    return texts.mapInArrow(
        split_batches, "doc_id long, text string, n_bytes long, start long"
    )


def _encode_chunks(
    chunks: DataFrame,
    load_tokenizer: TokenizerFactory,
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return each chunk's token count and the candidate sync points in its ``head`` and ``tail`` overlaps."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer()
            search_start = tokenizer.margin
            search_end = overlap_chars - tokenizer.margin
            counts, heads, tails = [], [], []
            for text in batch["text"]:
                encoding = tokenizer.encode(text.as_py())
                counts.append(len(encoding.ids))
                heads.append(_find_sync_points(encoding, 0, search_start, search_end))
                tails.append(
                    _find_sync_points(encoding, chunk_chars, search_start, search_end)
                )
            columns = {
                "n_tokens": counts,
                "head": pa.array(heads, _SYNC_POINTS_TYPE),
                "tail": pa.array(tails, _SYNC_POINTS_TYPE),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_bytes", "start")} | columns
            )

    schema = "doc_id long, n_bytes long, start long, n_tokens long, head map<long, long>, tail map<long, long>"
    return chunks.mapInArrow(encode_batches, schema)


def _find_sync_points(
    encoding: Encoding, overlap_offset: int, search_start: int, search_end: int
) -> list[tuple[int, int]]:
    """Return a (fingerprint, preceding token count) pair for each restart point in an overlap.

    The fingerprint hashes the positions of the next restart points and the tokens up to them. If adjacent chunks
    share a fingerprint, the split affects neither the left chunk's tokens before that point nor the right chunk's
    tokens after it. The search excludes a margin at both chunk boundaries, where a special token may have been split.
    """
    positions = encoding.positions - overlap_offset
    sync_points = []
    for start in range(
        np.searchsorted(positions, search_start),
        np.searchsorted(positions, search_end) - _REQUIRED_MATCHING_SEGMENTS,
    ):
        end = start + _REQUIRED_MATCHING_SEGMENTS
        ids = encoding.ids[encoding.tokens[start] : encoding.tokens[end]]
        hash_input = positions[start : end + 1].tobytes() + ids.tobytes()
        sync_points.append(
            (xxhash.xxh3_64_intdigest(hash_input) >> 1, int(encoding.tokens[start]))
        )
    return sync_points


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum the tokens between sync points per document. The count is null if any overlap has no shared sync point."""
    next_head = F.lead("head").over(Window.partitionBy("doc_id").orderBy("start"))
    sync_point = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    net_tokens = F.try_element_at("tail", F.col("mark")) - F.try_element_at(
        "next_head", F.col("mark")
    )
    contribution = F.when(F.col("next_head").isNull(), F.col("n_tokens")).otherwise(
        net_tokens
    )
    chunk_counts = (
        encoded.withColumn("next_head", next_head)
        .withColumn("mark", sync_point)
        .withColumn("share", contribution)
    )
    total = F.when(F.count("share") == F.count("*"), F.sum("share"))
    return chunk_counts.groupBy("doc_id", "n_bytes").agg(total.alias("n_tokens"))
