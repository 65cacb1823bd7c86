"""SentencePiece encoding and decoding for unigram and BPE models. Neither requires a shuffle."""

from __future__ import annotations

import gc
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    rebatch_by_size,
)
from huddle.llm.tables import sanitized_text
from huddle.llm.tokenizer_files import WORD_MARK, read_tokenizer_file
from huddle.llm.viterbi import Lattice, MergeLattice, UnigramLattice

_TRIE_BYTES = 12 << 20
_BATCH_BYTES = 1 << 20
_WORD_BATCH_SIZE = 4096
_DECODE_BATCH_SIZE = 256

# Protobuf field numbers and enum values in the SentencePiece model file.
_PIECES = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_UNUSED = 5
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


def encode_pieces(
    docs: DataFrame, model: str, model_dir: str | None = None, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with ``ids``, the same piece ids that the ``sentencepiece`` library produces.

    Each task normalizes a batch of texts, pre-tokenizes them into words and segments each distinct word once. Null or
    empty text produces no ids. With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the
    result matches the input. Other columns and duplicate rows are preserved, but existing output columns are
    overwritten. Models with user-defined or unused pieces are rejected.
    """
    model_bytes = read_tokenizer_file(model, model_dir)
    lattice_cls = _detect_lattice_class(model_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = decoder = None
        for batch in rebatch_by_size(batches, _TRIE_BYTES):
            encoder = encoder or _Encoder(
                _Vocabulary(broadcast_model.value), lattice_cls
            )
            chunks = list(rebatch_by_size([batch], _BATCH_BYTES))
            for chunk, ids in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks])
            ):
                chunk = chunk.append_column("ids", ids)
                if verify:
                    decoder = decoder or _Decoder(encoder.vocabulary)
                    chunk = chunk.append_column(
                        "round_trip", pc.equal(decoder.decode(ids), chunk["text"])
                    )
                yield chunk.drop_columns("text")
        if encoder:
            # The lattice's automaton has reference cycles that would otherwise hold memory into the worker's next task.
            del encoder
            gc.collect()

    output_columns = {"ids": F.lit(None).cast("array<int>")} | (
        {"round_trip": F.lit(None).cast("boolean")} if verify else {}
    )
    texts = docs.drop(*output_columns).withColumn("text", sanitized_text())
    return texts.mapInArrow(
        encode_batches, texts.drop("text").withColumns(output_columns).schema
    )


def decode_pieces(
    rows: DataFrame, model: str, model_dir: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing one.

    Null ids and control pieces produce no text, and out-of-vocabulary ids decode as the unknown piece. Byte pieces
    that form invalid UTF-8 become replacement characters.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(model, model_dir)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = None
        for batch in batches:
            decoder = decoder or _Decoder(_Vocabulary(broadcast_model.value))
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch[start : start + _DECODE_BATCH_SIZE]
                yield chunk.append_column("text", decoder.decode(chunk["ids"]))

    encoded = rows.drop("text")
    decoded = encoded.mapInArrow(
        decode_batches, encoded.withColumn("text", F.lit(None).cast("binary")).schema
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class _Vocabulary:
    """A model's vocabulary. Model parsing and text normalization are delegated to ``sentencepiece``."""

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = processor = SentencePieceProcessor(model_proto=model_bytes)
        ids = list(range(len(processor)))
        self.pieces = processor.id_to_piece(ids)
        self.byte_ids = {
            int(self.pieces[i][1:-1], 16): i
            for i, is_byte in zip(ids, processor.is_byte(ids))
            if is_byte
        }
        self.unknown = processor.unk_id()
        reserved = {
            self.unknown,
            *self.byte_ids.values(),
            *np.flatnonzero(processor.is_control(ids)).tolist(),
        }
        self.ids = {self.pieces[i]: i for i in ids if i not in reserved}

    def ids_of(self, piece: str) -> list[int]:
        """Return the ids for a piece, using byte fallback for out-of-vocabulary characters if the model supports it."""
        if piece in self.ids or not self.byte_ids:
            return [self.ids.get(piece, self.unknown)]
        return [self.byte_ids[byte] for byte in piece.encode()]


class _Encoder:
    def __init__(self, vocabulary: _Vocabulary, lattice_cls: type[Lattice]):
        self.vocabulary, ids = vocabulary, vocabulary.ids
        self._lattice = lattice_cls(
            dict(zip(ids, vocabulary.library.get_score(list(ids.values()))))
        )
        self._spans_words = any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in ids)
        self._never_joined = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
        self._never_joined[
            _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, ids)), np.uint8))
        ] = False

    def encode(self, batches: list[pa.Array]) -> Iterator[pa.Array]:
        """Yield the piece ids for each batch of texts. Words from all batches share a single trie."""
        words, word_offsets = zip(*map(self._marked_words, batches))
        encoded_words = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
        word_indices = np.split(
            encoded_words.indices.to_numpy(), np.cumsum([len(chunk) for chunk in words])
        )
        del words
        segmented = self._segment(encoded_words.dictionary.cast(pa.string()))
        for batch_indices, batch_offsets in zip(word_indices, word_offsets):
            ids_by_word = segmented.take(batch_indices)
            ids = ids_by_word.flatten().to_numpy()
            offsets = ids_by_word.offsets.to_numpy()[batch_offsets]
            yield (
                to_list_array(ids, offsets)
                if self.vocabulary.byte_ids
                else self._join_unknowns(ids, offsets)
            )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and pre-tokenize texts, returning a flat array of words and each text's offset into it."""
        normalized = [
            self.vocabulary.library.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = to_byte_buffers(pa.array(normalized, pa.binary()))
        boundaries = self._word_cuts(data, offsets)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before each run of word markers, and between characters never adjacent in a piece."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[_byte_pairs(data)]
        if not self._spans_words:
            first, second, third = WORD_MARK.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        sorted_words = words.take(order)
        chunks = (
            sorted_words[i : i + _WORD_BATCH_SIZE].to_pylist()
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        pieces, offsets = [], array("i", [0])
        for word_pieces in self._lattice.segment(chain.from_iterable(chunks)):
            pieces += word_pieces
            offsets.append(len(pieces))
        encoded_pieces = pa.array(pieces, pa.string()).dictionary_encode()
        ids = map(self.vocabulary.ids_of, encoded_pieces.dictionary.to_pylist())
        ids_by_piece = pa.array(ids, pa.list_(pa.int32())).take(encoded_pieces.indices)
        return to_list_array(
            ids_by_piece.flatten(), ids_by_piece.offsets.to_numpy()[offsets]
        ).take(np.argsort(order.to_numpy()))

    def _join_unknowns(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Collapse consecutive unknown pieces into one, for models without byte fallback."""
        is_unknown = ids == self.vocabulary.unknown
        is_repeat = np.zeros(len(ids) + 1, bool)
        is_repeat[1:-1] = is_unknown[1:] & is_unknown[:-1]
        is_repeat[offsets] = False
        return to_list_array(
            ids[~is_repeat[:-1]],
            lengths_to_offsets(segment_sums(~is_repeat[:-1], offsets)),
        )


class _Decoder:
    """Decodes ids using two surface forms per piece: mid-text, and text-initial without the dummy prefix space."""

    def __init__(self, vocabulary: _Vocabulary):
        self._size = len(vocabulary.pieces)
        self._unknown = vocabulary.unknown
        bytes_by_id = {
            i: piece.replace(WORD_MARK, " ").encode()
            for piece, i in vocabulary.ids.items()
        }
        bytes_by_id |= {i: bytes([byte]) for byte, i in vocabulary.byte_ids.items()}
        bytes_by_id[self._unknown] = vocabulary.library.decode([self._unknown]).encode()
        inner_forms = [bytes_by_id.get(i, b"") for i in range(self._size)]
        adds_prefix = vocabulary.library.normalize("a").startswith(WORD_MARK)
        initial_forms = [
            text[adds_prefix and piece[0] == WORD_MARK :]
            for piece, text in zip(vocabulary.pieces, inner_forms)
        ]
        self._spellings = pa.array(inner_forms + initial_forms, pa.binary())
        self._is_silent = np.array([not text for text in inner_forms])

    def decode(self, encoded: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ids = encoded.flatten().fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        has_text = ~self._is_silent[ids] & encoded.flatten().is_valid().to_numpy(
            zero_copy_only=False
        )
        ids = ids[has_text]
        offsets = lengths_to_offsets(segment_sums(has_text, offsets))
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        data, byte_offsets = to_byte_buffers(self._spellings.take(ids))
        return to_binary_array(data, byte_offsets[offsets])


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _detect_lattice_class(model_bytes: bytes) -> type[Lattice]:
    """Select the lattice class from the raw protobuf, as the library does not expose all model and piece types."""
    model_type = _UNIGRAM
    for field_number, value in _fields(model_bytes):
        if field_number == _PIECES and dict(_fields(value)).get(_PIECE_TYPE) in (
            _USER_DEFINED,
            _UNUSED,
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if field_number == _TRAINER:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return UnigramLattice if model_type == _UNIGRAM else MergeLattice


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
