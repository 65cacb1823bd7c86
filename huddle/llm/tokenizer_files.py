"""Tokenizer file loading and wrappers for the ``tokenizers`` and ``sentencepiece`` libraries."""

from __future__ import annotations

import itertools
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from huddle.llm.arrays import segment_sums

WORD_MARK = "▁"
MAX_FILE_BYTES = 256 << 20

_PROBE_WORDS = ("The", "of", "the", "12", "3", ".", "-", "'s", "it", "é", "語")


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file as bytes to send to the executors. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


@dataclass(frozen=True)
class Encoding:
    """A text's token ``ids`` and its restart points, after which tokenization is independent of the preceding text.

    Restart point ``i`` is just before character offset ``positions[i]`` and token index ``tokens[i]``.
    """

    ids: np.ndarray
    positions: np.ndarray
    tokens: np.ndarray


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` ``.json`` file. Every pre-token boundary is a restart point."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.post_processor = None
        added_tokens = self._library.get_added_tokens_decoder().values()
        self.margin = max((len(token.content) for token in added_tokens), default=1)
        self._ignores_blanks = self._probe_blanks()

    def encode(self, text: str) -> Encoding:
        encoded = self._library.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        restart_indices = 1 + np.flatnonzero(
            (np.diff(encoded.word_ids) != 0) & (starts[1:] >= ends[:-1])
        )
        return Encoding(np.array(encoded.ids), starts[restart_indices], restart_indices)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. If whitespace is only a delimiter, each distinct word in the batch is encoded once."""
        if not self._ignores_blanks:
            return self._count_each(texts, 16)
        words = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(words.flatten())
        return segment_sums(
            self._count_each(encoded.dictionary, 1024)[encoded.indices.to_numpy()],
            words.offsets.to_numpy(),
        )

    def _count_each(self, texts: pa.Array, batch_size: int) -> np.ndarray:
        batches = (
            texts[start : start + batch_size].to_pylist()
            for start in range(0, len(texts), batch_size)
        )
        encoded = (
            self._library.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return np.fromiter(map(len, itertools.chain.from_iterable(encoded)), np.int64)

    def _probe_blanks(self) -> bool:
        def encode_ids(text: str) -> list[int]:
            return self._library.encode(text, add_special_tokens=False).ids

        expected_ids = [token for word in _PROBE_WORDS for token in encode_ids(word)]
        separators = [*string.whitespace, string.whitespace]
        return all(
            encode_ids(separator.join(["", *_PROBE_WORDS, ""])) == expected_ids
            for separator in separators
        )


class PieceTokenizer:
    """Wrapper for a SentencePiece ``.model`` file. Word boundaries are restart points, unless any piece spans words."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=content)
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        spans_words = any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces)
        self._opens = np.array(
            [piece.startswith(WORD_MARK) and not spans_words for piece in pieces]
        )
        self._closes = np.array([not piece.endswith(WORD_MARK) for piece in pieces])
        self.margin = max(map(len, pieces))

    def encode(self, text: str) -> Encoding:
        encoded = self._library.encode(text, return_type="offset_mapping")
        ids = np.array(encoded["ids"], np.int64)
        restart_indices = 1 + np.flatnonzero(
            self._closes[ids[:-1]] & self._opens[ids[1:]]
        )
        return Encoding(
            ids,
            np.array(encoded["offsets"], np.int64).reshape(-1, 2)[restart_indices, 0],
            restart_indices,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (len(self._library.encode(text.as_py())) for text in texts), np.int64
        )


def get_tokenizer_class(name: str) -> type[JsonTokenizer | PieceTokenizer]:
    """Return the tokenizer class for the file's extension."""
    by_suffix = {".json": JsonTokenizer, ".model": PieceTokenizer}
    if Path(name).suffix not in by_suffix:
        raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
    return by_suffix[Path(name).suffix]
