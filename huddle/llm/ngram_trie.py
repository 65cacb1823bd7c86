"""One shard of an n-gram model: a memory-mapped Elias-Fano trie with probabilities quantized to 8 bits.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (SIGIR 2017). Nodes
in each level are sorted by parent and word id, and pointers give the offset of each parent's children. Word ids are
offset by the last stored value of the previous parent, so both sequences are monotonic.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from huddle.llm import elias_fano
from huddle.llm.arrays import (
    cache_slices,
    row_change_mask,
    lexical_order,
    lengths_to_offsets,
)

# Codebook for the 256 codes: probabilities from 1 down to 10^-14, with finer resolution near 1, followed by 0.
PROBABILITIES = np.append(10 ** (-14 * np.linspace(0, 1, 255) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest 8-bit code for each positive probability."""
    return np.rint(254 * np.sqrt(np.clip(np.log10(probabilities) / -14, 0, 1))).astype(
        np.uint8
    )


def build_trie(ngrams: Sequence[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """Build a serialized trie from distinct, sorted n-grams, given as one array of word ids per position.

    Each context's remaining probability mass is stored as its backoff weight.
    """
    sections = []
    parents = np.zeros(len(probabilities), np.int64)
    for column in ngrams:
        is_new_node = row_change_mask(parents, column)
        words = column[is_new_node]
        n_children = np.bincount(parents[is_new_node], minlength=1)
        pointers = lengths_to_offsets(n_children)
        bases = lengths_to_offsets(np.append(0, words + 1)[pointers[1:]])[:-1]
        monotonic_words = np.append(0, np.repeat(bases, n_children) + words + 1)
        sections += elias_fano.encode(pointers), elias_fano.encode(monotonic_words)
        contexts = parents
        parents = np.cumsum(is_new_node) - 1
    sections += quantize(1 - np.bincount(contexts, probabilities)), quantize(
        probabilities
    )
    header = np.array([len(sections), *map(len, sections)], "<i8")
    return np.concatenate([header.view(np.uint8), *sections])


class Trie:
    """A view over a trie serialized by ``build_trie``."""

    def __init__(self, data: np.ndarray):
        n_sections = int(np.frombuffer(data, "<i8", 1)[0])
        offsets = 8 * (1 + n_sections) + lengths_to_offsets(
            np.frombuffer(data, "<i8", n_sections, 8)
        )
        _, *encoded_sections, self._backoffs, self._probabilities = np.split(
            data, offsets[:-1]
        )
        sequences = [elias_fano.EliasFano(section) for section in encoded_sections]
        self._levels = list(zip(sequences[::2], sequences[1::2]))

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized probability and context backoff weight of each n-gram.

        Missing n-grams get the code for probability 0. Lookups run in trie order, so reads are sequential and n-grams
        with a common prefix share the search for that prefix.
        """
        order = lexical_order(*ngrams)
        probabilities, backoffs = np.empty((2, len(order)), np.uint8)
        for rows in (order[chunk] for chunk in cache_slices(len(order))):
            probabilities[rows], backoffs[rows] = self._walk(
                [column.take(rows) for column in ngrams]
            )
        return probabilities, backoffs

    def _walk(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ngrams[0]))
        probabilities = np.full(len(rows), IMPOSSIBLE, np.uint8)
        backoffs = np.full(len(rows), CERTAIN, np.uint8)
        nodes = np.zeros(len(rows), np.int64)
        for level, column in enumerate(ngrams):
            if level == len(ngrams) - 1 and len(self._backoffs):
                backoffs[rows] = self._backoffs[nodes]
            matched, nodes = self._children(level, nodes, column[rows])
            rows = rows[matched]
        probabilities[rows] = self._probabilities[nodes]
        return probabilities, backoffs

    def _children(
        self, level: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and child nodes of matched (parent, word) pairs. Consecutive duplicates are looked up once."""
        pointers, words = self._levels[level]
        is_new = row_change_mask(parents, word_ids)
        run_starts = np.flatnonzero(is_new)
        run_ids = np.cumsum(is_new) - 1
        parents = parents[run_starts]
        word_ids = word_ids[run_starts]
        starts = pointers.at(parents)
        ends = pointers.at(parents + 1)
        targets = words.at(starts) + word_ids + 1
        positions = words.successor(targets, within=(starts + 1, ends))
        matched = np.flatnonzero((words.at(positions) == targets)[run_ids])
        return matched, positions[run_ids[matched]] - 1


def write_trie(data: np.ndarray, uri: str) -> None:
    """Write a trie to shared storage using a temporary file and a rename, so task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(data)
    filesystem.move(temp_path, path)


def open_trie(uri: str) -> Trie:
    """Memory-map a trie, or read it into memory if it is not on a local filesystem."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return Trie(np.frombuffer(source.read_buffer(), np.uint8))
