"""Shared-prefix Viterbi: segment many words into subword pieces in one depth-first traversal of their trie.

The best path to a prefix does not depend on what follows, so it is computed once for all words sharing that prefix.
In a unigram model, the best path has the highest total score. BPE scores are merge priorities and are not additive.
However, a path is the BPE segmentation if and only if every pair of adjacent pieces, encoded in isolation, stays
separate (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A BPE step therefore scores 0 or negative
infinity according to that test, leaving exactly one valid path at every node.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from math import inf
from sys import intern

_UNKNOWN_PENALTY = 10.0


class _MemoCache(dict):
    """A dict that memoizes a single-argument function, computing each value on first access."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        self[key] = value = self._function(key)
        return value


# A candidate last piece of a prefix: (piece, negated length, step score).
Ending = tuple[str, int, object]

# The Viterbi state at a trie node: (outgoing transitions, last piece of the best path, forward score of that path).
Cell = tuple[_MemoCache, str, float]


class Lattice(ABC):
    """A segmentation lattice over a scored vocabulary. Out-of-vocabulary characters are passed through unchanged.

    The pieces ending at each node come from a lazily built automaton. Its state is the longest suffix of the input
    so far that is also a prefix of some piece.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._states = _MemoCache(self._state)
        self._endings = _MemoCache(
            lambda piece: (intern(piece), -len(piece), self._step_score(piece))
        )

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Sorted order is a depth-first trie traversal, with ``path`` as its stack."""
        path: list[Cell] = [(self._states[""][0], "", 0.0)]
        prev_word, best_step = "", self._best_step
        for word in sorted_words:
            depth = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                depth += 1
            del path[depth + 1 :]
            transitions = path[-1][0]
            for char in word[depth:]:
                transitions, endings = transitions[char]
                path.append(best_step(path, transitions, endings))
            pieces, depth = [], len(word)
            while depth:
                pieces.append(piece := path[depth][1])
                depth -= len(piece)
            pieces.reverse()
            yield pieces
            prev_word = word

    def _state(self, text: str) -> tuple[_MemoCache, list[Ending]]:
        """Build the automaton state for ``text``: its transitions and the pieces it ends with, longest first."""

        def get_next_state(char: str) -> tuple[_MemoCache, list[Ending]]:
            return self._states[
                next(
                    (
                        suffix
                        for suffix in _suffixes(text + char)
                        if suffix in self._prefixes
                    ),
                    char,
                )
            ]

        return _MemoCache(get_next_state), [
            self._endings[suffix]
            for suffix in _suffixes(text)
            if len(suffix) == 1 or self._is_usable(suffix)
        ]

    def _is_usable(self, piece: str) -> bool:
        return piece in self._scores

    @abstractmethod
    def _step_score(self, piece: str) -> object:
        """Return the data that ``_best_step`` needs to score a step using this piece."""

    @abstractmethod
    def _best_step(
        self, path: list[Cell], transitions: _MemoCache, endings: list[Ending]
    ) -> Cell:
        """Return the cell for the node that extends ``path`` by one character."""


class UnigramLattice(Lattice):
    """A unigram lattice whose scores are log probabilities. Ties go to the longest last piece."""

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _step_score(self, piece: str) -> float:
        return self._scores.get(piece, self._unknown)

    def _best_step(
        self, path: list[Cell], transitions: _MemoCache, endings: list[Ending]
    ) -> Cell:
        best_piece, best_score = "", -inf
        for piece, offset, score in endings:
            if path[offset][2] + score > best_score:
                best_piece = piece
                best_score = path[offset][2] + score
        return transitions, best_piece, best_score


class MergeLattice(Lattice):
    """A BPE lattice whose scores are merge priorities. The highest is applied first, and ties go to the leftmost."""

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._histories = _MemoCache(self._history)

    def _is_usable(self, piece: str) -> bool:
        return piece in self._scores and self._histories[piece][-1][1] == piece

    def _step_score(self, piece: str) -> _MemoCache:
        return _MemoCache(
            lambda prev_piece: not prev_piece
            or self._stay_apart(self._histories[prev_piece], self._histories[piece])
        )

    def _best_step(
        self, path: list[Cell], transitions: _MemoCache, endings: list[Ending]
    ) -> Cell:
        """Select the ending that is compatible with the preceding piece.

        Exactly one ending is compatible, so the last candidate, a single character, needs no check.
        """
        for piece, offset, can_follow in endings:
            if offset == -1 or can_follow[path[offset][1]]:
                break
        return transitions, piece, 0.0

    def _stay_apart(
        self, left: list[tuple[float, str, str]], right: list[tuple[float, str, str]]
    ) -> bool:
        """Replay two adjacent pieces' merges by priority, returning False if a cross-boundary merge applies first."""
        i = j = 0
        while True:
            (left_priority, _, last_symbol), (right_priority, first_symbol, _) = (
                left[i],
                right[j],
            )
            boundary_priority = self._scores.get(last_symbol + first_symbol, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece and return (next merge priority, first symbol, last symbol) for each stage."""
        symbols, stages = list(piece), []
        while True:
            priorities = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_priority = max(priorities, default=-inf)
            stages.append((best_priority, symbols[0], symbols[-1]))
            if best_priority == -inf:
                return stages
            index = priorities.index(best_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _suffixes(text: str) -> list[str]:
    return [text[start:] for start in range(len(text))]
