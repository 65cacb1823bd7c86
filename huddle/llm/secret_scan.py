"""Secret detection based on known formats and entropy. Uses only built-in functions and requires no shuffle."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.spans import add_uncovered_spans, bind, find_matches, redact, span
from huddle.llm.tables import select_texts, sanitized_text

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

# Known secret formats as (pattern, capture group containing the secret, minimum length of that group).
FORMATS = {
    "assign": (_ASSIGNMENT, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Character classes as (pattern, alphabet size), ordered from narrowest to widest.
# Digit-only and single-case alphabetic strings are treated as numbers and words, and match no class.
CHARACTER_CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]+|[0-9A-F]+)=*$", 16),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9a-z]+|[0-9A-Z]+)=*$", 36),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])|^(?>.*?[a-z][A-Z]{2}){2}", 64),
)

# Common high-entropy false positives: UUIDs, integrity digests, placeholders, sequential characters, and paths or
# identifiers made of words.
DEFAULT_ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|x{6}",
    r"(?i)abcdefgh|01234567|12345678",
    r"^/?(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]{0,4}+[/_-]++){2,}+(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]{0,4}=?$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+[0-9]{0,4}+){3,}+=?$",
)

_SYMBOLS = string.ascii_letters + string.digits + "+/_-="


@dataclass(frozen=True)
class EntropyRule:
    """Settings for entropy-based secret detection.

    Candidates are runs of ``window`` or more base64 characters. A candidate is flagged if any ``window`` consecutive
    characters reach ``randomness`` times the expected entropy of a random string of its character class, and it
    contains no match for any Java regex in ``allow_list``.
    """

    window: int = 20
    randomness: float = 0.93
    allow_list: Sequence[str] = DEFAULT_ALLOW_LIST

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window needs two characters or more")

    def threshold(self, alphabet_size: int) -> float:
        """Return the entropy threshold in bits per character. Symbol counts in a random window are binomial."""
        size, prob = self.window, 1 / alphabet_size
        expected_term = sum(
            math.comb(size, n)
            * prob**n
            * (1 - prob) ** (size - n)
            * n
            / size
            * math.log2(size / n)
            for n in range(1, size + 1)
        )
        return self.randomness * alphabet_size * expected_term


def find_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """Return ``doc_id`` and the sorted ``spans`` of detected secrets for every row.

    A span's kind is either a key of ``FORMATS``, which the allow list never suppresses, or ``entropy`` for a
    high-entropy string not contained in a known-format span. A null or empty text has no spans. Duplicate rows and
    null ids are passed through.
    """
    return select_texts(docs).select(
        "doc_id", secret_spans(F.col("text"), rule).alias("spans")
    )


def redact_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """Replace each secret in ``text`` with ``[KIND]``, preserving all rows and columns. A null text stays null."""
    redacted = bind(
        sanitized_text(), lambda text: redact(text, secret_spans(text, rule))
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def secret_spans(text: Column, rule: EntropyRule = EntropyRule()) -> Column:
    """Return the spans described in ``find_secrets`` for a non-null text column."""
    patterns = [pattern for pattern, _, _ in FORMATS.values()] + [
        rf"[A-Za-z0-9+/_-]{{{rule.window},}}={{0,2}}"
    ]

    def is_entropy_match(match: Column) -> Column:
        return (match["pattern"] == len(FORMATS)) & _is_high_entropy(
            match["value"], rule
        )

    def select_spans(matches: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.filter(matches, predicate),
            lambda match: span(match, match["pattern"], [*FORMATS, "entropy"]),
        )

    return bind(
        find_matches(text, patterns),
        lambda matches: add_uncovered_spans(
            select_spans(matches, _has_known_format),
            select_spans(matches, is_entropy_match),
        ),
    )


def max_window_entropy(candidate: Column, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a base64 string.

    The result is null if the string is shorter than the window. A window's entropy is
    ``log2(window_size) - mass / window_size``, where ``mass`` is the sum of ``n * log2(n)`` over its symbol counts.
    Each step changes only two counts, so ``mass`` is updated incrementally.
    """
    masses = [0.0] + [n * math.log2(n) for n in range(1, window_size + 2)]
    mass_deltas = F.lit([curr - prev for prev, curr in zip(masses, masses[1:])])

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        removed_mass = F.when(leaving >= 0, mass_deltas[counts[leaving] - 1]).otherwise(
            0.0
        )
        mass = (
            state["mass"]
            - removed_mass
            + mass_deltas[counts[entering] - (entering == leaving).cast("int")]
        )
        new_counts = F.transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        return build_state(
            new_counts, mass, F.when(step["full"], F.least(state["least"], mass))
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("entering"),
                F.when(i >= window_size, symbols[i - window_size])
                .otherwise(-1)
                .alias("leaving"),
                (i >= window_size - 1).alias("full"),
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(_SYMBOLS)) - 1
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(_SYMBOLS)), F.lit(0.0), F.lit(None).cast("double")
    )
    return (
        math.log2(window_size)
        - F.aggregate(bind(symbols, build_steps), initial_state, slide_window)["least"]
        / window_size
    )


def _has_known_format(match: Column) -> Column:
    length_checks = (
        F.when(
            match["pattern"] == index,
            F.length(F.regexp_extract(match["value"], pattern, group)) >= min_length,
        )
        for index, (pattern, group, min_length) in enumerate(FORMATS.values())
    )
    return F.coalesce(*length_checks, F.lit(False))


def _is_high_entropy(candidate: Column, rule: EntropyRule) -> Column:
    is_allowed = F.exists(
        F.lit(list(rule.allow_list)).cast("array<string>"),
        lambda pattern: F.rlike(candidate, pattern),
    )
    threshold = F.coalesce(
        *(
            F.when(candidate.rlike(pattern), rule.threshold(size))
            for pattern, size in CHARACTER_CLASSES
        )
    )
    return bind(
        threshold,
        lambda cutoff: cutoff.isNotNull()
        & ~is_allowed
        & (max_window_entropy(candidate, rule.window) >= cutoff),
    )
