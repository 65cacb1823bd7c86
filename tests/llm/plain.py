"""Synthetic text generators and reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def collect_by_doc_id(rows: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    collected = rows.select("doc_id", *columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
