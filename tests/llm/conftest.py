from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.runtime import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "spans",
    "size",
    "bucket",
    "shard",
    "start",
    "block",
    "toxic",
    "n_tokens",
    "n_bytes",
    "ids",
)


@pytest.fixture
def make_docs(spark):
    """Return a factory for documents from texts (ids start at 0) or (id, text) pairs, adding ``CLASHING_COLUMNS``."""

    def make(texts) -> DataFrame:
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        docs = create_local_dataframe(
            spark, rows, "doc_id bigint, text string"
        ).coalesce(2)
        return docs.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})

    return make


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))
