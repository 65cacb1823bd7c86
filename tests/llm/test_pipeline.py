from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from huddle.llm.queries import PIECE_MODEL
from tests.llm.plain import edited, prose

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_tables(
    data_dir, texts: list[tuple], labels: dict[int, int], items: list[str]
) -> str:
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    tables = {
        "documents": pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        "labels": pa.table(
            {
                "doc_id": pa.array(labels, pa.int64()),
                "toxic": pa.array(labels.values(), pa.int32()),
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(items)), pa.int64()),
                "text": pa.array(items, pa.string()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    benchmark_item = f"{prose(rng, 25)}? {prose(rng, 6)}."
    clean = {doc_id: prose(rng, 80) for doc_id in range(10, 150)} | {
        150: None,
        151: "",
        152: "",
        153: prose(rng, 30_000),
    }
    toxic = {
        doc_id: f"{prose(rng, 40)} nitwit {prose(rng, 40)}"
        for doc_id in range(200, 260)
    }
    # The password is fake. The toxic near-duplicate has its group's lowest ID, but is dropped before deduplication.
    edge_cases = [
        (1, f"{clean[140]} nitwit"),
        (300, clean[20]),
        (301, edited(rng, clean[21], 1)),
    ]
    edge_cases += [
        (302, f"{prose(rng, 90)} {benchmark_item}"),
        (303, "my password: hunter2-hunter2 ok"),
    ]
    edge_cases += [(None, "nameless"), (30, clean[30])]
    labels = dict.fromkeys(range(10, 130), 0) | dict.fromkeys(range(200, 250), 1)
    data_dir = write_tables(
        tmp_path,
        [*clean.items(), *toxic.items(), *edge_cases],
        labels,
        [benchmark_item],
    )

    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    actual = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    expected = sorted(
        [
            *((i, text or "") for i, text in clean.items()),
            (30, clean[30]),
            (303, "my [ASSIGN] ok"),
        ]
    )
    assert [(row.doc_id, tokenizer.decode(row.ids)) for row in actual] == [
        (None, "nameless"),
        *expected,
    ]
    assert all(row.round_trip for row in actual)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], {}, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 5
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
