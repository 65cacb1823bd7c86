from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from huddle.llm import queries
from huddle.llm.toxicity import FtrlConfig, fit_toxicity, score_toxicity
from huddle.runtime import create_local_dataframe
from tests.llm.plain import collect_by_doc_id, get_physical_plan, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_corpus(size: int) -> tuple[list[str], list[int]]:
    """Generate texts and labels. Toxic texts contain an insult or "you <word> rotten"; clean ones may reverse that phrase."""
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(size)]
    toxic_templates = ("NITWIT!! {}", "you {} rotten")
    clean_templates = ("rotten {} you", "{}")
    phrases = [
        rng.choice(toxic_templates if label else clean_templates).format(prose(rng, 1))
        for label in labels
    ]
    return [f"{prose(rng, 20)} {phrase} {prose(rng, 20)}" for phrase in phrases], labels


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=0.8, l2=0.1, epochs=2)
    examples = [
        (rng.permutation(30)[:4], rng.random(4), int(rng.integers(2)))
        for _ in range(60)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i: int) -> float:
        soft_thresholded = math.copysign(max(abs(z[i]) - config.l1, 0), -z[i])
        return soft_thresholded / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for features, values, label in examples * config.epochs:
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            g = (probability - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += g * g
    expected = [compute_weight(i) for i in range(30)]
    assert 0 < expected.count(0) < 30
    features, weights = config.learn(examples, 30)
    assert features.tolist() == np.flatnonzero(expected).tolist()
    assert weights == pytest.approx([weight for weight in expected if weight], abs=1e-6)


def test_sharded_model_is_sparse_and_accurate_on_held_out_texts(
    spark, make_docs, monkeypatch
):
    monkeypatch.setattr("huddle.llm.toxicity._SHARD_BYTES", 150_000)
    texts, labels = make_synthetic_corpus(3_000)
    docs = make_docs(texts)
    model = fit_toxicity(
        docs,
        create_local_dataframe(spark, enumerate(labels[:2_500]), LABELS_SCHEMA),
        max_per_label=800,
    )
    scored_df = score_toxicity(docs, model)
    scores = collect_by_doc_id(scored_df, "score")
    assert (
        np.mean([(scores[i] >= 0.7) == labels[i] for i in range(2_500, 3_000)]) > 0.97
    )
    assert len(model.weights) < 300
    assert "Exchange" not in get_physical_plan(scored_df)


def test_generalizes_to_unseen_insult_variants_from_few_labels(spark, make_docs):
    rng = random.Random(11)
    # The insult is synthetic and has a unique suffix in each toxic text.
    labels = [int(doc_id % 8 == 0) for doc_id in range(400)]
    texts = [
        f"{prose(rng, 40)} {f'grübbel{i} ' * label}{prose(rng, 40)}"
        for i, label in enumerate(labels)
    ]
    docs = make_docs(texts)
    model = fit_toxicity(
        docs, create_local_dataframe(spark, enumerate(labels[:120]), LABELS_SCHEMA)
    )
    scores = collect_by_doc_id(score_toxicity(docs, model), "score")
    assert [int(scores[i] >= 0.7) for i in range(120, 400)] == labels[120:]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(
    spark, make_docs, label
):
    docs = make_docs(make_synthetic_corpus(60)[0])
    model = fit_toxicity(
        docs,
        create_local_dataframe(
            spark, [(doc_id, label) for doc_id in range(40)], LABELS_SCHEMA
        ),
    )
    assert {
        round(score)
        for score in collect_by_doc_id(score_toxicity(docs, model), "score").values()
    } == {label}


def test_scores_edge_case_rows_and_fit_is_independent_of_partitioning(spark, make_docs):
    texts, labels = make_synthetic_corpus(300)
    docs = make_docs(
        [*enumerate(texts), (300, None), (301, ""), (None, "nitwit"), (0, texts[0])]
    )
    labels_df = create_local_dataframe(
        spark,
        [
            *enumerate(labels),
            (0, labels[0]),
            (300, 0),
            (301, None),
            (None, 1),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(docs, labels_df)
    assert (
        fit_toxicity(docs.repartition(3), labels_df).weights.tolist()
        == model.weights.tolist()
    )
    edge_case_docs = make_docs(
        [
            (1, None),
            (2, ""),
            (3, "nitwit " * 300_000),
            (4, "nitwit"),
            (4, "nitwit"),
            (None, "Nitwit!"),
        ]
    )
    null_id_score, null_text_score, empty_score, long_score, *duplicate_scores = (
        row.score
        for row in score_toxicity(edge_case_docs, model).orderBy("doc_id").collect()
    )
    assert (
        null_text_score == empty_score < 0.3
        and long_score > 0.7
        and duplicate_scores == [null_id_score] * 2
        and null_id_score > 0.7
    )


def test_scores_are_one_half_for_empty_training_set(spark, make_docs):
    model = fit_toxicity(
        make_docs([]), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(make_docs([]), model).collect() == []
    assert collect_by_doc_id(
        score_toxicity(make_docs(["anything", None]), model), "score"
    ) == {0: 0.5, 1: 0.5}


def test_toxicity_scores_query_does_not_leak_held_out_labels(
    spark, sample_dir, sample_texts, tmp_path
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in sample_texts
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ held_out[row["doc_id"]]} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    actual = collect_by_doc_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    scores = collect_by_doc_id(queries.toxicity_scores(spark, str(tmp_path)), "score")
    assert actual == {
        doc_id: (held_out[doc_id], scores[doc_id], scores[doc_id] >= 0.7)
        for doc_id in sample_texts
    }
