from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from huddle.llm import queries
from huddle.llm.components import connected_components
from huddle.llm.minhash import band_keys, signatures
from huddle.llm.near_duplicates import SimilarityConfig, near_duplicates
from huddle.llm.tables import salted_join
from huddle.llm.words import Hashes
from huddle.runtime import default_settings, create_local_dataframe
from tests.compare import assert_matches_sql
from tests.llm.plain import tokenize_on_whitespace, collect_by_doc_id, edited, prose


def brute_force_duplicate_groups(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_on_whitespace(text)
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in texts}


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    borderline_words = prose(rng, 44).split()
    texts += [" ".join(borderline_words[:size]) for size in (44, 34, 26)]
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    template = prose(rng, 120)
    passage = prose(rng, 80)
    long_text = prose(rng, 60_000)
    texts += (
        edit_chain
        + [edited(rng, template, rng.randint(1, 4)) for _ in range(80)]
        + [edit_chain[3]] * 100
    )
    texts += [f"{passage} {prose(rng, rng.randint(8, 60))}" for _ in range(80)] + [
        long_text,
        edited(rng, long_text, 1_000),
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("tile_shingles", "per_salt"), [(250_000, 2_000), (1_500, 3)])
def test_duplicate_groups_match_brute_force(
    make_docs, monkeypatch, tile_shingles, per_salt
):
    for name in ("_IDS_PER_SALT", "_TEXTS_PER_SALT"):
        monkeypatch.setattr(f"huddle.llm.near_duplicates.{name}", per_salt)
    texts = make_edge_case_corpus()
    rows = [*texts.items(), *list(texts.items())[::7], (None, "one two")]
    result_df = near_duplicates(
        make_docs(rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_duplicate_groups(texts)


def test_salted_join_spreads_skewed_key_across_partitions(spark, many_chunks):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id DIV 2) AS hub"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("hub").count(), ["hub"], per_salt=100
        )
        result_pdf = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
    assert joined_df.columns == ["hub", "doc_id", "count"]
    assert sorted(result_pdf["doc_id"]) == list(range(30_000))
    assert (
        result_pdf["count"] == result_pdf.groupby("hub")["hub"].transform("size")
    ).all()
    assert result_pdf["task"].value_counts().max() < 5_000


def test_near_duplicate_groups_query_keeps_first_document_per_group(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )


def test_empty_table_has_no_groups(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_minhash_jaccard_estimates_have_expected_mean_and_variance():
    shingles = np.random.default_rng(0).integers(0, 2**63, (2_000, 80)).view(np.uint64)
    shingle_sets = Hashes(
        np.hstack([shingles[:, :70], shingles[:, 10:]]).ravel(), np.arange(4_001) * 70
    )
    minhashes = signatures(shingle_sets, 128)
    estimates = (minhashes[:, ::2] == minhashes[:, 1::2]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.75, abs=0.004)
    assert estimates.var() < 1.1 * 0.75 * 0.25 / 128
    keys = band_keys(shingle_sets, 32, 4)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_small_graph_sends_only_contracted_edges_to_single_task(spark, monkeypatch):
    def contract_single_edge(batches):
        (batch,) = batches
        assert batch.to_pylist() == [{"high": 1, "low": 0}]
        yield batch.rename_columns(["node", "root"])

    monkeypatch.setattr("huddle.llm.components._contract_in_task", contract_single_edge)
    edges = [*((leaf % 2, leaf) for leaf in range(2, 20)), (18, 19)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 20)]


def test_finds_components_when_edges_exceed_per_task_limit(spark):
    path = random.Random(2).sample(range(100, 130), 30)
    edges = [*zip(path, path[1:]), *((60, leaf) for leaf in range(20)), (7, 7), (60, 3)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=5
    )
    assert sorted(components_df.collect()) == [
        (node, 0) for node in (*range(1, 20), 60)
    ] + [(node, 100) for node in range(101, 130)]
