from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from huddle.llm import queries
from huddle.llm.top_k import quantize, top_k_inner_products
from huddle.runtime import create_local_dataframe
from tests.compare import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_ids: list[int], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "largest, block_values",
    [(3, 1 << 20), (1_000, 1 << 20), (1_000, 900), (2**28, 20_000)],
)
def test_top_k_matches_brute_force(spark, largest, block_values):
    rng = random.Random(largest)
    vectors = {
        i: [rng.randint(-largest, largest) // (1 + d % 7) for d in range(21)]
        for i in range(-300, 900)
    }
    vectors |= {i: vectors[0] for i in range(900, 1_500)} | {
        20: [0] * 21,
        40: [],
        60: [largest, -largest],
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (2_000, None),
        (2_020, [1, None]),
        (None, [largest] * 21),
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": F.lit("mine"), "row": F.lit("mine")}
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, block_values=block_values
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        [i for i in vectors if i % 20 == 0], vectors, 7
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [1, 2]), (2, [-3, 0])], VECTORS_SCHEMA
    )
    empty_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, 10, skip_own_id=False
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, 5), (1, 2, 2, -3)]
    assert (
        top_k_inner_products(vectors_df, empty_df, 10).collect()
        == top_k_inner_products(empty_df, vectors_df, 10).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA
    )
    with pytest.raises(PythonException, match="too large"):
        top_k_inner_products(vectors_df, vectors_df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([],),
    ]
    actual = (
        create_local_dataframe(spark, rows, "v array<double>")
        .select(quantize(F.col("v"), 1024))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], None, None, None, None, []]


def test_nearest_embeddings_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries.NEAREST_EMBEDDINGS_SQL,
        data_dir,
    )
