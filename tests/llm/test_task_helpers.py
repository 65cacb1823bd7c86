from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.llm.arrays import (
    count_rows,
    lexical_keys,
    rebatch_by_size,
    sort_order,
    sum_by_row,
)
from huddle.llm.parcels import ShardRouter, pack, unpack, unpack_all
from huddle.llm.words import (
    hash_whitespace_tokens,
    hash_normalized_words,
    hash_normalized_words_and_stems,
)
from tests.llm.plain import tokenize_on_whitespace

LONG_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@settings(deadline=None)
@given(
    LONG_LISTS, LONG_LISTS.map(sorted), st.lists(st.booleans()), st.lists(st.binary())
)
def test_pack_unpack_round_trips_columns(unsorted_values, sorted_values, flags, texts):
    int_columns = np.array(unsorted_values, np.int64), np.array(sorted_values, np.int64)
    payload = pack(np.array(flags, bool), pa.array(texts, pa.binary()), *int_columns)
    assert [column.tolist() for column in unpack(payload)] == [
        flags,
        texts,
        unsorted_values,
        sorted_values,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1)))
def test_pack_unpack_round_trips_int32_columns(values):
    columns = unpack(
        pack(np.array(values, np.int32), np.array(sorted(values), np.int32))
    )
    assert [(column.dtype, column.tolist()) for column in columns] == [
        (np.int32, values),
        (np.int32, sorted(values)),
    ]


def test_shard_router_preserves_order_and_limits_fan_out(spark, monkeypatch):
    monkeypatch.setattr("huddle.llm.parcels.FAN_OUT", 4)
    router = ShardRouter(50)
    values = np.arange(3_000)[::-1]
    partitioned = router.deal(values % 50, values, tag=7)
    assert len(partitioned) <= 4
    shuffled = (
        router.deliver(spark.createDataFrame(pa.table(partitioned)))
        .toArrow()
        .sort_by("shard")
    )
    assert shuffled.select(["shard", "tag"]).to_pylist() == [
        {"shard": shard, "tag": 7} for shard in range(50)
    ]
    assert unpack_all(shuffled["parcel"])[0].tolist() == sorted(
        values, key=lambda value: value % 50
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**40)] * 3), min_size=1)
)
def test_lexical_keys_preserve_lexicographic_order(rows):
    assert [rows[i] for i in sort_order(lexical_keys(*np.array(rows).T))] == sorted(
        rows
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 4)),
    st.sampled_from([1, 2**13, 2**14, 2**61]),
)
def test_counts_and_sums_rows_of_any_bit_width(rows, scale):
    table = np.array(rows, np.int64).reshape(-1, 4) * scale
    expected = sorted(Counter(map(tuple, table.tolist())).items())
    distinct, counts = count_rows(list(table.T))
    assert list(zip(zip(*distinct), counts)) == expected
    distinct, totals = sum_by_row(list(table.T), np.full(len(table), 2**30, np.int32))
    assert list(zip(zip(*distinct), totals)) == [
        (row, count * 2**30) for row, count in expected
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAb\0Éé \t\x0b\x1c\xa0", max_size=40)))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes = hash_whitespace_tokens(pa.array(["dropped", *texts], pa.string())[1:])
    expected = [tokenize_on_whitespace(text) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in expected]
    pairs = set(
        zip(hashes.values.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_normalization_ignores_unicode_case_and_punctuation():
    words = hash_normalized_words(
        pa.array(
            [
                "“GRÖSSE”—Été,\xa0ПРИВЕТ!! 42🙂",
                "größe été привет 42",
                "grosse ete привет 42",
            ]
        )
    )
    assert words.of(0).tolist() == words.of(1).tolist() != words.of(2).tolist()


def test_stemming_groups_by_prefix_and_skips_short_words():
    words, (stems_4, stems_6) = hash_normalized_words_and_stems(
        pa.array(["Walking", "", "a walk, WALKED", "of it"]), (4, 6)
    )
    assert stems_4.lengths.tolist() == [1, 0, 2, 0] and len(set(stems_4.values)) == 1
    assert stems_6.lengths.tolist() == [1, 0, 1, 0] and len(set(stems_6.values)) == 2
    assert not set(stems_4.values) & set(words.values)


def test_rebatching_is_independent_of_input_batch_size():
    rows = pa.record_batch(
        {"text": ["x" * size for size in (0, 50, 500, 3, 3, 3, 90, 0)]}
    )
    sizes = [
        [
            len(b)
            for b in rebatch_by_size(
                (rows[i : i + step] for i in range(0, 8, step)), 100
            )
        ]
        for step in (1, 3, 8)
    ]
    assert sizes == [[3, 4, 1]] * 3
