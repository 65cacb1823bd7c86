"""Tests for line parsing and cleaning. The malformed lines in this file are synthetic."""

from __future__ import annotations

import random
from math import inf, nan

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from huddle.functions.text import parse_number, split_fields
from huddle.operators.cleaning import (
    classify_lines,
    clean_lines,
    k_values,
    parse_points,
)
from huddle.runtime import create_local_dataframe
from tests.compare import is_close, get_physical_plan, rows_of

EXPECTED_OUTCOMES = {
    "id,x,y,z": "not_numeric",
    "a,1.5,-2,3": "kept",
    "b,1e3,+1,.5,extra": "kept",
    ",1,2,3": "kept",
    "c,1, 1.5 ,3": "kept",
    "d,1,,3": "not_numeric",
    'e,"1",2,3': "not_numeric",
    "f,1.5d,0x1p3,5.": "kept",
    "g,1_000,2,3": "not_numeric",
    "h,NaN,Infinity,3": "kept_not_finite",
    "i,nan,inf,3": "not_numeric",
    "j,x": "short",
    "k,1,2,": "short",
    "l,1,2,,,,": "short",
    "m,1,2,,,,note": "not_numeric",
    " \t": "blank",
    "": "blank",
    None: "blank",
}


@pytest.fixture
def make_lines(spark):
    return lambda lines: create_local_dataframe(
        spark, [(line,) for line in lines], "line string"
    )


def test_parse_number_follows_jvm_syntax(make_lines):
    expected = {
        "5": 5.0,
        "5.": 5.0,
        "-.5": -0.5,
        "\x01 1E3\t": 1e3,
        "0.1f": 0.1,
        "0x1.8p3D": 12.0,
        "1e999": inf,
    }
    expected |= {"-NaN": nan, "+Infinity": inf}
    invalid_tokens = [
        "",
        " ",
        ".",
        "1e",
        "nan",
        "NAN",
        "inf",
        "-INF",
        "infinity",
        "NaNd",
        "0x1F",
        "1_000",
    ]
    invalid_tokens += ["٣", "1\N{EM SPACE}"]
    parsed = dict(
        rows_of(
            make_lines([*expected, *invalid_tokens]).select(
                "line", parse_number(F.col("line")).alias("value")
            )
        )
    )
    assert is_close([parsed[token] for token in expected], list(expected.values()))
    assert [token for token in invalid_tokens if parsed[token] is not None] == []


def test_parse_number_matches_jvm_on_random_tokens(spark, make_lines):
    def parse_with_jvm(token: str) -> float | None:
        try:
            return spark._jvm.java.lang.Double.parseDouble(token)
        except NumberFormatException:
            return None

    fragments = [
        *"0011779..+-eEpfdDn_ \t",
        "0x",
        "0X1",
        "NaN",
        "nan",
        "Infinity",
        "inf",
        "e3",
        "p-2",
    ]
    rng = random.Random(8)
    tokens = {"".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(800)}
    for token, value in rows_of(
        make_lines(tokens).select("line", parse_number(F.col("line")))
    ):
        assert is_close(value, parse_with_jvm(token)), repr(token)


@pytest.mark.parametrize("separator", [",", "|", "\t", ".", " "])
def test_split_fields_drops_only_trailing_empty_fields(make_lines, separator):
    cases = {
        "": [],
        ",,": [],
        ",a": ["", "a"],
        "a,,b,,": ["a", "", "b"],
        '"a,b"': ['"a', 'b"'],
    }
    lines_df = make_lines([line.replace(",", separator) for line in cases])
    assert rows_of(lines_df.select(split_fields(F.col("line"), separator))) == [
        (fields,) for fields in cases.values()
    ]


def test_classify_lines_assigns_expected_outcomes(make_lines):
    assert (
        dict(
            rows_of(
                classify_lines(make_lines(EXPECTED_OUTCOMES)).select("line", "outcome")
            )
        )
        == EXPECTED_OUTCOMES
    )


def test_clean_lines_preserves_number_formatting(make_lines):
    finite_lines = ["1.5,-2,3", "1e3,+1,.5", "1,2,3", "1, 1.5 ,3", "1.5d,0x1p3,5."]
    lines_df = make_lines(EXPECTED_OUTCOMES)
    assert [row.cleaned for row in clean_lines(lines_df).collect()] == [
        *finite_lines,
        "NaN,Infinity,3",
    ]
    assert [
        row.cleaned for row in clean_lines(lines_df, finite_only=True).collect()
    ] == finite_lines


def test_clean_lines_applies_and_validates_positions_and_separator(make_lines):
    cleaned_df = clean_lines(
        make_lines(["1;x;2", "1,x,2", "x;1;2"]), positions=(2, 0), separator=";"
    )
    assert rows_of(cleaned_df.select("cleaned", "features")) == [("2,1", [2.0, 1.0])]
    with pytest.raises(ValueError, match="one character"):
        clean_lines(cleaned_df, separator="::")
    with pytest.raises(ValueError, match="positions"):
        clean_lines(cleaned_df, positions=())


def test_parse_points_assigns_first_matching_status(make_lines):
    cases = {
        "1,2,,": ("ok", 2),
        ",": ("empty", 0),
        "1,x,3": ("not_numeric", 3),
        "NaN": ("wrong_width", 1),
    }
    cases |= {"1,1e999": ("not_finite", 2), "1,2, ": ("not_numeric", 3)}
    parsed_df = parse_points(make_lines(cases), width=2)
    assert rows_of(parsed_df.select("status", "width")) == list(cases.values())
    assert [row.features for row in parsed_df.collect()] == [[1.0, 2.0]] + [None] * 5


def test_parse_points_handles_high_dimensional_input(make_lines):
    parsed_df = parse_points(
        make_lines(["1," * 40, "1," * 39 + "x", "1," * 41]), width=40
    )
    assert rows_of(parsed_df.select("status", "features")) == [
        ("ok", [1.0] * 40),
        ("not_numeric", None),
        ("wrong_width", None),
    ]


def test_k_values_are_trimmed_deduplicated_and_validated(make_lines):
    assert k_values(
        make_lines(["2", "", " 1", "2 ", "0", "-3", "4.0", "x", "-99999999999"])
    ) == [1, 2]
    with pytest.raises(ValueError, match="or more"):
        k_values(make_lines(["2", "99999999999"]))
    with pytest.raises(ValueError, match="no cluster count"):
        k_values(make_lines(["", "x"]))


def test_filter_does_not_duplicate_parse_expressions(spark, sample_dir):
    plan = get_physical_plan(
        clean_lines(spark.read.parquet(f"{sample_dir}/raw_lines.parquet")).select(
            "cleaned"
        )
    )
    assert (
        plan.count("try_cast") == 3
        and "Exchange" not in plan
        and "struct<line:string>" in plan
    )
