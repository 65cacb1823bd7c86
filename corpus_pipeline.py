"""Pipeline that converts raw documents into token ids for training.

Filters out toxic, near-duplicate and benchmark-contaminated documents, redacts secrets, and tokenizes the result.
Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.decontamination import find_contamination, split_last_sentence
from huddle.llm.near_duplicates import near_duplicates
from huddle.llm.queries import TOXICITY_THRESHOLD, encode_with_round_trip_check
from huddle.llm.secret_scan import redact_secrets
from huddle.llm.tables import stored, exclude_ids
from huddle.llm.toxicity import fit_toxicity, score_toxicity
from huddle.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop documents scoring at or above the threshold."""
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )
    return exclude_ids(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return exclude_ids(docs, near_duplicates(docs).filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return exclude_ids(
        docs,
        find_contamination(
            docs, split_last_sentence(read_table(spark, sf_dir, "benchmark"))
        ),
    )


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with its type name and adjust ``n_chars`` by the change in length. No rows are dropped."""
    length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_secrets(docs.withColumn("n_chars", F.col("n_chars") - length))
    return redacted.withColumn("n_chars", F.col("n_chars") + length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_out_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Documents are filtered by id, so rows with the same id are kept or dropped together, and rows with a null id are
    kept. Null and empty texts are never treated as duplicates and produce no token ids.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
