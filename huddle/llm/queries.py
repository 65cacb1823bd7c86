"""Predefined jobs that run on a directory of Parquet tables with production settings.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``,
``text``) and ``embeddings`` (``vec_id``, ``embedding``). A ``*_SQL`` constant after a job is its DuckDB equivalent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.decontamination import find_contamination, split_last_sentence
from huddle.llm.language_model import fit_language_model
from huddle.llm.near_duplicates import near_duplicates
from huddle.llm.pieces import encode_pieces
from huddle.llm.pii import find_pii, fit_pii
from huddle.llm.pii_candidates import STRICT_PATTERNS
from huddle.llm.pii_examples import generate_synthetic_examples
from huddle.llm.repeats import remove_repeats
from huddle.llm.secret_scan import FORMATS, find_secrets
from huddle.llm.spans import count_spans, format_spans
from huddle.llm.tables import select_texts
from huddle.llm.token_counts import count_tokens
from huddle.llm.top_k import quantize, top_k_inner_products
from huddle.llm.toxicity import fit_toxicity, score_toxicity
from huddle.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have Jaccard similarity >= 0.75, and flag each group's first as kept."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * common >= 75 * (x.n + y.n - common)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels to evaluate the classifier."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of those in a known format."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, F.filter("spans", lambda s: s["kind"].isin(*FORMATS)), FORMATS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for every document, with the leaked item ids and maximum overlap scores."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_contamination(
        docs, split_last_sentence(read_table(spark, data_dir, "benchmark"))
    )
    metrics = ["score", "question_overlap", "answer_overlap"]
    item_ids_agg = F.sort_array(F.collect_list("item_id")).alias("item_ids")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids_agg, *(F.max(name).alias(name) for name in metrics)
    )
    item_ids = F.coalesce("item_ids", F.array())
    summary_cols = (F.size(item_ids) > 0).alias("contaminated"), F.size(item_ids).cast(
        "long"
    ).alias("n_items")
    report = (
        docs.select("doc_id").join(leaks_by_doc, "doc_id", "left").fillna(0.0, metrics)
    )
    return report.select("doc_id", *summary_cols, item_ids.alias("item_ids"), *metrics)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, and report each document's removal counts and a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, holding out a seventh from training."""
    is_held_out = _in_fold(2, of=7)
    model = fit_language_model(read_table(spark, data_dir, "documents"), ~is_held_out)
    return model.score().select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tries.words.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbors of every hundredth embedding by inner product, quantizing to steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id,
             coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
QUALIFY rank <= 10
"""


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of those in a strict format."""
    detections = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_pii(generate_synthetic_examples(spark)),
    )
    return _build_span_report(detections, F.col("strict_spans"), STRICT_PATTERNS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in every document, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), WORD_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check whether they decode to the original text."""
    return encode_with_round_trip_check(read_table(spark, data_dir, "documents"))


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``, which is true if decoding reproduces the text."""
    encoded = encode_pieces(select_texts(docs), PIECE_MODEL, verify=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    counts = (count_spans(base_spans, kind).alias(f"n_{kind}") for kind in kinds)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
