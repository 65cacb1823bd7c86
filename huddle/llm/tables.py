"""DataFrame helpers for document tables and for intermediate tables in the shared scratch directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.runtime import broadcast_keys, default_settings, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_SALTED_KEYS = 100_000


def sanitized_text() -> Column:
    """Return the ``text`` column, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitized_text())


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Deduplicate an (id, value) DataFrame, keeping the maximum value per id and dropping null ids.

    The values are shuffled only if there are duplicate ids.
    """
    id_col, value_col = rows.columns
    non_null = rows.filter(F.col(id_col).isNotNull())
    if non_null.groupBy(id_col).count().filter("count > 1").count() == 0:
        return non_null
    return non_null.groupBy(id_col).agg(F.max(value_col).alias(value_col))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to Parquet in the shared scratch directory, so it survives executor loss.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large temporary table like ``stored``, and delete its directory after the ``with`` block."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    yield _materialize_to_parquet(rows, path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, counting the ids first so a small set can be broadcast to avoid shuffling the texts."""
    keys = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(
        broadcast_keys(keys, keys.count()), docs["doc_id"] == keys["doc_id"], how
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], per_salt: int
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to mitigate skew.

    ``lookup`` must have one row per key, with the key's frequency in a ``count`` column. A hot key's rows are hashed
    by ``doc_id`` into salt buckets of about ``per_salt`` rows, and its lookup row is replicated to each bucket. Only
    the most frequent keys are salted, which bounds the size of the broadcast key list. A key beyond that limit
    accounts for at most 1/100,000 of the rows.
    """
    skewed_keys = lookup.filter(F.col("count") > per_salt).select(
        *join_keys, F.ceil(F.col("count") / per_salt).alias("_salts")
    )
    top_keys = skewed_keys.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS).toArrow()
    if not len(top_keys):
        return rows.join(lookup, join_keys)
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(top_keys, skewed_keys.schema)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id"), n_salts)
    )
    replicated_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"]).drop(
        "_salt", "_salts"
    )


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed to hold ``total``, with a minimum of 1."""
    return max(1, -(-(total or 0) // partition_size))
