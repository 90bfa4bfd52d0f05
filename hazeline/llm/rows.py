"""Selection, join and sampling helpers for document tables, whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small, repartition_if_small


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning small inputs with fewer files than cores."""
    projected = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    has_enough_files = (
        len(docs.inputFiles()) >= docs.sparkSession.sparkContext.defaultParallelism
    )
    return projected if has_enough_files else repartition_if_small(projected)


def content_key() -> Column:
    """Build a non-null join key from a row's id and text hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def _join_on_content_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys = broadcast_if_small(
        materialize(keys_df.select("content").distinct())
    )
    return docs.join(distinct_keys, content_key() == distinct_keys["content"], how)


def semi_join_on_content(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose :func:`content_key` is in the ``content`` column of ``keys_df``."""
    return _join_on_content_key(docs, keys_df, "left_semi")


def anti_join_on_content(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose :func:`content_key` is not in the ``content`` column of ``keys_df``."""
    return _join_on_content_key(docs, keys_df, "left_anti")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. An id with
    both labels resolves to 1, and an id with several texts keeps the lexicographically smallest.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col("label").try_cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(materialize(sampled_labels)), "doc_id"
    )
    sample = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").cast("string").alias("text")
    )
    return materialize(sample)
