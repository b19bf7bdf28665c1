"""Corpus table schemas and readers, plus helpers for the operators' intermediate tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.session import temporary_settings
from devpulse.sources.tables import source_path, repartition_for_parsing

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Tens of megabytes, assuming a few key columns per row.
MAX_BROADCAST_ROWS = 500_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned for operators that process text without shuffling first."""
    return repartition_for_parsing(
        read_corpus(spark, data_dir), source_path(data_dir, "documents")
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Null text becomes an empty string.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_cols
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` is ``fold`` (false if null)."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if its measured ``row_count`` is within the limit."""
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_ROWS else keys_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a step's shuffle files once its result is written.

    Otherwise they would fill executor disks until a later garbage collection.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {config_key: "true"})
