"""Merge source rows into a target table. The key must be unique and non-null on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in the target, as ``ON CONFLICT DO NOTHING`` would insert."""
    return source.join(target.select(key), key, "left_anti")


def upsert_preserving_ids(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert source rows that have no ``id``. Existing keys keep their id; new keys get null."""
    values = F.struct(*(name for name in target.columns if name not in (key, "id")))
    joined = target.select(key, "id", values.alias("old")).join(
        source.select(key, values.alias("new")), key, "full"
    )
    return joined.withColumn("merged", F.coalesce("new", "old")).select(
        key, "id", "merged.*"
    )


def upsert_with_actions(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert and add an ``action`` column: 'inserted', 'updated', 'unchanged' or 'kept'."""
    values = F.struct(*(name for name in target.columns if name != key))
    joined = target.select(key, values.alias("old")).join(
        source.select(key, values.alias("new")), key, "full"
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        key, F.coalesce(new, old).alias("merged"), action.alias("action")
    )
    return merged.select(key, "merged.*", "action")
