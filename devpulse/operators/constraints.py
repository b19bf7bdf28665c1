"""Data quality checks that fail a load before invalid data is published."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a table is missing a required column or violates its key constraint."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.isnull(key))


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintViolation``, with an example, if ``key`` has nulls or duplicates."""
    violation = find_key_violations(df, key).orderBy(F.desc("row_count")).first()
    if violation:
        message = f"{violation['row_count']} rows have {key} = {violation[key]!r}"
        raise ConstraintViolation(f"{message}, but it must be unique and not null")


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ConstraintViolation`` if a required column is missing. Names are case-sensitive."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ConstraintViolation(f"Required columns are missing: {missing}")
