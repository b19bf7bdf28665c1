"""Shared helpers for column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def indicator(condition: ColumnOrName) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(column(condition), 1).otherwise(0)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so downstream operators reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter pushed below it. Spark
    does not inline generator output, even when the generator yields a single row.
    """
    return F.explode(F.array(value))
