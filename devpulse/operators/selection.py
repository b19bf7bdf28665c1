"""Deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName
from devpulse.operators.skew import split_hot_keys


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(*keys, "chosen.*")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``, with nulls sorting first.

    Uses an aggregation rather than a window: partial aggregation runs before the shuffle, so a
    hot key shuffles only one row per task. All columns of ``rows`` go through the aggregation, so
    select only the required ones first.
    """
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key by ``order``. See ``latest_per_key`` for details."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based row number in ``place``.

    For a count up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def deduplicate_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return distinct rows, evenly range-partitioned and sorted by ``order``.

    Duplicates land in the same partition, so one shuffle covers both deduplication and sorting.
    ``order`` should end with an ID column. Rows with hot IDs are deduplicated before that shuffle.
    """
    hot_rows, other_rows = split_hot_keys(rows, order[-1])
    partitioned = other_rows.unionByName(hot_rows.distinct()).repartitionByRange(*order)
    other_cols = [name for name in rows.columns if name not in order]
    dedup_window = Window.partitionBy(*order, *other_cols).orderBy(*order)
    flagged = partitioned.withColumn(
        "is_repeat", F.lag(F.lit(True), default=False).over(dedup_window)
    )
    return flagged.where(~F.col("is_repeat")).drop("is_repeat")


def top_n(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based ``place`` assigned after the limit."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
