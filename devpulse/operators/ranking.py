"""Compute ranks, medians and sequential IDs without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, coalesce_zero
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, unit: float = 1
) -> DataFrame:
    """Compute cumulative counts per group and value. ``unit`` is the approximate value spacing.

    Returns the group columns, the value, ``tied`` (rows with that value), ``at_most`` (rows with
    that or a smaller value) and ``total`` (rows with a non-null value). Nulls are counted only in
    the ``tied`` column of their own result row.

    Rows are first counted per value. Running totals are then computed within each bucket of
    adjacent values, and separately across bucket totals. Values are bucketed by the floor of their
    square root, so for 32-bit values both windows stay under 100,000 rows per partition.
    """
    bucket = F.floor(
        F.signum(value_col) * F.sqrt(F.abs(F.col(value_col).cast("double")) / unit)
    )
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("tied"))
    counts = counts.withColumn("bucket", bucket)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col("tied")).otherwise(0))

    bucket_size = F.col("size")
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        counts.groupBy(*group_cols, "bucket")
        .agg(non_null_count.alias("size"))
        .select(
            *group_cols,
            "bucket",
            (
                F.sum(bucket_size).over(group_window.orderBy("bucket")) - bucket_size
            ).alias("before"),
            F.sum(bucket_size).over(group_window).alias("total"),
        )
    )
    running_count = non_null_count.over(
        Window.partitionBy(*group_cols, "bucket").orderBy(value_col)
    )
    return lookup_join(
        counts.withColumn("within", running_count), buckets, [*group_cols, "bucket"]
    ).select(
        *group_cols,
        value_col,
        "tied",
        (F.col("before") + F.col("within")).alias("at_most"),
        "total",
    )


def descending_rank(value_col: str) -> Column:
    """Return the 1-based descending rank from cumulative counts, or null for a null value."""
    return F.when(F.isnotnull(value_col), F.col("total") - F.col("at_most") + 1)


def median(value_col: str) -> Column:
    """Aggregate cumulative counts to the exact median, averaging the middle two for even counts."""
    cumulative_count = F.col("at_most")
    total = F.col("total")
    lower = F.min(F.when(2 * cumulative_count >= total, F.col(value_col)))
    upper = F.min(F.when(2 * cumulative_count > total, F.col(value_col)))
    return (lower.cast("double") + upper) / 2


def with_sequential_ids(
    df: DataFrame, order: Sequence[ColumnOrName], last_id: Column
) -> DataFrame:
    """Add a gapless sequential ``id``, starting after ``last_id`` and following ``order``.

    Rows are range-partitioned and each partition is numbered by its own task. They are materialized
    so that a task retry cannot produce partitions that differ from those used for the offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"range": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("range").agg(
        F.count("*").alias("size"), F.max("slot").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - F.col("last")
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = F.broadcast(partition_stats.select("range", offset.alias("offset")))
    sequential_id = last_id + F.col("offset") + F.col("slot")
    return partitioned.join(offsets, "range").select(
        *df.columns, sequential_id.alias("id")
    )


def get_max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` in ``df`` as a scalar subquery, defaulting to 0."""
    return df.agg(coalesce_zero(F.max("id"))).scalar()
