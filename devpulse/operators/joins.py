"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.session import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

# Target fraction of all rows per salt bucket, which sets the number of buckets for each key. Fewer
# than 4,096 keys can have more than one bucket.
SALT_SHARE = 1 / 4096


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the table if its runtime size allows, and otherwise splits
    skewed partitions across tasks. Skew handling requires both sides to come directly from a
    shuffle, which is not the case for a table just aggregated by the same keys. Packing the join
    keys into a struct forces a separate shuffle of the table.
    """
    join_key = F.struct(*keys)
    table = table.withColumn("lookup_key", join_key).drop(*keys)
    return (
        rows.withColumn("lookup_key", join_key)
        .join(table, "lookup_key", how)
        .drop("lookup_key")
    )


def uncompressed_bytes() -> Column:
    """Return an aggregate that estimates the in-memory size of all rows from their JSON size."""
    return coalesce_zero(F.sum(F.octet_length(F.to_json(F.struct("*")))))


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, for many distinct ``rows`` with a known key distribution.

    The table's ``weight`` column must be proportional to each key's row count, and is dropped. A
    small table is broadcast to avoid shuffling ``rows``; otherwise hot keys are salted. Pass
    ``size`` in bytes if the table has already been materialized and measured.
    The table may have multiple rows per key, provided they have the same weight.
    """
    if size is None:
        table, metrics = materialize_with_metrics(table, size=uncompressed_bytes())
        size = metrics["size"]
    if size <= MAX_BROADCAST_BYTES:
        return lookup_join(rows, F.broadcast(table.drop(weight)), keys, how)

    key_fraction = F.col(weight) / table.agg(F.sum(weight)).first()[0]
    table = table.withColumn("salts", F.ceil(key_fraction / SALT_SHARE)).drop(weight)
    hot_keys = F.broadcast(
        table.where(F.col("salts") > 1).select(*keys, "salts").distinct()
    )
    salt = coalesce_zero(F.pmod(F.xxhash64(*rows.columns), "salts")).alias("salt")
    salted = lookup_join(rows, hot_keys, keys, "left").select(*rows.columns, salt)
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return lookup_join(salted, replicated, [*keys, "salt"], how).drop("salt", "salts")
