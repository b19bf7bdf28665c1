"""Functions for short, per-document arrays. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, column, coalesce_zero


def array_sum(values: ColumnOrName) -> Column:
    """Sum an integer array, treating null elements and a null array as 0."""
    zero = F.lit(0).cast("bigint")
    return coalesce_zero(
        F.aggregate(values, zero, lambda acc, x: acc + coalesce_zero(x))
    )


def sorted_median(values: ColumnOrName) -> Column:
    """Return a sorted array's median, averaging the middle two for even sizes; null if empty."""
    size = F.array_size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower + upper) / 2


def sum_by_key(entries: ColumnOrName, key_field: str, value_field: str) -> Column:
    """Group an array of key-value structs by ``key_field`` and sum ``value_field``."""
    entries = column(entries)
    keys = F.array_distinct(entries[key_field])

    def sum_for_key(key: Column) -> Column:
        values = F.filter(entries, lambda entry: entry[key_field] == key)[value_field]
        return F.struct(key.alias(key_field), array_sum(values).alias(value_field))

    return F.when(F.size(keys) == F.size(entries), entries).otherwise(
        F.transform(keys, sum_for_key)
    )
