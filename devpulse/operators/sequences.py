"""Per-key time series operators: lag, as-of join and validity periods.

A window partitioned only by key sorts all of a key's rows in one task. These operators work within
short time buckets (``span``) first, and then process only the boundary rows across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import indicator
from devpulse.functions.dates import epoch_hour


def _window_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows, so they share a window partition, and ``span`` otherwise."""
    return F.when(~is_boundary, F.col("span"))


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, the value of ``value_col`` in the preceding row for the same key.

    ``order`` must be unique within a key and start with a non-null timestamp.
    """
    bucket_window = Window.partitionBy(key, "span").orderBy(*order)
    flagged = df.withColumn("span", epoch_hour(order[0])).withColumns(
        {
            "previous": F.lag(value_col).over(bucket_window),
            "is_first": F.lag(order[0]).over(bucket_window).isNull(),
            "is_last": F.lead(order[0]).over(bucket_window).isNull(),
        }
    )
    is_first = F.col("is_first")
    boundary_window = Window.partitionBy(
        key, _window_partition_key(is_first | F.col("is_last"))
    ).orderBy(*order)
    previous = F.when(is_first, F.lag(value_col).over(boundary_window)).otherwise(
        F.col("previous")
    )
    return flagged.select(*df.columns, previous.alias("previous"))


def with_state_as_of(
    df: DataFrame, history: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``state``, the key's latest ``history`` row at or before each row's timestamp.

    ``order`` sorts the history and must start with a non-null timestamp also present in ``df``. The
    state is null before a key's history begins. This as-of join uses a union and a window to avoid
    pairing rows with their history. One seed row per time bucket carries earlier state forward.
    """
    time_col = order[0]
    value_cols = [name for name in history.columns if name not in (key, *order)]
    states = history.groupBy(key, time_col).agg(
        F.max(F.struct(*order, *value_cols)).alias("state")
    )
    probe_rows = df.select(key, time_col, F.struct(*df.columns).alias("row"))
    events = states.unionByName(probe_rows, allowMissingColumns=True)
    events = events.withColumn("span", epoch_hour(time_col))

    latest_state = F.max("state")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        events.groupBy(key, "span")
        .agg(latest_state.alias("state"), F.count("row").alias("asked"))
        .withColumn("state", latest_state.over(preceding_window))
        .where(F.col("asked") > 0)
    )
    bucket_window = Window.partitionBy(key, "span").orderBy(F.asc_nulls_first(time_col))
    return (
        events.unionByName(seed_rows.drop("asked"), allowMissingColumns=True)
        .withColumn("state", latest_state.over(bucket_window))
        .where(F.isnotnull("row"))
        .select("row.*", "state")
    )


def _merge_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge adjacent equal-state periods per key and span, closing open ones at the next start.

    The last row of each run represents the merged period, so a task buffers nothing beyond one sort.
    """
    window = Window.partitionBy(key, "span").orderBy("valid_from")
    extends_previous = F.lag("state").over(window).eqNullSafe(F.col("state"))
    extends_previous &= F.lag("valid_to").over(window).isNull()
    # A snapshot with a null timestamp counts towards its period but does not set its start time.
    has_start = extends_previous & F.lag("valid_from").over(window).isNotNull()
    merges_with_next = F.lead("state").over(window).eqNullSafe(
        F.col("state")
    ) & F.isnull("valid_to")
    flagged = periods.withColumns(
        {
            "start": F.when(~has_start, F.col("valid_from")),
            "is_last": ~merges_with_next,
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            "seen": F.sum("sightings").over(window),
        }
    ).withColumn("start", F.max("start").over(window))
    return flagged.where("is_last").select(
        key,
        "span",
        F.row_number().over(window).alias("number"),
        "state",
        F.col("start").alias("valid_from"),
        "valid_to",
        (F.col("seen") - F.lag("seen", default=0).over(window)).alias("sightings"),
    )


def build_validity_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    by_hour: bool = True,
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and period of unchanged ``value_cols``.

    ``df`` must be unique by key and timestamp. Returns the key, ``valid_from``, ``valid_to`` (null
    for the current period), the value columns, and ``sightings`` (the period's snapshot count).

    Disable ``by_hour`` if there are no hot keys. Each key's history is then a single time bucket,
    which needs no shuffle if ``df`` is already partitioned by the key.
    """
    snapshots = df.select(
        key,
        (epoch_hour(time_col) if by_hour else F.lit(0)).alias("span"),
        F.struct(*value_cols).alias("state"),
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).alias("sightings"),
    )
    periods = _merge_periods(snapshots, key)
    if by_hour:
        is_boundary = (F.col("number") == 1) | F.isnull("valid_to")
        periods = _merge_periods(
            periods.withColumn("span", _window_partition_key(is_boundary)), key
        )
    return periods.select(key, "valid_from", "valid_to", "state.*", "sightings")
