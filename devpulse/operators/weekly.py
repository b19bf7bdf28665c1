"""Running totals as of the end of each week.

Forward-filling every key's state would multiply the row count by the number of weeks. Instead,
each state emits a positive delta when it starts and a negative delta when it ends, and only the
weekly totals are forward-filled. Each window partition holds at most one row per week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_state_deltas(
    states: DataFrame, key: str, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert one state per ``key`` and ``week_start`` into signed deltas to its group's totals."""
    end_week = F.lead("week_start").over(Window.partitionBy(key).orderBy("week_start"))
    events = states.select(
        *group_cols, *measures, F.array("week_start", end_week).alias("weeks")
    )
    events = events.select("*", F.posexplode("weeks").alias("is_end", "week_start"))
    sign = 1 - 2 * F.col("is_end")
    deltas = [(sign * F.col(name).cast("bigint")).alias(name) for name in measures]
    return events.where(F.isnotnull("week_start")).select(
        *group_cols, "week_start", *deltas
    )


def running_weekly_totals(
    deltas: DataFrame,
    weeks: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return running totals per group and listed week, starting at the group's first delta.

    The ``week_start`` column of ``weeks`` must include every week that has a delta. Each measure
    is returned as a running total, with that week's delta in ``<measure>_change``.
    """
    calendar = weeks.agg(F.sort_array(F.collect_set("week_start"))).scalar()
    weekly_deltas = deltas.groupBy(*group_cols, F.col("week_start").alias("since")).agg(
        *(F.sum(name).alias(f"{name}_change") for name in measures)
    )
    window = Window.partitionBy(*group_cols).orderBy("since")
    totals = weekly_deltas.select(
        "*",
        F.lead("since").over(window).alias("until"),
        *(F.sum(f"{name}_change").over(window).alias(name) for name in measures),
    ).withColumn("calendar", calendar)

    # Forward-fill each total up to, but excluding, the week of the group's next delta.
    start = F.array_position("calendar", F.col("since"))
    stop = F.coalesce(
        F.array_position("calendar", F.col("until")), F.size("calendar") + 1
    )
    filled = totals.withColumn(
        "week_start", F.explode(F.slice("calendar", start, stop - start))
    )
    has_delta = F.col("week_start") == F.col("since")
    return filled.select(
        *group_cols,
        "week_start",
        *measures,
        *(
            F.when(has_delta, F.col(f"{name}_change"))
            .otherwise(0)
            .alias(f"{name}_change")
            for name in measures
        ),
    )
