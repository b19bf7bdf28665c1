"""Chain resolution by pointer jumping, in O(log n) iterations for a chain of length n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.session import materialize_with_metrics


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path starting at its endpoint, doubling its reach."""
    next_paths = paths.select(
        F.col("node").alias("end"), F.struct("end", "hops", "is_open").alias("onward")
    )
    extended_paths = (
        paths.where("is_open")
        .join(next_paths, "end", "left")
        .select(
            "node",
            "next",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("hops") + coalesce_zero("onward.hops")).alias("hops"),
            F.col("onward.is_open").eqNullSafe(True).alias("is_open"),
        )
    )
    return paths.where(~F.col("is_open")).unionByName(extended_paths)


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``next`` from each unique ``node``, adding the chain's ``end`` and the ``hops`` to it.

    A chain ends at a name absent from ``node``. Both columns are null if it enters a cycle.
    """
    open_count = F.count_if("is_open")
    initial_state = {
        "end": F.col("next"),
        "hops": F.lit(1).cast("bigint"),
        "is_open": F.lit(True),
    }
    paths, metrics = materialize_with_metrics(
        pointers.withColumns(initial_state), open=open_count
    )
    prev_open_count = None
    # Each jump resolves at least one path until only those that lead into cycles remain.
    while metrics["open"] not in (0, prev_open_count):
        prev_open_count = metrics["open"]
        paths, metrics = materialize_with_metrics(_pointer_jump(paths), open=open_count)
    resolved_cols = [
        F.when(~F.col("is_open"), F.col(name)).alias(name) for name in ("end", "hops")
    ]
    return paths.select("node", "next", *resolved_cols)
