"""Weighted PageRank for an undirected graph.

Up to a scale factor, the scores solve ``rank = 1 + damping * inflow``, where each node distributes
its rank in proportion to its edge weights. Because edges are symmetric, Chebyshev acceleration
(Golub and Varga, 1961) applies and needs about a third as many steps as power iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.operators.joins import lookup_join
from devpulse.session import materialize_with_metrics

# A higher value means fewer checkpoint writes but a longer query plan.
_ITERATIONS_PER_CHECKPOINT = 4

_STATE_COLUMNS = ("degree", "rank", "earlier", "stride")


def _incoming_rank_aggregates(damping: float) -> list[Column]:
    """Build aggregates over a node's incoming edges. Its self-loop carries its state forward."""
    inflow = F.sum(F.col("rank") * F.col("weight") / F.col("degree"))
    is_self_loop = F.col("node") == F.col("target")
    node_state = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name) for name in _STATE_COLUMNS
    ]
    return [(1 + damping * inflow).alias("result"), *node_state]


def _chebyshev_update(damping: float) -> list[Column]:
    """Extrapolate an iteration's ``result`` by the Chebyshev relaxation factor, ``stride``.

    The factor is a column rather than a literal so all iterations reuse the same generated code.
    """
    result, rank, prev_rank, omega = map(F.col, ("result", "rank", "earlier", "stride"))
    next_omega = 1 / (1 - damping**2 * F.when(omega == 1, 2).otherwise(omega) / 4)
    return [
        F.col("target").alias("node"),
        F.col("degree"),
        (prev_rank + omega * (result - prev_rank)).alias("rank"),
        rank.alias("earlier"),
        next_omega.alias("stride"),
        result,
        F.abs(result - rank).alias("residual"),
    ]


def compute_pagerank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the ``rank`` of each linked ``node``, scaled so an isolated node would have rank 1.

    ``links`` must contain every edge in both directions. After normalizing to any sum, the ranks
    have a relative error within ``tolerance``: if no residual exceeds ``a + b * degree``, then
    each rank's error is at most ``a * rank + b * degree * damping / (1 - damping)``.
    """
    links = links.select(F.col("source").alias("node"), "target", "weight")
    degrees, graph_metrics = materialize_with_metrics(
        links.groupBy("node").agg(F.sum("weight").alias("degree")),
        mean_degree=F.avg("degree"),
    )
    links = links.union(degrees.select("node", "node", F.lit(0)))
    relative_degree = F.col("degree") / (graph_metrics["mean_degree"] or 1)
    expected_inflow = relative_degree * damping / (1 - damping)
    ranks = degrees.withColumns(
        {
            "rank": 1 + expected_inflow,
            "earlier": 1 + expected_inflow,
            "stride": F.lit(1.0),
        }
    )
    max_residual = F.max(F.col("residual") / (1 + relative_degree))
    error_bound = max_residual * (
        1 + F.max(expected_inflow / F.greatest("result", F.lit(1.0)))
    )
    agg_exprs = _incoming_rank_aggregates(damping)
    update_exprs = _chebyshev_update(damping)
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            ranks = (
                lookup_join(links, ranks, ["node"]).groupBy("target").agg(*agg_exprs)
            )
            ranks = ranks.select(*update_exprs)
        ranks, metrics = materialize_with_metrics(ranks, error=error_bound)
        # A rank and the normalizing sum may have errors in opposite directions.
        if (metrics["error"] or 0) <= tolerance / (2 + 2 * tolerance):
            return ranks.select("node", F.col("result").alias("rank"))
