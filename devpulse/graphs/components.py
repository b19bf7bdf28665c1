"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Edges point from a ``high`` to a ``low`` node. Both steps rewire edges to lower nodes, preserving
connectivity without adding edges, until each component is a star centred on its minimum node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.joins import lookup_join
from devpulse.session import materialize_with_metrics


def _get_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    return lookup_join(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left"
    ).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's lower neighbours to its minimum neighbour."""
    should_rewire = F.col("low") != F.col("lowest")
    return lookup_join(edges, _get_min_neighbours(edges, "high"), ["high"]).select(
        F.when(should_rewire, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (should_rewire | F.col("moved")).alias("moved"),
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges as pairs with ``a`` < ``b``.

    Each component is labelled by its minimum node, which is itself omitted from the result.
    """
    edges = pairs.select(F.col("b").alias("high"), F.col("a").alias("low"))
    edges = edges.withColumn("moved", F.lit(True))
    while True:
        edges, metrics = materialize_with_metrics(edges, moved=F.count_if("moved"))
        if not metrics["moved"]:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        rewired_edges = _small_star(_large_star(edges))
        edges = rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
