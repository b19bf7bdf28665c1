"""Community detection by modularity (Newman, 2004): internal weight above that expected by chance.

The algorithm alternates two steps, each applied to all nodes in parallel: merge communities into
a larger neighbour, then reassign individual nodes to the community with the best modularity gain.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.operators.joins import salted_lookup_join, lookup_join, uncompressed_bytes
from devpulse.session import materialize_with_metrics


def _compute_community_volumes(
    members: DataFrame, key_col: str, name: str
) -> DataFrame:
    return members.groupBy(F.col("community").alias(key_col)).agg(
        F.sum("degree").alias(name)
    )


class _Membership(NamedTuple):
    """Community assignments (``node``, ``degree``, ``community``) and their measured byte size."""

    rows: DataFrame
    size: int

    def added_to(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Join ``columns`` onto ``rows`` by ``node``, salting by degree to handle skew."""
        lookup_df = self.rows.select("node", F.col("degree").alias("rows"), *columns)
        return salted_lookup_join(rows, lookup_df, ["node"], "rows", size=self.size)


def _materialize_membership(
    members: DataFrame, metric_expr: Column
) -> tuple[_Membership, float]:
    rows, metrics = materialize_with_metrics(
        members, size=uncompressed_bytes(), value=metric_expr
    )
    return _Membership(rows, metrics["size"]), metrics["value"]


def _get_node_community_links(links: DataFrame, members: _Membership) -> DataFrame:
    """Map each edge to its source (``node``) and its target's community (``option``)."""
    joined_df = members.added_to(links.withColumnRenamed("target", "node"), "community")
    return joined_df.select("source", "community", "weight").toDF(
        "node", "option", "weight"
    )


def _modularity_gain(own_volume_col: str, other_volume: Column, total: int) -> Column:
    """Return the observed ``weight`` minus the weight expected between groups of these volumes."""
    return F.col("weight") - F.col(own_volume_col) / total * other_volume


def _merge_communities(links: DataFrame, members: _Membership, total: int) -> DataFrame:
    """Merge each community into the larger neighbour with the best modularity gain, if positive.

    Merging only into larger communities prevents two from swapping labels. ``gain`` is each node's
    share of the modularity gain.
    """
    candidates = members.added_to(
        _get_node_community_links(links, members), "community"
    ).groupBy("community", "option")
    candidates = candidates.agg(F.sum("weight").alias("weight"))
    candidates = lookup_join(
        candidates,
        _compute_community_volumes(members.rows, "community", "own"),
        ["community"],
    )
    candidates = lookup_join(
        candidates,
        _compute_community_volumes(members.rows, "option", "volume"),
        ["option"],
    )
    gain = 2 * _modularity_gain("own", F.col("volume"), total) / total / F.col("own")
    is_larger = F.struct("volume", "option") > F.struct("own", "community")
    best_merges = candidates.where(is_larger & (gain > 0)).groupBy("community")
    best_merges = best_merges.agg(
        F.max(F.struct(gain.alias("gain"), "option")).alias("best")
    )
    return lookup_join(members.rows, best_merges, ["community"], "left").select(
        "node",
        "degree",
        F.coalesce("best.option", "community").alias("community"),
        (coalesce_zero("best.gain") * F.col("degree")).alias("gain"),
    )


def _reassign_nodes(links: DataFrame, members: _Membership, total: int) -> DataFrame:
    """Assign each node to the current or neighbouring community with the best modularity gain."""
    candidates = _get_node_community_links(links, members).union(
        members.rows.select("node", "community", F.lit(0))
    )
    candidates = candidates.groupBy("node", "option").agg(
        F.sum("weight").alias("weight")
    )
    candidates = lookup_join(
        candidates,
        _compute_community_volumes(members.rows, "option", "volume"),
        ["option"],
    )
    candidates = members.added_to(candidates, "degree", "community")
    is_current = F.col("option") == F.col("community")
    other_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    sort_key = F.struct(
        _modularity_gain("degree", other_volume, total), is_current, "option"
    )
    return candidates.groupBy("node", "degree").agg(
        F.max_by("option", sort_key).alias("community")
    )


def find_communities(links: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign each linked ``node`` an arbitrary but deterministic ``community`` label.

    ``links`` must contain every edge in both directions. The search converges once merging adds
    less than ``min_gain`` to the modularity. Modularity lies between -1/2 and 1, so a cumulative
    gain beyond that range means the search is oscillating, and a RuntimeError is raised.
    """
    degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members, total = _materialize_membership(
        degrees.withColumn("community", F.col("node")), F.sum("degree")
    )
    for _ in range(math.ceil(1.5 / min_gain)):
        members, gain = _materialize_membership(
            _merge_communities(links, members, total or 1), F.sum("gain")
        )
        if (gain or 0) < min_gain:
            return members.rows.select("node", "community")
        members, _ = _materialize_membership(
            _reassign_nodes(links, members, total), F.count("*")
        )
    raise RuntimeError("The communities do not settle")
