"""Cluster sets that share a blocking key by exact Jaccard similarity.

The keys are a set's prefix tokens or its MinHash bands. A self-join on them would produce a row
for every pair among thousands of near duplicates, so pairs are never materialized as rows:

1. Duplicates collapse into one *node*, and nodes with the same size and keys into one *group*.
2. Groups are partitioned into bounded-size *tiles* by their most frequent key. Similar sets
   usually share a tile, and a key's bucket is split across several tiles if it does not fit in one.
3. Each group is replicated to every tile that contains one of its keys at a compatible set size.
4. Each tile pair filters its group pairs, expands them to node pairs and verifies those. It
   returns one row per linked node, with its link count and an edge that preserves connectivity.

Two nodes are only compared in their own tile pair, so every link is found exactly once. Counting
a bucket's links is quadratic in its number of tiles. Computing only the components avoids this:
a hot key's tiles are compared only with its first tile, and a second pass compares the nodes that
are still disconnected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.graphs.components import connected_components
from devpulse.llm.overlaps import label_components, overlap_matrix
from devpulse.llm.ragged import Ragged
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize, materialize_with_metrics

SET_SCHEMA = "size long, digest binary, group binary, keys array<long>, bounds array<long>, tokens binary"

# A tile holds about TILE_SETS sets, or fewer if they exceed _SET_TOKENS tokens each. Both are
# powers of two so that loads sum exactly and tile assignment is deterministic across task retries.
TILE_SETS = 1024
_SET_TOKENS = 512
# Fraction of a tile above which a group is split or a bucket gets dedicated tiles.
_LARGE_LOAD_THRESHOLD = 1 / 8
# A key whose bucket needs more tiles than this is treated as a hot key.
HUGE_TILES = 8


def validate_similarity_percent(percent: int) -> None:
    """Reject thresholds outside (0, 100], which would match disjoint sets or nothing at all."""
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity must be from 1 to 100 percent, not {percent}")


def build_set_columns(
    sets: Ragged, tokens: Ragged, keys: Ragged, bounds: np.ndarray, percent: int
) -> dict:
    """Build the ``SET_SCHEMA`` columns for sorted ``sets``.

    ``tokens`` may omit tokens that occur in no other set. For each key, ``bounds`` gives the
    maximum overlap with another set if that key is the first they share. A set without keys gets
    a null digest.

    Sets with the same size and tokens match the same other sets. If they are also similar to each
    other, such as pages from one template, they share a digest like exact duplicates. Only the
    first set for each digest retains its arrays.
    """
    can_merge = 100 * tokens.sizes >= percent * (2 * sets.sizes - tokens.sizes)
    digests = [None] * len(sets)
    groups = [None] * len(sets)
    is_first, seen = np.zeros(len(sets), bool), set()
    for row in np.flatnonzero(keys.sizes).tolist():
        size = len(sets[row])
        digests[row] = xxhash.xxh3_128_digest(
            tokens[row] if can_merge[row] else sets[row], seed=size
        )
        groups[row] = xxhash.xxh3_128_digest(keys[row], seed=size)
        is_first[row] = digests[row] not in seen
        seen.add(digests[row])
    return {
        "size": sets.sizes,
        "digest": pa.array(digests, pa.binary()),
        "group": pa.array(groups, pa.binary()),
        "keys": keys.where(is_first[keys.owners]).to_lists(),
        "bounds": keys.like(bounds).where(is_first[keys.owners]).to_lists(),
        "tokens": tokens.where(is_first[tokens.owners]).to_bytes(),
    }


def materialize_sets(sets: DataFrame) -> DataFrame:
    """Materialize ``sets`` with a per-row ``node`` id that is stable across task retries."""
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def cluster_sets(sets: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Cluster materialized ``sets``, which must include ``doc_id``, into one row per ``digest``.

    Two sets are linked if they share a key and their similarity is at least ``percent``.
    ``first_doc`` and ``last_doc`` are the minimum and maximum ids in the connected component. If
    ``count_links`` is set, ``links`` is the number of other rows linked to a row with this digest,
    including its duplicates.
    """
    nodes = materialize(_build_nodes(sets))
    groups, metrics = materialize_with_metrics(
        _find_candidate_groups(nodes, sets, percent), tiles=F.ceil(F.sum(_tile_load()))
    )

    def assign_tiles(groups: DataFrame) -> DataFrame:
        return _with_tiles(groups, metrics["tiles"] or 1)

    def verify_candidates(postings: DataFrame) -> DataFrame:
        return materialize(
            _meetings(postings)
            .join(nodes.select("leader", "node", "copies"), "leader")
            .join(
                sets.where(F.size("keys") > 0).select("node", "size", "keys", "tokens"),
                "node",
            )
            .withColumns(
                {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda rows: _verify(rows, percent),
                "node long, lowest long, links long",
            )
        )

    groups = assign_tiles(groups)
    if count_links:
        groups = groups.withColumn("passive", F.lit(False))
    edges = verify_candidates(_explode_postings(groups))
    labeled = _with_components(nodes, edges)
    if not (deferred_groups := groups.where("passive")).isEmpty():
        postings = _explode_postings(
            assign_tiles(_with_group_component(deferred_groups, labeled))
        )
        labeled = _with_components(
            nodes, edges.union(verify_candidates(_mark_connected(postings)))
        )

    components = labeled.groupBy("component").agg(
        *doc_id_range("first_doc", "last_doc")
    )
    clusters = lookup_join(
        labeled.select("digest", "links", "component"), components, ["component"]
    )
    return (
        clusters.drop("component")
        if count_links
        else clusters.drop("component", "links")
    )


def doc_id_range(first: str = "doc_id", last: str = "doc_id") -> Sequence[Column]:
    """Return aggregate expressions for the minimum and maximum document id."""
    return F.min(first).alias("first_doc"), F.max(last).alias("last_doc")


def _tile_load() -> Column:
    """Return the fraction of a tile's capacity that a group uses."""
    return (
        F.col("members") * F.greatest(F.col("size") / _SET_TOKENS, F.lit(1)) / TILE_SETS
    )


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Deduplicate sets into nodes, each with its group's ``leader`` and ``members`` count."""
    nodes = (
        sets.where(F.isnotnull("group"))
        .groupBy("digest", "group", "size")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"), *doc_id_range())
    )
    group_sizes = nodes.groupBy("group").agg(F.count("*").alias("members"))
    window = Window.partitionBy(
        "group",
        F.pmod(F.xxhash64("digest"), F.ceil(_tile_load() / _LARGE_LOAD_THRESHOLD)),
    )
    group_cols = {
        "leader": F.min("node").over(window),
        "members": F.count("*").over(window),
    }
    return (
        lookup_join(nodes, group_sizes, ["group"]).withColumns(group_cols).drop("group")
    )


def _find_candidate_groups(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find groups with shared keys, listing those as ``postings`` and the most common as ``home``.

    A posting's ``reach`` is the maximum size of a matching set if that key is the first they share.
    """
    max_size = F.floor(F.col("bounds") * (100 + percent) / percent) - F.col("size")
    postings = (
        nodes.where("node = leader")
        .select("node", "leader", "members")
        .join(sets.select("node", "size", "keys", "bounds"), "node")
        .select("leader", "members", "size", F.inline(F.arrays_zip("keys", "bounds")))
        .select(
            "leader",
            "members",
            "size",
            F.col("keys").alias("key"),
            max_size.alias("reach"),
        )
    )
    bucket_sizes = (
        postings.groupBy("key").agg(F.sum("members").alias("crowd")).where("crowd > 1")
    )
    return (
        lookup_join(postings, bucket_sizes, ["key"])
        .groupBy("leader", "members", "size")
        .agg(
            F.max(F.struct("crowd", "key"))["key"].alias("home"),
            F.collect_list(F.struct("key", "reach")).alias("postings"),
        )
    )


def _with_tiles(groups: DataFrame, num_shared_tiles: int) -> DataFrame:
    """Assign each group a ``tile``. All of a hot key's tiles except the first are ``passive``."""
    large_buckets = (
        groups.groupBy("home")
        .agg(F.sum(_tile_load()).alias("load"))
        .where(F.col("load") > _LARGE_LOAD_THRESHOLD)
    )
    salt = F.pmod(F.xxhash64("leader"), F.ceil("load"))
    shared_tile = F.pmod(F.xxhash64("home"), F.lit(num_shared_tiles))
    tile = F.when(F.isnotnull("load"), F.xxhash64("home", salt)).otherwise(shared_tile)
    is_passive = ((F.col("load") > HUGE_TILES) & (salt > 0)).eqNullSafe(True)
    groups_with_load = lookup_join(groups, large_buckets, ["home"], "left")
    return groups_with_load.withColumns({"tile": tile, "passive": is_passive}).drop(
        "load"
    )


def _explode_postings(groups: DataFrame) -> DataFrame:
    return groups.select("*", F.inline("postings")).drop("postings")


def _meetings(postings: DataFrame) -> DataFrame:
    """Pair each group with every tile (``other``) that may contain a match, including its own.

    Two ``passive`` postings are never paired.
    """
    tile_stats = postings.groupBy("key", "passive", F.col("tile").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.sum("members").alias("crowd"),
    )
    partner_flags = F.when(F.col("passive"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return (
        postings.withColumn("partner", F.explode(partner_flags))
        .join(tile_stats.withColumnRenamed("passive", "partner"), ["key", "partner"])
        .where("least_size <= reach AND size <= most_reach")
        .where("other != tile OR partner != passive OR crowd > 1")
        .select("leader", "tile", "other")
        .distinct()
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` and ``links`` count.

    Each tile pair has already merged its nodes under local roots, so only the few roots that share
    a node still need to be connected.
    """
    node_roots = edges.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.min("lowest").alias("root"),
        F.collect_set("lowest").alias("roots"),
    )
    root_edges = (
        node_roots.select("root", F.explode("roots"))
        .toDF("a", "b")
        .where("a < b")
        .distinct()
    )
    components = connected_components(root_edges).toDF("root", "component")
    return materialize(
        nodes.join(
            lookup_join(node_roots.drop("roots"), components, ["root"], "left"),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "root", "node"))
        .withColumn("links", coalesce_zero("links") + F.col("copies") - 1)
    )


def _with_group_component(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``component`` shared by all of a group's nodes, or null if they differ.

    Large components get their own ``home`` partition keys.
    """
    common_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    groups = groups.join(
        nodes.groupBy("leader").agg(common_component.alias("component")), "leader"
    )
    size_flags = groups.groupBy("component").agg(
        (F.sum(_tile_load()) > _LARGE_LOAD_THRESHOLD).alias("large")
    )
    partition_key = F.xxhash64("home", F.when(F.col("large"), F.col("component")))
    return materialize(
        lookup_join(groups, size_flags, ["component"]).withColumn("home", partition_key)
    )


def _mark_connected(postings: DataFrame) -> DataFrame:
    """Mark postings in each key's largest component ``passive``, as they are already connected."""
    counts = postings.groupBy("key", "component").count()
    largest = counts.groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("main")
    )
    is_connected = (F.col("component") == F.col("main.component")).eqNullSafe(True)
    return materialize(
        lookup_join(postings, largest, ["key"]).withColumn("passive", is_connected)
    )


def _verify(tile_pair: pa.Table, percent: int) -> pa.Table:
    """Verify candidate pairs between two tiles, or within one, by exact Jaccard similarity."""
    tile_pair = tile_pair.sort_by("node")
    node, tile, other, copies, size = (
        tile_pair[name].to_numpy()
        for name in ("node", "tile", "other", "copies", "size")
    )
    left = np.flatnonzero(tile <= other)
    right = np.flatnonzero(tile >= other)
    candidates = _find_candidate_pairs(tile_pair, left, right, percent)
    if tile[0] == other[0]:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    candidates = candidates[row_mask][:, col_mask]
    tokens = Ragged.from_bytes(tile_pair["tokens"], np.int64)
    overlap = overlap_matrix(tokens.take(left), tokens.take(right))
    is_similar = 100 * overlap >= percent * (size[left, None] + size[right] - overlap)

    a, b = np.nonzero(candidates & is_similar)
    a, b = left[a], right[b]
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    roots = node[label_components(a, b, len(node))]
    result = pa.table({"node": node, "lowest": roots, "links": links.astype(np.int64)})
    return result.filter(links > 0)


def _find_candidate_pairs(
    tile_pair: pa.Table, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the row pairs whose groups share a key and pass the size filter."""
    leader = tile_pair["leader"].to_numpy()
    size = tile_pair["size"].to_numpy()
    keys = Ragged.from_lists(tile_pair["keys"])

    def dedup_by_group(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, inverse = np.unique(
            leader[rows], return_index=True, return_inverse=True
        )
        return rows[first_indices], inverse

    (a, left_groups), (b, right_groups) = dedup_by_group(left), dedup_by_group(right)
    size_mask = 100 * np.minimum.outer(size[a], size[b]) >= percent * np.maximum.outer(
        size[a], size[b]
    )
    is_candidate = size_mask & (overlap_matrix(keys.take(a), keys.take(b)) > 0)
    return is_candidate[left_groups][:, right_groups]
