"""Tag co-occurrence graph queries: PageRank, families, communities and language mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.functions.text import parse_tags
from devpulse.graphs.chains import resolve_chains
from devpulse.graphs.communities import find_communities
from devpulse.graphs.components import connected_components
from devpulse.graphs.network import TagNetwork
from devpulse.graphs.pagerank import compute_pagerank
from devpulse.operators.joins import salted_lookup_join, lookup_join, uncompressed_bytes
from devpulse.session import materialize_with_metrics
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.tables import read_table


def _left_join_to_tags(network: TagNetwork, nodes: DataFrame) -> DataFrame:
    return network.tags.join(nodes.withColumnRenamed("node", "tag"), "tag", "left")


def tag_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each tag's PageRank, with edges weighted by the number of shared questions.

    The scores sum to 1, and each is within the relative ``tolerance`` of its exact value.
    """
    network = TagNetwork(read_table(spark, data_dir, "stored_questions"))
    edges = network.links()
    ranks = _left_join_to_tags(
        network, compute_pagerank(edges, damping, tolerance)
    ).fillna({"rank": 1})
    degrees = edges.groupBy(F.col("source").alias("tag")).count()
    return ranks.join(degrees, "tag", "left").select(
        "tag",
        coalesce_zero("count").alias("neighbour_count"),
        (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("score"),
    )


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into connected components over strong edges, each named by its first tag.

    An edge is strong if at least two questions have both tags, and the Jaccard similarity of the
    tags' question sets is at least 0.1.
    """
    questions = read_table(spark, data_dir, "stored_questions")
    network = TagNetwork(questions)
    shared_count = F.col("together")
    union_count = F.col("count_a") + F.col("count_b") - shared_count
    strong_edges = network.pairs_with_counts().where(
        (shared_count >= 2) & (10 * shared_count >= union_count)
    )
    families = _left_join_to_tags(network, connected_components(strong_edges)).select(
        "tag", F.coalesce("component", "tag").alias("family"), "question_count"
    )
    members, metrics = materialize_with_metrics(families, size=uncompressed_bytes())
    family_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    question_tags = questions.select(
        "question_id", F.explode(parse_tags("tags")).alias("tag")
    )
    question_counts = (
        salted_lookup_join(
            question_tags, members, ["tag"], "question_count", size=metrics["size"]
        )
        .groupBy("family")
        .agg(F.count_distinct("question_id").alias("family_questions"))
    )
    return lookup_join(
        members.select("tag", "family"),
        family_sizes.join(question_counts, "family"),
        ["family"],
    )


def tag_language_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the language map to all tags by resolving each tag's parent chain to its root.

    A tag's ``parent`` is the more frequent tag that it co-occurs with most often. Mapped tags have
    no parent, so each chain ends at a ``root`` that may map to a ``language``.
    """
    network = TagNetwork(read_table(spark, data_dir, "stored_questions"))
    language_tags = read_language_tags(spark, data_dir)

    # Rank tags by descending question count, breaking ties by name.
    a, b = (
        F.struct((-F.col(f"count_{x}")).alias("rank"), F.col(x).alias("tag"))
        for x in "ab"
    )
    less_frequent = F.greatest(a, b)
    more_frequent = F.least(a, b)
    parents = (
        network.pairs_with_counts()
        .groupBy(less_frequent["tag"].alias("tag"))
        .agg(
            F.min_by(more_frequent["tag"], F.struct(-F.col("together"), more_frequent))
        )
        .join(language_tags, "tag", "left_anti")
    )
    roots = _left_join_to_tags(
        network, resolve_chains(parents.toDF("node", "next"))
    ).select(
        "tag",
        F.col("next").alias("parent"),
        F.coalesce("end", "tag").alias("root"),
        coalesce_zero("hops").cast("int").alias("hops"),
    )
    languages = language_tags.groupBy(F.col("tag").alias("root")).agg(
        F.min("language").alias("language")
    )
    return lookup_join(roots, languages, ["root"], "left")


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tags into densely connected communities, for grouping in dashboards.

    A ``community`` is named after its most frequent tag. An isolated tag forms its own community.
    """
    network = TagNetwork(read_table(spark, data_dir, "stored_questions"))
    members = _left_join_to_tags(network, find_communities(network.links())).select(
        "tag", "question_count", F.coalesce("community", "tag").alias("label")
    )
    communities = members.groupBy("label").agg(
        F.min_by("tag", F.struct(-F.col("question_count"), "tag")).alias("community"),
        F.count("*").alias("community_size"),
    )
    assignments = lookup_join(members, communities, ["label"])
    return assignments.select("tag", "community", "community_size", "question_count")
