"""Tag recommendations based on co-occurrence with a question's existing tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import prevent_inlining, coalesce_zero
from devpulse.functions.text import parse_tags
from devpulse.graphs.network import TagNetwork
from devpulse.models.holdout import is_held_out
from devpulse.operators.joins import salted_lookup_join
from devpulse.operators.selection import top_n, top_per_group
from devpulse.sources.tables import read_table

# Smoothing term added to a tag's question count to down-weight co-occurrences of rare tags.
SHRINKAGE = 10

# Nearly all questions have at most this many tags.
FEW_TAGS = 8


def _links_with_miss_rate(network: TagNetwork, links: DataFrame) -> DataFrame:
    """Add ``miss``, the smoothed fraction of the source ``tag``'s questions without the target."""
    tags = network.tags.withColumn("rows", F.col("question_count"))
    joined = salted_lookup_join(
        links.withColumnRenamed("source", "tag"), tags, ["tag"], "rows"
    )
    return joined.withColumn(
        "miss", 1 - F.col("weight") / (F.col("question_count") + SHRINKAGE)
    )


def _candidates_from_top_neighbours(
    network: TagNetwork, questions: DataFrame, count: int
) -> DataFrame:
    """Add ``candidates`` to questions with few tags, using each tag's top neighbours.

    Each of the top ``count`` candidates is among some known tag's top ``count`` neighbours not
    already on the question, so ranking only those gives the same result as ranking all tags.
    """
    order = [F.desc("weight"), "target"]
    top_links = top_per_group(network.links(), ["source"], order, count + FEW_TAGS)
    neighbours = (
        _links_with_miss_rate(network, top_links)
        .groupBy("tag", "question_count")
        .agg(
            F.sort_array(F.collect_list(F.struct("miss", "target"))).alias("companions")
        )
    )
    question_tags = questions.withColumn("tag", F.explode_outer("known"))
    candidates = salted_lookup_join(
        question_tags, neighbours, ["tag"], "question_count", "left"
    )
    top_neighbours = F.slice("companions", 1, F.size("known") + count)
    return candidates.groupBy(*questions.columns).agg(
        F.sort_array(F.flatten(F.collect_list(top_neighbours)))["target"].alias(
            "candidates"
        )
    )


def _candidates_from_all_links(
    network: TagNetwork, questions: DataFrame, count: int
) -> DataFrame:
    """Add ``candidates`` from all links, for questions whose many tags may cover all top neighbours."""
    known_tags = questions.select("question_id", F.explode("known").alias("tag"))
    candidates = (
        known_tags.join(_links_with_miss_rate(network, network.links()), "tag")
        .groupBy("question_id", "target")
        .agg(F.min("miss").alias("miss"))
        .join(
            known_tags.toDF("question_id", "target"),
            ["question_id", "target"],
            "left_anti",
        )
    )
    top_candidates = top_per_group(
        candidates, ["question_id"], ["miss", "target"], count
    ).groupBy("question_id")
    ranked_tags = F.sort_array(F.collect_list(F.struct("place", "target")))["target"]
    return questions.join(
        top_candidates.agg(ranked_tags.alias("candidates")), "question_id", "left"
    )


def suggest_tags(network: TagNetwork, questions: DataFrame, count: int) -> DataFrame:
    """Add ``suggestions`` to ``questions``, which need a unique ``question_id`` and ``known`` tags.

    Candidates are ranked by their highest co-occurrence rate with any known tag, and the list is
    padded with the most popular tags. Questions with many tags are ranked separately so that they
    do not increase the cost of ranking the rest.
    """

    def finalize_suggestions(ranked: DataFrame, max_known_tags: int) -> DataFrame:
        popular_tags = top_n(
            network.tags, [F.desc("question_count"), "tag"], count + max_known_tags
        )
        popular_tags = popular_tags.agg(
            F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"]
        ).scalar()
        eligible = F.array_except(
            F.concat(F.coalesce("candidates", F.array()), popular_tags), "known"
        )
        return ranked.select(
            *questions.columns, F.slice(eligible, 1, count).alias("suggestions")
        )

    has_few_tags = F.size("known") <= FEW_TAGS
    suggestions = finalize_suggestions(
        _candidates_from_top_neighbours(network, questions.where(has_few_tags), count),
        FEW_TAGS,
    )
    max_tags = questions.agg(coalesce_zero(F.max(F.size("known")))).first()[0]
    if max_tags <= FEW_TAGS:
        return suggestions
    return suggestions.union(
        finalize_suggestions(
            _candidates_from_all_links(network, questions.where(~has_few_tags), count),
            max_tags,
        )
    )


def suggest_question_tags(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Mask the last tag of each multi-tag holdout question and suggest tags from the rest."""
    questions = read_table(spark, data_dir, "stored_questions")
    test_questions = (
        questions.where(is_held_out())
        .select("question_id", prevent_inlining(parse_tags("tags")).alias("tags"))
        .where(F.size("tags") > 1)
        .select(
            "question_id",
            F.element_at("tags", -1).alias("hidden_tag"),
            F.slice("tags", 1, F.size("tags") - 1).alias("known"),
        )
    )
    return suggest_tags(
        TagNetwork(questions.where(~is_held_out())), test_questions, count
    ).drop("known")
