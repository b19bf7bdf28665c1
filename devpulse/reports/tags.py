"""Per-tag metrics and tag co-occurrence reports."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import prevent_inlining
from devpulse.functions.dates import utc_week_start
from devpulse.functions.metrics import exact_mean, fraction_true
from devpulse.functions.text import distinct_tags, has_tags, parse_tags
from devpulse.graphs.network import TagNetwork
from devpulse.operators.itemsets import find_frequent_itemsets
from devpulse.operators.selection import top_per_group
from devpulse.operators.sequences import with_previous_value
from devpulse.session import materialize_with_metrics
from devpulse.sources.snapshots import SNAPSHOT_ORDER, get_latest_questions
from devpulse.sources.tables import read_table


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate question, view, answer and score metrics per tag.

    ``sole_count`` is the number of questions that have no other tag.
    """
    questions = read_table(spark, data_dir, "stored_questions")
    return (
        questions.withColumn("tags", prevent_inlining(parse_tags("tags")))
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("question_count"),
            F.count_if(F.size("tags") == 1).alias("sole_count"),
            F.sum("view_count").alias("total_views"),
            exact_mean("answer_count").alias("avg_answers"),
            exact_mean("score").alias("avg_score"),
            fraction_true("is_answered").alias("answered_share"),
        )
    )


def trending_tags(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the tags with the largest week-over-week increase in new questions.

    Each question is counted in its creation week, under the tags of its latest snapshot.
    """
    snapshots = read_table(spark, data_dir, "question_snapshots")
    questions = get_latest_questions(snapshots, "tags", "created_at").where(
        F.isnotnull("created_at")
    )
    weekly = (
        questions.withColumn("week_start", utc_week_start("created_at"))
        .withColumn("tag", F.explode(distinct_tags("tags")))
        .groupBy("tag", "week_start")
        .agg(F.count("*").alias("question_count"))
    )
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(tag_window)) == 7
    previous_count = F.when(
        is_consecutive, F.lag("question_count").over(tag_window)
    ).otherwise(0)
    growing_tags = (
        weekly.withColumn("previous_count", previous_count)
        .withColumn("rise", F.col("question_count") - F.col("previous_count"))
        .where(F.col("rise") > 0)
    )
    top_tags = top_per_group(
        growing_tags, ["week_start"], [F.desc("rise"), "tag"], count
    )
    return top_tags.select(
        "week_start", "place", "tag", "question_count", "previous_count", "rise"
    )


def question_retagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tag was added or removed between consecutive snapshots of a question.

    The question table keeps the first-seen tags, so its metrics are least reliable for frequently
    edited tags. Snapshots with a null tag list are skipped.
    """
    snapshots = read_table(spark, data_dir, "question_snapshots").where(
        F.isnotnull("tags")
    )
    tag_history = snapshots.select("question_id", "tags", *SNAPSHOT_ORDER).distinct()
    with_previous = with_previous_value(
        tag_history, "question_id", SNAPSHOT_ORDER, "tags"
    )
    changed_tags = F.concat(
        F.array_except("tags", "previous"), F.array_except("previous", "tags")
    )
    is_added = F.array_contains(distinct_tags("tags"), F.col("tag"))
    return (
        with_previous.where(F.col("tags") != F.col("previous"))
        .withColumn("tag", F.explode(distinct_tags(changed_tags)))
        .groupBy("tag")
        .agg(
            F.count_if(is_added).alias("times_added"),
            F.count_if(~is_added).alias("times_removed"),
            F.count_distinct("question_id").alias("question_count"),
        )
    )


def tag_pair_lift(
    spark: SparkSession, data_dir: str, min_together: int = 2
) -> DataFrame:
    """Compute lift and Jaccard similarity for co-occurring tag pairs.

    ``lift`` is 1 for independent tags. ``jaccard`` is the number of questions with both tags
    divided by the number with either.
    """
    questions = read_table(spark, data_dir, "stored_questions")
    tagged_count = questions.agg(F.count_if(has_tags("tags"))).scalar()
    count_ab = F.col("together")
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    pairs = TagNetwork(questions).pairs_with_counts().where(count_ab >= min_together)
    return pairs.select(
        F.col("a").alias("tag_a"),
        F.col("b").alias("tag_b"),
        count_ab,
        count_a,
        count_b,
        (
            count_ab.cast("double") * tagged_count / (count_a.cast("double") * count_b)
        ).alias("lift"),
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
    )


def frequent_tag_sets(
    spark: SparkSession,
    data_dir: str,
    min_questions: int = 3,
    min_share: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find frequent itemsets of two or more tags to identify technology stacks.

    An itemset must appear in at least ``min_questions`` questions and in at least ``min_share`` of
    all tagged questions.
    """
    questions = read_table(spark, data_dir, "stored_questions").where(has_tags("tags"))
    baskets, metrics = materialize_with_metrics(
        questions.groupBy(F.sort_array(parse_tags("tags")).alias("tags")).agg(
            F.count("*").alias("question_count"),
            F.count_if("is_answered").alias("answered"),
        ),
        questions=F.sum("question_count"),
    )
    min_support = max(min_questions, math.ceil((metrics["questions"] or 0) * min_share))
    itemsets = find_frequent_itemsets(
        baskets, "tags", ["question_count", "answered"], min_support
    )
    return itemsets.where(F.size("itemset") > 1).select(
        F.array_join("itemset", ",").alias("tag_set"),
        F.size("itemset").alias("set_size"),
        "question_count",
        (F.col("answered") / F.col("question_count")).alias("answered_share"),
    )
