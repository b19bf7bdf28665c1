"""Metrics per programming language.

Unless a report states otherwise, language names are normalized, and repositories without a
language form a separate group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import indicator, coalesce_zero
from devpulse.functions.dates import utc_week_start
from devpulse.functions.metrics import (
    POPULAR_STARS_THRESHOLD,
    WIDE_INTEGER,
    exact_mean,
    is_popular,
    pearson_corr,
    fraction_true,
)
from devpulse.functions.text import language_key
from devpulse.operators.languages import explode_by_language
from devpulse.operators.ranking import median, compute_cumulative_counts
from devpulse.operators.selection import earliest_per_key, latest_per_key
from devpulse.operators.sequences import with_previous_value
from devpulse.operators.weekly import running_weekly_totals, compute_state_deltas
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.snapshots import SNAPSHOT_ORDER
from devpulse.sources.tables import read_table


def avg_activity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean activity score per language, without normalizing language names."""
    repos = read_table(spark, data_dir, "stored_repos")
    return repos.groupBy("language").agg(
        F.count("*").alias("repo_count"),
        exact_mean("activity_score").alias("avg_activity"),
    )


def correlation_by_any_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mapped language's repository metrics with metrics for all questions with its tag.

    By contrast, the weekly correlation job counts only single-tag questions and rounds its results.
    """
    repos_by_language = read_table(spark, data_dir, "stored_repos").groupBy(
        language_key()
    )
    repo_metrics = repos_by_language.agg(
        exact_mean("stars").alias("avg_stars"),
        F.sum("total_commits_last_year").alias("total_commits"),
    )
    questions = explode_by_language(
        read_table(spark, data_dir, "stored_questions"),
        read_language_tags(spark, data_dir),
    )
    question_metrics = questions.groupBy("language").agg(
        F.count("*").alias("question_count"),
        exact_mean("answer_count").alias("avg_answers"),
        exact_mean("score").alias("avg_score"),
        fraction_true("is_answered").alias("answer_ratio"),
    )
    return repo_metrics.join(question_metrics, "language").withColumns(
        {
            "questions_per_star": F.try_divide("question_count", "avg_stars"),
            "commits_per_question": F.try_divide("total_commits", "question_count"),
        }
    )


def _mean_rank(value_col: str) -> Column:
    """Rank the mapped languages by ``value_col``, assigning the average rank to ties."""
    window = Window.orderBy(value_col)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def stars_questions_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate mean stars with question count across mapped languages.

    Each language with both metrics is one data point. ``spearman`` is rank-based, so unlike
    ``pearson`` it cannot be dominated by a single very large language.
    """
    metrics = correlation_by_any_tag(spark, data_dir).where(F.isnotnull("avg_stars"))
    ranks = {
        "star_rank": _mean_rank("avg_stars"),
        "question_rank": _mean_rank("question_count"),
    }
    return metrics.withColumns(ranks).agg(
        F.count("*").alias("languages"),
        pearson_corr("avg_stars", "question_count").alias("pearson"),
        pearson_corr("star_rank", "question_rank").alias("spearman"),
    )


def star_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of stars within each language, which the mean does not show.

    ``top_share`` is the fraction of stars held by the top 1% of repositories.
    The Gini coefficient is computed from cumulative counts to avoid pairwise comparisons.
    """
    repos = read_table(spark, data_dir, "stored_repos").where(F.col("stars") >= 0)
    star_counts = compute_cumulative_counts(
        repos.select(language_key(), "stars"), ["language"], "stars"
    )
    stars = F.col("stars").cast(WIDE_INTEGER)
    freq = F.col("tied")
    total = F.col("total")
    below = F.col("at_most") - freq
    above = total - F.col("at_most")
    top_count = F.greatest(F.least(F.ceil(total / 100) - above, freq), F.lit(0))
    star_sum = F.sum(stars * freq).cast("double")
    return star_counts.groupBy("language").agg(
        F.sum(freq).alias("repo_count"),
        median("stars").alias("median_stars"),
        F.try_divide(F.sum(stars * top_count), star_sum).alias("top_share"),
        F.try_divide(
            F.sum(stars * freq * (below - above)), F.sum(freq) * star_sum
        ).alias("gini"),
    )


def _weekly_snapshots(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_snapshots").select(
        "repository",
        utc_week_start("fetched_at").alias("week_start"),
        *cols,
        *SNAPSHOT_ORDER,
    )


def weekly_repo_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly growth in the number of known repositories per language.

    Each repository is attributed to the week and language of its first snapshot.
    """
    snapshots = _weekly_snapshots(spark, data_dir, "language")
    first_seen = earliest_per_key(snapshots, ["repository"], SNAPSHOT_ORDER).select(
        language_key(), "week_start", F.lit(1).alias("repos")
    )
    new_repos = F.col("repos_change")
    total_repos = F.col("repos")
    return running_weekly_totals(first_seen, snapshots, ["language"], ["repos"]).select(
        "language",
        "week_start",
        new_repos.alias("new_repos"),
        total_repos.alias("total_repos"),
        F.try_divide(new_repos, total_repos - new_repos).alias("growth"),
    )


def weekly_language_stars(
    spark: SparkSession, data_dir: str, min_stars: int = POPULAR_STARS_THRESHOLD
) -> DataFrame:
    """Compute repository and star totals per language as of the end of each polled week.

    If a repository has no snapshot in a week, its last known state is carried forward.
    """
    snapshots = _weekly_snapshots(spark, data_dir, "language", "stars")
    measures = {
        "repo_count": F.lit(1),
        "total_stars": coalesce_zero("stars"),
        "popular_count": indicator(is_popular(min_stars)),
    }
    weekly_latest = latest_per_key(
        snapshots, ["repository", "week_start"], SNAPSHOT_ORDER
    )
    states = weekly_latest.withColumns({"language": language_key(), **measures})
    deltas = compute_state_deltas(states, "repository", ["language"], list(measures))
    totals = running_weekly_totals(deltas, snapshots, ["language"], list(measures))
    weekly_star_sum = F.sum("total_stars").over(Window.partitionBy("week_start"))
    star_share = F.try_divide("total_stars", weekly_star_sum).alias("star_share")
    non_empty = totals.where(F.col("repo_count") > 0)
    return non_empty.select("week_start", "language", *measures, star_share)


def repo_language_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to repositories' primary language, grouped by previous and new language.

    Snapshots without a language are skipped, and spelling variants do not count as changes.
    """
    snapshots = read_table(spark, data_dir, "repo_snapshots")
    normalized = snapshots.select(
        "repository", language_key(), "stars", *SNAPSHOT_ORDER
    )
    with_language = normalized.where(F.col("language") != "").distinct()
    from_language = F.col("previous")
    to_language = F.col("language")
    return (
        with_previous_value(with_language, "repository", SNAPSHOT_ORDER, "language")
        .where(from_language != to_language)
        .groupBy(from_language.alias("from_language"), to_language.alias("to_language"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("repository").alias("repo_count"),
            F.sum(coalesce_zero("stars")).alias("stars_moved"),
            F.max("fetched_at").alias("last_move_at"),
        )
    )
