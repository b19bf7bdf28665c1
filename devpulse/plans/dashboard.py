"""Weekly job: build the dashboard's per-language summary table.

The table is defined over a many-to-many join of repositories, questions and history rows. All
repositories of a language match the same rows, so each input is pre-aggregated and the row counts
are multiplied to avoid join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.functions.metrics import exact_mean
from devpulse.functions.text import split_distinct, normalize_key, parse_tags
from devpulse.plans.run import JobStatus, Run

# The literal dashboard splits tags on comma plus space, although they are stored without the space.
LITERAL_SEPARATOR = ", "

INPUTS = ("stored_repos", "stored_questions", "correlation_history")


def _join_repo_and_question_stats(
    repos: DataFrame, language: Column, questions: DataFrame, tags: Column
) -> DataFrame:
    repo_stats = repos.groupBy(language.alias("language")).agg(
        F.count("*").alias("repo_count"),
        exact_mean("stars").alias("avg_stars"),
        exact_mean("avg_weekly_commits").alias("avg_commits"),
    )
    question_stats = (
        questions.select(F.explode(tags).alias("language"), "answer_ratio")
        .groupBy("language")
        .agg(
            F.count("*").alias("question_count"),
            exact_mean("answer_ratio").alias("answer_ratio"),
        )
    )
    return repo_stats.join(question_stats, "language", "left").fillna(
        {"question_count": 0}
    )


def literal_dashboard(
    repos: DataFrame, questions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per stored language spelling and historical ratio, using exact string matches.

    ``question_count`` counts joined rows: two repositories, three questions and two history rows
    with the same ratio give 12. It is null if the count overflows a 64-bit integer.
    """
    tags = split_distinct("tags", LITERAL_SEPARATOR)
    ratio_counts = history.groupBy("language", "questions_per_star").agg(
        F.count("*").alias("loads")
    )
    language_stats = _join_repo_and_question_stats(
        repos, F.col("language"), questions, tags
    )
    pair_count = F.try_multiply("repo_count", "question_count")
    return language_stats.join(ratio_counts, "language", "left").select(
        "language",
        "avg_stars",
        "avg_commits",
        F.try_multiply(pair_count, F.greatest(coalesce_zero("loads"), F.lit(1))).alias(
            "question_count"
        ),
        "answer_ratio",
        F.col("questions_per_star").cast("double"),
    )


def dashboard_by_tag(
    repos: DataFrame, questions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per normalized language, counting each question with any matching tag once."""
    language = normalize_key("language")
    latest_ratios = history.groupBy(language.alias("language")).agg(
        F.max_by("questions_per_star", "id").cast("double").alias("questions_per_star")
    )
    language_stats = _join_repo_and_question_stats(
        repos, language, questions, parse_tags("tags")
    )
    return language_stats.join(latest_ratios, "language", "left")


def _replace(run: Run, name: str, transform: Callable[..., DataFrame]) -> JobStatus:
    table, load_id = run.table(name), run.load(name)
    if table.has(load_id):
        return JobStatus.REPEATED
    table.replace(
        transform(*(run.table(source).read_ready() for source in INPUTS)), load_id
    )
    return JobStatus.LOADED


def load_dashboard(run: Run) -> JobStatus:
    """Overwrite the ``dashboard`` table."""
    return _replace(run, "dashboard", literal_dashboard)


def load_dashboard_by_tag(run: Run) -> JobStatus:
    """Overwrite the ``dashboard_by_tag`` table."""
    return _replace(run, "dashboard_by_tag", dashboard_by_tag)


def job_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard table with exact string matching, and return it."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    load_dashboard(run)
    return run.table("dashboard").read()


def job_dashboard_by_tag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard table with case-insensitive matching on any tag, and return it."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    load_dashboard_by_tag(run)
    return run.table("dashboard_by_tag").read()
