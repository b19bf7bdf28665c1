"""Metrics per repository and per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.functions.dates import utc_week_start
from devpulse.functions.text import language_key
from devpulse.operators.joins import salted_lookup_join, lookup_join
from devpulse.operators.ranking import descending_rank, compute_cumulative_counts
from devpulse.operators.selection import latest_per_key, top_per_group
from devpulse.plans.repo_activity import compute_activity_metrics, join_latest_responses
from devpulse.session import materialize
from devpulse.sources.extracts import extract_listed_items, extract_popular_items
from devpulse.sources.responses import filter_accepted
from devpulse.sources.snapshots import SNAPSHOT_ORDER, get_latest_repos
from devpulse.sources.tables import read_documents, read_table


def activity_rank_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored repositories by activity, both within their language and overall.

    ``language_percentile`` is the fraction of same-language repositories with an equal or lower
    score.
    """
    score_col = "activity_score"
    repos = read_table(spark, data_dir, "stored_repos").where(F.isnotnull(score_col))
    repos = repos.select("repository", language_key(), score_col)
    language_ranks = compute_cumulative_counts(
        repos, ["language"], score_col, unit=0.01
    ).select(
        "language",
        score_col,
        "tied",
        descending_rank(score_col).alias("language_rank"),
        (F.col("at_most") / F.col("total")).alias("language_percentile"),
    )
    overall_ranks = compute_cumulative_counts(repos, [], score_col, unit=0.01).select(
        score_col, descending_rank(score_col).alias("overall_rank")
    )
    ranks = lookup_join(language_ranks, overall_ranks, [score_col])
    ranked = salted_lookup_join(repos, ranks, ["language", score_col], weight="tied")
    return ranked.select(
        *repos.columns, "language_rank", "overall_rank", "language_percentile"
    )


def repo_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's activity score per weekly run and its change from the prior one.

    The repository table stores only the latest score, so it cannot show activity trends.
    """
    joined = join_latest_responses(
        extract_listed_items(read_documents(spark, data_dir, "search_responses")),
        read_documents(spark, data_dir, "detail_responses"),
        read_documents(spark, data_dir, "commit_responses"),
    )
    # Partitions are small: one row per run for each repository.
    window = Window.partitionBy("repository").orderBy("analysis_date")
    score = F.col("activity_score")
    return compute_activity_metrics(joined).select(
        "repository",
        F.col("analysis_date").alias("run_date"),
        "language",
        "stars",
        "avg_weekly_commits",
        "open_issues",
        score,
        F.lag("analysis_date").over(window).alias("previous_run"),
        (score - F.lag(score).over(window)).alias("score_change"),
    )


def _with_rank_in_language(
    df: DataFrame, value_col: str, rank_col: str, among: DataFrame
) -> DataFrame:
    cumulative_counts = compute_cumulative_counts(among, ["language"], value_col)
    rank = descending_rank(value_col).cast("int").alias(rank_col)
    ranks = cumulative_counts.select("language", value_col, "tied", rank)
    return salted_lookup_join(df, ranks, ["language", value_col], weight="tied")


def stale_popular_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row of the append-only popular table with its latest snapshot.

    Ranks are by stars within the stored language. ``current_rank`` falls back to the stored star
    count when no snapshot provides one.
    """
    stored = read_table(spark, data_dir, "stored_popular").select(
        "name", "language", F.col("stars").alias("stored_stars")
    )
    snapshots = read_table(spark, data_dir, "repo_snapshots").where(
        F.isnotnull("stars")
    )
    current = get_latest_repos(snapshots, "stars").select(
        F.col("repository").alias("name"),
        F.col("stars").alias("current_stars"),
        F.col("fetched_at").alias("seen_at"),
    )
    star_change = F.col("current_stars").cast("bigint") - F.col("stored_stars")
    joined = stored.join(current, "name", "left").withColumn("star_change", star_change)
    repos = materialize(
        joined.withColumn("stars", F.coalesce("current_stars", "stored_stars"))
    )
    ranked = _with_rank_in_language(repos, "stored_stars", "stored_rank", among=repos)
    ranked = _with_rank_in_language(ranked, "stars", "current_rank", among=repos)
    return ranked.select(*joined.columns, "stored_rank", "current_rank")


def popular_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure run-over-run churn in each language's list of popular repositories.

    The popular table is append-only, so it cannot show churn. A listed repository is counted as
    ``stayed`` (also in the language's previous run with a valid listing), ``first_listed`` (new),
    or ``returned`` (listed again after a gap). ``dropped`` counts repositories from the previous
    run that are no longer listed.
    """
    items = filter_accepted(
        extract_popular_items(read_documents(spark, data_dir, "search_responses"))
    )
    listings = items.select("language", "name", "run_date").distinct()
    last_listed = F.lag("run_date").over(
        Window.partitionBy("language", "name").orderBy("run_date")
    )
    cohorts = listings.withColumn("last_listed", last_listed)
    cohorts = cohorts.groupBy("language", "run_date", "last_listed").count()
    run_totals = cohorts.groupBy("language", "run_date").agg(
        F.sum("count").alias("listed"),
        F.sum(F.when(F.isnull("last_listed"), F.col("count")).otherwise(0)).alias(
            "first_listed"
        ),
        F.max(F.struct("last_listed", "count")).alias("recent"),
    )
    language_window = Window.partitionBy("language").orderBy("run_date")
    is_previous_run = F.col("recent.last_listed") == F.lag("run_date").over(
        language_window
    )
    retained_count = F.when(is_previous_run, F.col("recent.count")).otherwise(0)
    return run_totals.select(
        "language",
        "run_date",
        "listed",
        retained_count.alias("stayed"),
        "first_listed",
        (F.col("listed") - retained_count - F.col("first_listed")).alias("returned"),
        (F.lag("listed", 1, 0).over(language_window) - retained_count).alias("dropped"),
    )


def weekly_star_gainers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the repositories that gained the most stars in each week.

    Each week's latest star count is compared with that of the repository's previous observed
    week, ``weeks_apart`` weeks earlier.
    """
    snapshots = read_table(spark, data_dir, "repo_snapshots").where(
        F.isnotnull("stars")
    )
    star_history = snapshots.select(
        "repository",
        utc_week_start("fetched_at").alias("week_start"),
        "stars",
        *SNAPSHOT_ORDER,
    )
    weekly_latest = latest_per_key(
        star_history, ["repository", "week_start"], SNAPSHOT_ORDER
    )
    repo_window = Window.partitionBy("repository").orderBy("week_start")
    days_apart = F.datediff("week_start", F.lag("week_start").over(repo_window))
    gains = weekly_latest.withColumns(
        {
            "gain": F.col("stars").cast("bigint") - F.lag("stars").over(repo_window),
            "weeks_apart": (days_apart / 7).cast("int"),
        }
    ).where(F.col("gain") > 0)
    top_gainers = top_per_group(
        gains, ["week_start"], [F.desc("gain"), "repository"], count
    )
    return top_gainers.select(
        "week_start", "place", "repository", "stars", "gain", "weeks_apart"
    )


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories by owner, including the most starred one and the main language.

    The owner is the part of the repository name before the slash. Ties are broken by name in
    ascending order.
    """
    owner = F.substring_index("repository", "/", 1).alias("owner")
    repo_sort_key = F.struct(
        F.isnull("stars"), -F.col("stars").cast("bigint"), "repository"
    )
    by_language = (
        read_table(spark, data_dir, "stored_repos")
        .groupBy(owner, language_key())
        .agg(
            F.count("*").alias("repos"),
            F.sum(coalesce_zero("stars")).alias("stars"),
            F.sum(coalesce_zero("total_commits_last_year")).alias("commits"),
            F.min(repo_sort_key).alias("leader"),
        )
    )
    language_sort_key = F.struct(F.isnull("language"), -F.col("repos"), "language")
    return by_language.groupBy("owner").agg(
        F.sum("repos").alias("repo_count"),
        F.sum("stars").alias("total_stars"),
        F.sum("commits").alias("total_commits"),
        F.min("leader")["repository"].alias("top_repository"),
        F.count("language").alias("language_count"),
        F.min(language_sort_key)["language"].alias("main_language"),
    )
