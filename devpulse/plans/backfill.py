"""Backfill the correlation history for every weekly run with landed data.

A weekly run is a date with a global search. Each run uses the repository table as the activity job
would have left it on that date, and the questions from the latest non-empty daily refresh.

Replaying the runs would rewrite the repository table once per week. Instead, each repository
version is assigned a validity interval and all runs are aggregated together. Only lists of dates
are collected to the driver, so their size is bounded by the number of calendar days.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.text import join_tags
from devpulse.operators.languages import filter_language_only_questions
from devpulse.operators.selection import earliest_per_key
from devpulse.plans.correlation import JOB as SCHEDULED_JOB
from devpulse.plans.correlation import (
    correlate_sums,
    question_sum_exprs,
    repo_sum_exprs,
    with_history_ids,
)
from devpulse.plans.questions import REFRESH_JOB
from devpulse.plans.repo_activity import (
    compute_activity_metrics,
    get_latest_analysis,
    join_latest_responses,
    get_latest_loaded_run_date,
    upsert_repos,
)
from devpulse.plans.run import JobStatus, Run, make_load_id
from devpulse.session import materialize
from devpulse.sources.extracts import (
    QUESTION_DEFAULTS,
    extract_listed_items,
    extract_question_items,
)
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.responses import ITEM_ORDER, filter_accepted
from devpulse.sources.tables import Table
from devpulse.sources.versions import LoadId

JOB = "weekly_backfill"

# Backfilled history rows also record their run date.
_DATED_HISTORY = schemas.make_schema(schemas.CORRELATION_HISTORY, run_date=schemas.DATE)


def _load_id_for_date(run_date: date, job: str = JOB) -> LoadId:
    return make_load_id(job, run_date.isoformat())


def _is_run_loaded(history: Table, run_date: date) -> bool:
    """Return whether the run was backfilled or loaded under a run ID that starts with its date."""
    prefixes = tuple(
        _load_id_for_date(run_date, job).writer for job in (JOB, SCHEDULED_JOB)
    )
    return any(writer.startswith(prefixes) for writer in history.last_loads())


def _get_baseline_repos(repos: Table, activity_metrics: DataFrame) -> DataFrame:
    """Return the current repositories with writes from the runs in ``activity_metrics`` reverted."""
    if not repos.was_written():
        return repos.read()
    join_keys = ["repository", "analysis_date"]
    upserted_repos = repos.read().join(activity_metrics, join_keys, "left_semi")
    seed_repos = repos.read_seed().join(upserted_repos, "repository", "left_semi")
    return (
        repos.read()
        .join(activity_metrics, join_keys, "left_anti")
        .unionByName(seed_repos)
    )


def _get_baseline_questions(questions: Table) -> DataFrame:
    """Return the current questions, or the seed data if a refresh has overwritten the table."""
    was_refreshed = any(
        writer.startswith(f"{REFRESH_JOB}/") for writer in questions.last_loads()
    )
    return questions.read_seed() if was_refreshed else questions.read()


def _collect_run_dates(df: DataFrame) -> list[date]:
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def repo_sums_by_run(
    baseline: DataFrame, activity_metrics: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Aggregate repository metrics by stored language as of each run date."""
    columns = ("repository", "language", "stars", "total_commits_last_year")
    versions = activity_metrics.select(
        *columns, F.col("analysis_date").alias("since")
    ).unionByName(baseline.select(*columns), allowMissingColumns=True)
    # A repository has at most one version per run, and its baseline version sorts first.
    valid_to = F.lead("since").over(Window.partitionBy("repository").orderBy("since"))
    by_interval = versions.withColumn("until", valid_to).groupBy(
        "language", "since", "until"
    )
    run_date = F.col("run_date")
    partial_sums = (
        by_interval.agg(*repo_sum_exprs())
        .withColumn("run_date", F.explode(F.lit(run_dates)))
        .where(F.isnull("since") | (F.col("since") <= run_date))
        .where(F.isnull("until") | (run_date < F.col("until")))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("star_sum", "star_count", "total_commits")
    ]
    return partial_sums.groupBy("run_date", "language").agg(*sum_exprs)


def get_latest_question_dates(
    responses: DataFrame, run_dates: list[date]
) -> dict[date, date | None]:
    """Map each run date to the latest date on or before it with an accepted item, or None.

    This is nearly always the latest date with any response, so those dates are parsed first.
    Earlier dates are parsed only for runs whose candidate date has no accepted items.
    """
    response_dates = _collect_run_dates(responses)

    def filter_valid_dates(days: set[date]) -> set[date]:
        selected = responses.where(F.col("run_date").isin(list(days)))
        return (
            set(_collect_run_dates(filter_accepted(extract_question_items(selected))))
            if days
            else set()
        )

    def get_latest_as_of(days: list[date] | set[date], run_date: date) -> date | None:
        return max((day for day in days if day <= run_date), default=None)

    candidates = {
        get_latest_as_of(response_dates, run_date) for run_date in run_dates
    } - {None}
    valid_dates = filter_valid_dates(candidates)
    gaps = [
        (get_latest_as_of(valid_dates, day) or date.min, day)
        for day in candidates - valid_dates
    ]
    valid_dates |= filter_valid_dates(
        {day for day in response_dates for start, end in gaps if start < day < end}
        - candidates
    )
    return {run_date: get_latest_as_of(valid_dates, run_date) for run_date in run_dates}


def question_sums_by_run(
    baseline: DataFrame,
    responses: DataFrame,
    language_tags: DataFrame,
    run_dates: list[date],
) -> DataFrame:
    """Aggregate question metrics by mapped tag string as of each run date."""
    refresh_date_by_run = get_latest_question_dates(responses, run_dates)
    columns = ("tags", "answer_count", "score", "is_answered")
    selected = responses.where(
        F.col("run_date").isin(list(set(refresh_date_by_run.values()) - {None}))
    )
    items = filter_accepted(extract_question_items(selected)).select(
        F.col("run_date").alias("day"), "question_id", *columns, *ITEM_ORDER
    )
    questions = (
        earliest_per_key(items, ["day", "question_id"], ITEM_ORDER)
        .fillna({name: QUESTION_DEFAULTS[name] for name in columns[1:]})
        .withColumn("tags", join_tags("tags"))
        .select("day", *columns)
    )
    if None in refresh_date_by_run.values():
        questions = questions.unionByName(
            baseline.select(*columns), allowMissingColumns=True
        )
    grouped = filter_language_only_questions(questions, language_tags).groupBy(
        "day", "tags"
    )
    refresh_dates = F.lit(list(refresh_date_by_run.values())).cast("array<date>")
    schedule = F.arrays_zip(F.lit(run_dates), refresh_dates).cast(
        "array<struct<run_date:date,run_day:date>>"
    )
    by_run = grouped.agg(*question_sum_exprs()).select("*", F.inline(schedule))
    return by_run.where(F.col("day").eqNullSafe(F.col("run_day"))).drop(
        "day", "run_day"
    )


def backfill_correlation(run: Run) -> JobStatus:
    """Append correlation rows for all pending weekly runs and update the repository table.

    Runs are marked as loaded in the same commit that appends their history rows. Setting
    ``first_day`` excludes earlier runs from the history, but still applies their repository
    updates. The repository table is left as of the latest requested or already loaded run, so it
    never reverts to an older state.
    """
    run_dates = _collect_run_dates(
        run.landed("search_responses").where(F.isnull("language"))
    )
    if not run_dates:
        return JobStatus.SKIPPED
    history = run.table("correlation_history", _DATED_HISTORY)
    repos = run.table("stored_repos")
    pending_dates = [
        run_date for run_date in run_dates if not _is_run_loaded(history, run_date)
    ]
    if not pending_dates:
        return JobStatus.REPEATED

    last_day = run.last_day and max(run.last_day, get_latest_loaded_run_date(repos))
    cumulative_run = replace(run, first_day=None, last_day=last_day)
    listings = extract_listed_items(cumulative_run.documents("search_responses"))
    details = cumulative_run.documents("detail_responses")
    commits = cumulative_run.documents("commit_responses")
    activity_metrics = materialize(
        compute_activity_metrics(join_latest_responses(listings, details, commits))
    )
    baseline_repos = _get_baseline_repos(repos, activity_metrics)
    upsert_repos(
        repos,
        get_latest_analysis(activity_metrics),
        *map(_load_id_for_date, pending_dates),
    )

    language_tags = read_language_tags(run.spark, run.data_dir)
    repo_sums = repo_sums_by_run(baseline_repos, activity_metrics, pending_dates)
    question_sums = question_sums_by_run(
        _get_baseline_questions(run.table("stored_questions")),
        cumulative_run.landed("question_responses"),
        language_tags,
        pending_dates,
    )
    correlations = correlate_sums(repo_sums, question_sums, language_tags, "run_date")
    history.append(
        with_history_ids(correlations, history.read(), "run_date"),
        *map(_load_id_for_date, pending_dates),
    )
    return JobStatus.LOADED


def job_weekly_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill correlation rows for every landed weekly run and return them with their run dates."""
    run = Run.start(spark, data_dir, out_dir)
    backfill_correlation(run)
    history = run.table("correlation_history", _DATED_HISTORY).read()
    return history.where(F.isnotnull("run_date")).select(
        "run_date", *schemas.CORRELATION.names
    )
