"""Weekly job: compute activity scores for the repositories returned by the global search.

Each run lists repositories, then requests their details and weekly commits. The three response
types land separately and are joined here.

Within a run, the latest response to each request is used. A repository is skipped if a response is
missing, its detail response is an error or its commit statistics are still pending. Any other
invalid commit response is treated as zero commits. Each repository's output row comes from the
latest run in which it was not skipped.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.metrics import activity_score, commits_per_star, ratio_or_zero
from devpulse.operators.selection import latest_per_key
from devpulse.plans.run import JobStatus, Run
from devpulse.session import cached
from devpulse.sources.extracts import (
    DETAIL_FIELDS,
    extract_commit_totals,
    extract_listed_items,
    extract_repo_details,
)
from devpulse.sources.responses import (
    COMMITS,
    DETAILS,
    HTTP_PENDING,
    RESPONSE_ORDER,
    filter_accepted,
    to_quarantine_rows,
)
from devpulse.sources.tables import Table
from devpulse.sources.versions import LoadId

JOB = "repo_activity"

# Sort order for assigning IDs to new repositories.
ID_ORDER = ("analysis_date", "repository")

# Load metadata key for the table's high-water mark: the latest loaded run date, in epoch days.
_LATEST_RUN_KEY = "newest_run"
_REQUEST_KEYS = ("run_date", "repository")


def _get_latest_response(
    responses: DataFrame, output_col: str, *fields: str
) -> DataFrame:
    latest = F.max_by(F.struct("response_id", *fields), F.struct(*RESPONSE_ORDER))
    return responses.groupBy(*_REQUEST_KEYS).agg(latest.alias(output_col))


def _with_skip_reason(
    listings: DataFrame, details: DataFrame, commits: DataFrame
) -> DataFrame:
    skip_reason = (
        F.when(F.isnull("detail"), "detail_missing")
        .when(F.isnotnull("detail.reason"), "detail_error")
        .when(F.isnull("commits"), "commits_missing")
        .when(F.col("commits.status") == HTTP_PENDING, "commits_pending")
    )
    requests = filter_accepted(listings).select(*_REQUEST_KEYS).distinct()
    joined = requests.join(details, list(_REQUEST_KEYS), "left").join(
        commits, list(_REQUEST_KEYS), "left"
    )
    return joined.withColumn("reason", skip_reason)


def join_latest_responses(
    listings: DataFrame, details: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return one row per run and listed repository, with its latest ``detail`` and ``commits``.

    ``reason`` holds the skip reason, or null if the repository can be analysed in that run.
    """
    commit_fields = ("status", "reason", "payload", "total_commits", "week_count")
    return _with_skip_reason(
        listings,
        _get_latest_response(
            extract_repo_details(details), "detail", "reason", "payload", *DETAIL_FIELDS
        ),
        _get_latest_response(extract_commit_totals(commits), "commits", *commit_fields),
    )


def get_skip_reasons(
    listings: DataFrame, details: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the same ``reason`` as ``join_latest_responses`` without parsing commit bodies."""
    return _with_skip_reason(
        listings,
        _get_latest_response(extract_repo_details(details), "detail", "reason"),
        _get_latest_response(commits, "commits", "status"),
    ).select(*_REQUEST_KEYS, "reason")


def compute_activity_metrics(joined_responses: DataFrame) -> DataFrame:
    """Compute activity metrics per run and repository, excluding skipped repositories."""
    total_commits = F.col("commits.total_commits")
    metrics = filter_accepted(joined_responses).select(
        "repository",
        *(f"detail.{name}" for name in DETAIL_FIELDS),
        F.col("run_date").alias("analysis_date"),
        total_commits.try_cast("int").alias("total_commits_last_year"),
        ratio_or_zero(total_commits, "commits.week_count", schemas.DECIMAL_2).alias(
            "avg_weekly_commits"
        ),
        commits_per_star(total_commits, "detail.stars").alias("commits_per_star"),
    )
    return metrics.withColumn(
        "activity_score", activity_score("avg_weekly_commits", "open_issues")
    )


def get_latest_analysis(activity_metrics: DataFrame) -> DataFrame:
    """Return the latest analysis row for each repository."""
    return latest_per_key(activity_metrics, ["repository"], ["analysis_date"])


def get_activity_rejects(listings: DataFrame, joined_responses: DataFrame) -> DataFrame:
    """Return quarantine rows for failed searches, skipped repositories and invalid commit bodies."""

    def select_by_error_source(
        detail_value: Column | str, commits_value: Column | str
    ) -> Column:
        return F.when(F.col("reason").startswith("detail"), detail_value).otherwise(
            commits_value
        )

    reject_candidates = joined_responses.select(
        select_by_error_source(DETAILS.table, COMMITS.table).alias("source_table"),
        "run_date",
        F.col("repository").alias("request_key"),
        select_by_error_source(
            F.col("detail.response_id"), F.col("commits.response_id")
        ).alias("response_id"),
        F.lit(None).cast("int").alias("item_index"),
        F.coalesce("reason", F.concat(F.lit("commits_"), "commits.reason")).alias(
            "reason"
        ),
        select_by_error_source(F.col("detail.payload"), F.col("commits.payload")).alias(
            "payload"
        ),
    )
    return to_quarantine_rows(listings).unionByName(
        reject_candidates.where(F.isnotnull("reason"))
    )


def upsert_repos(table: Table, updates: DataFrame, *load_ids: LoadId) -> None:
    """Upsert repositories, assigning IDs to new ones in run date order."""
    with cached(updates):
        (max_epoch_day,) = updates.agg(F.max(F.unix_date("analysis_date"))).first()
        watermark = LoadId(_LATEST_RUN_KEY, max_epoch_day or 0)
        table.upsert(
            updates, ID_ORDER, *load_ids, *([] if table.has(watermark) else [watermark])
        )


def get_latest_loaded_run_date(table: Table) -> date:
    """Return the latest run date loaded into the repository table, or the Unix epoch if none."""
    return date(1970, 1, 1) + timedelta(table.last_loads().get(_LATEST_RUN_KEY, 0))


def load_repo_activity(run: Run) -> JobStatus:
    """Upsert the latest analysis of every listed repository."""
    table = run.table("stored_repos")
    load_id = run.load(JOB)
    if table.has(load_id):
        return JobStatus.REPEATED
    table.create()
    extract = run.hand_off(JOB, schemas.REPO_ANALYSIS)
    if extract.is_empty():
        details = run.documents(DETAILS.table)
        commits = run.documents(COMMITS.table)
        with (
            cached(extract_listed_items(run.documents("search_responses"))) as listings,
            cached(
                join_latest_responses(listings, details, commits)
            ) as joined_responses,
        ):
            run.quarantine(JOB).replace(
                get_activity_rejects(listings, joined_responses)
            )
            extract.replace(
                get_latest_analysis(compute_activity_metrics(joined_responses))
            )
    if extract.is_empty():
        return JobStatus.SKIPPED
    upsert_repos(table, extract.read(), load_id)
    return JobStatus.LOADED


def job_repo_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score the listed repositories, upsert them into the repository table, and return it."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    load_repo_activity(run)
    return run.table("stored_repos").read()
