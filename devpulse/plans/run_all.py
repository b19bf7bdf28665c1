"""Run multiple jobs in dependency order, with retries."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from devpulse.plans import (
    backfill,
    correlation,
    dashboard,
    popular_repos,
    questions,
    release,
    repo_activity,
    retirement,
)
from devpulse.plans.run import JobStatus, Run
from devpulse.sources import files

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A job and its upstream dependencies, which must finish first if they are in the same run."""

    load: Callable[[Run], JobStatus]
    after: tuple[str, ...] = ()


_QUESTION_LOADS = ("question_refresh", "question_csv", "question_merge")
_REPO_LOADS = ("repo_activity", "weekly_backfill")
_TABLE_LOADS = (*_REPO_LOADS, "retire_gone_repos", *_QUESTION_LOADS)

# Topologically ordered: each job must be listed after its dependencies.
JOBS = {
    "popular_repos": Job(popular_repos.load_popular_repos),
    "weekly_backfill": Job(backfill.backfill_correlation),
    "repo_activity": Job(repo_activity.load_repo_activity, ("weekly_backfill",)),
    "retire_gone_repos": Job(retirement.retire_repos, ("popular_repos", *_REPO_LOADS)),
    "question_refresh": Job(questions.refresh_questions),
    "question_csv": Job(questions.load_question_csv, _QUESTION_LOADS[:1]),
    "question_merge": Job(questions.merge_question_snapshots, _QUESTION_LOADS[:2]),
    "language_correlation": Job(correlation.append_correlation, _TABLE_LOADS),
    "dashboard": Job(dashboard.load_dashboard, (*_TABLE_LOADS, "language_correlation")),
    "dashboard_by_tag": Job(
        dashboard.load_dashboard_by_tag, (*_TABLE_LOADS, "language_correlation")
    ),
    "publish_tables": Job(
        release.publish_release,
        ("popular_repos", *_TABLE_LOADS, "language_correlation"),
    ),
}

SCHEDULED_JOBS = (
    "popular_repos",
    "repo_activity",
    "question_refresh",
    "language_correlation",
    "dashboard",
)


class JobResult(NamedTuple):
    """A job's outcome. ``error`` is set if it failed or was skipped after an upstream failure."""

    outcome: JobStatus
    error: Exception | None = None


class RunFailed(RuntimeError):
    """A job in the run failed after exhausting its retries."""


def _run_with_retries(
    run: Run, name: str, retries: int, retry_delay: float
) -> JobResult:
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(retry_delay)
        try:
            return JobResult(JOBS[name].load(run))
        except Exception as error:
            logger.exception("Job %s failed in attempt %d", name, attempt + 1)
            last_error = error
    return JobResult(JobStatus.FAILED, last_error)


def _write_run_report(run: Run, results: dict[str, JobResult]) -> None:
    """Log the job outcomes and write them to a new JSON file in the run's ``reports`` directory."""
    report = {}
    for name, (outcome, error) in results.items():
        logger.info("Run %s, job %s: %s", run.run_id, name, outcome)
        report[name] = {"outcome": outcome, "error": str(error) if error else None}
    path = f"{run.folder}/reports/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json"
    files.create_text_atomically(run.spark, path, json.dumps(report, indent=1))


def run_jobs(
    run: Run,
    job_names: Iterable[str] = SCHEDULED_JOBS,
    retries: int = 3,
    retry_delay: float = 0,
) -> dict[str, JobResult]:
    """Run the given jobs, concurrently where dependencies allow, and report each result.

    A failed job is retried after ``retry_delay`` seconds. If it exhausts its retries, its
    downstream jobs are skipped. Jobs already loaded in this run are not repeated.
    """
    run.claim_days()
    ordered_names = sorted(set(job_names), key=list(JOBS).index)
    futures: dict[str, Future[JobResult]] = {}

    def run_when_ready(name: str) -> JobResult:
        for upstream in JOBS[name].after:
            if upstream in futures and futures[upstream].result().error:
                return JobResult(
                    JobStatus.SKIPPED, RunFailed(f"{upstream} did not finish")
                )
        return _run_with_retries(run, name, retries, retry_delay)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name in ordered_names:
            futures[name] = pool.submit(
                inheritable_thread_target(run.spark)(run_when_ready), name
            )
    results = {name: future.result() for name, future in futures.items()}
    _write_run_report(run, results)
    return results


def job_run_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the five scheduled jobs on the landed responses and return the resulting dashboard."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    for name, result in run_jobs(run).items():
        if result.outcome is JobStatus.FAILED:
            raise RunFailed(f"Job {name} failed in run {run.run_id}") from result.error
    return run.table("dashboard").read()
