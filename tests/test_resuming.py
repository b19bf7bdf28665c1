"""Tests for job failures, retries and resuming interrupted runs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from devpulse.plans import run_all
from devpulse.plans.backfill import backfill_correlation, job_weekly_backfill
from devpulse.plans.correlation import job_language_correlation
from devpulse.plans.run import JobStatus, Run
from devpulse.plans.run_all import RunFailed, job_run_all, run_jobs
from tests.builders import date_at, page, question_document, make_response, write_inputs
from tests.compare import collect_tuples


@pytest.fixture
def scripted_jobs(monkeypatch):
    """Replace each job with a stub that records its calls and fails a given number of times."""
    calls = []

    def stub_jobs(**failure_counts: int) -> list[str]:
        for name, job in run_all.JOBS.items():

            def load(run: Run, name: str = name) -> JobStatus:
                calls.append(name)
                if calls.count(name) <= failure_counts.get(name, 0):
                    raise OSError("storage is away")
                return JobStatus.LOADED

            monkeypatch.setitem(run_all.JOBS, name, job._replace(load=load))
        return calls

    return stub_jobs


def test_failed_job_is_retried_before_downstream_jobs_start(spark, scripted_jobs):
    calls = scripted_jobs(repo_activity=2)
    results = run_jobs(Run.start(spark, "unused"), retries=2)
    assert {result.outcome for result in results.values()} == {JobStatus.LOADED}
    assert [
        name for name in calls if name not in ("popular_repos", "question_refresh")
    ] == [
        *["repo_activity"] * 3,
        "language_correlation",
        "dashboard",
    ]


def test_exhausted_retries_skip_only_downstream_jobs(spark, scripted_jobs, out_dir):
    calls = scripted_jobs(question_refresh=99)
    results = run_jobs(Run.start(spark, "unused", out_dir, "weekly"), retries=1)
    assert {name: result.outcome for name, result in results.items()} == {
        "popular_repos": JobStatus.LOADED,
        "repo_activity": JobStatus.LOADED,
        "question_refresh": JobStatus.FAILED,
        "language_correlation": JobStatus.SKIPPED,
        "dashboard": JobStatus.SKIPPED,
    }
    assert not {"language_correlation", "dashboard"} & set(calls)
    (report_path,) = Path(out_dir).glob("runs/weekly/reports/*.json")
    expected_failure = {"outcome": "failed", "error": "storage is away"}
    assert json.loads(report_path.read_text())["question_refresh"] == expected_failure
    with pytest.raises(RunFailed, match="question_refresh"):
        job_run_all(spark, "unused")


def test_backfill_skips_week_loaded_by_scheduled_run(spark, tmp_path, out_dir):
    data_dir = write_inputs(
        tmp_path,
        search_responses=[make_response(day, page(), on=day) for day in (0, 7)],
        stored_repos=[{"repository": "a/b", "id": 1, "language": "Go"}],
        stored_questions=[{"question_id": 1, "tags": "go"}],
        language_tags=None,
    )
    job_language_correlation(spark, data_dir, out_dir, run_id=date_at(0).isoformat())
    assert collect_tuples(
        job_weekly_backfill(spark, data_dir, out_dir), "run_date"
    ) == [(date_at(7),)]


def test_backfill_uses_latest_day_with_valid_questions(spark, tmp_path):
    def make_question_response(day: int, count: int) -> dict:
        return make_response(
            day, page(*map(question_document, range(count))), on=day, tag="python"
        )

    data_dir = write_inputs(
        tmp_path,
        search_responses=[
            make_response(day, None, on=day, status=502) for day in (0, 7, 14, 21)
        ],
        question_responses=[
            make_question_response(2, 2),
            make_question_response(3, 3),
            make_question_response(7, 0),
            make_question_response(13, 0),
            make_question_response(21, 4),
        ],
        stored_repos=[{"repository": "a/b", "id": 1, "language": "Python"}],
        stored_questions=[{"question_id": 1, "tags": "python"}],
        language_tags=[{"language": "python", "tag": "python"}],
    )
    assert collect_tuples(
        job_weekly_backfill(spark, data_dir), "run_date", "question_count"
    ) == [
        (date_at(0), 1),
        (date_at(7), 3),
        (date_at(14), 3),
        (date_at(21), 4),
    ]
