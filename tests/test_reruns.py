"""Test batch and streaming jobs against tables already loaded by earlier runs."""

from __future__ import annotations

import pytest

from devpulse.catalog import QUERIES
from devpulse.plans.backfill import backfill_correlation
from devpulse.plans.questions import job_load_question_csv
from devpulse.plans.repo_activity import load_repo_activity
from devpulse.plans.run import JobStatus, Run, RunMismatch
from devpulse.plans.run_all import job_run_all
from devpulse.schemas import KEYS
from devpulse.sources.tables import open_table, read_table
from tests.builders import (
    make_commit_weeks,
    date_at,
    page,
    question_document,
    repo_document,
    make_response,
    write_inputs,
)
from tests.compare import collect_tuples


def make_weekly_responses(*weekly_stars: dict[str, int]) -> dict[str, list[dict]]:
    """Build response tables from one ``{repository: stars}`` mapping per weekly run."""
    observations = [
        (7 * week, *repo)
        for week, repos in enumerate(weekly_stars)
        for repo in repos.items()
    ]
    tables = {"search_responses": [], "detail_responses": [], "commit_responses": []}
    for response_id, (day_offset, name, stars) in enumerate(observations):
        bodies = (
            page(repo_document(name)),
            repo_document(name, stars),
            make_commit_weeks(1),
        )
        for rows, body in zip(tables.values(), bodies):
            rows.append(make_response(response_id, body, day_offset, repository=name))
    return tables


def read_stars_by_repo(spark, data_dir: str) -> dict[str, int]:
    return dict(
        collect_tuples(
            read_table(spark, data_dir, "stored_repos"), "repository", "stars"
        )
    )


@pytest.mark.parametrize("has_starting_files", [True, False])
def test_jobs_and_streams_with_separate_output_dir_start_from_current_tables(
    spark, tmp_path, out_dir, has_starting_files
):
    seed_tables = {"stored_questions": [{"question_id": 1}]}
    data_dir = write_inputs(
        tmp_path,
        question_responses=[
            make_response(1, page(*map(question_document, (7, 8))), tag="python")
        ],
        language_tags=None,
        **make_weekly_responses({"a/b": 8}),
        **(seed_tables if has_starting_files else dict.fromkeys(KEYS)),
    )
    job_run_all(spark, data_dir, data_dir)
    repos_table = open_table(spark, data_dir, "stored_repos")
    repos_table.upsert(
        repos_table.read().replace({"a/b": "only/stored", "Python": "Go"}),
        ["repository"],
    )

    def run_query(name: str, *columns: str) -> list[tuple]:
        target_dir = out_dir if has_starting_files else None
        return collect_tuples(QUERIES[name](spark, data_dir, target_dir), *columns)

    assert run_query("question_csv_export", "question_id") == [(7,), (8,)]
    assert run_query("job_dashboard", "language") == [("Go",), ("Python",)]
    by_tag = run_query(
        "job_dashboard_by_tag", "language", "question_count", "questions_per_star"
    )
    assert by_tag == [("go", 0, None), ("python", 2, 0.25)]
    assert run_query("job_language_correlation", "language", "question_count") == [
        ("python", 2)
    ]
    assert run_query("stream_repo_upsert", "repository") == [("a/b",), ("only/stored",)]
    assert read_table(spark, data_dir, "correlation_history").count() == 1


def test_first_write_to_separate_output_dir_pins_seed_rows(spark, tmp_path, out_dir):
    data_dir = write_inputs(tmp_path, correlation_history=[{"id": 1}])

    def append_and_read_ids(row_id: int, target_dir: str) -> list[tuple]:
        history_table = open_table(spark, data_dir, "correlation_history", target_dir)
        history_table.append(history_table.read_seed().replace(1, row_id))
        return collect_tuples(history_table.read(), "id")

    append_and_read_ids(2, f"{data_dir}/")
    append_and_read_ids(30, out_dir)
    assert append_and_read_ids(4, data_dir) == [(1,), (2,), (4,)]
    assert append_and_read_ids(50, out_dir) == [(1,), (2,), (30,), (50,)]


def test_backfill_does_not_overwrite_newer_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        **make_weekly_responses(
            {"a/b": 100, "a/early": 50}, {"a/b": 800, "a/late": 1}, {"a/b": 900}
        ),
        stored_questions=[{"question_id": 1, "tags": "python"}],
        language_tags=None,
    )
    load_repo_activity(
        Run(spark, data_dir, data_dir, "second_week", date_at(7), date_at(7))
    )
    backfill_correlation(Run.start(spark, data_dir, data_dir, last_day=date_at(0)))
    assert read_stars_by_repo(spark, data_dir) == {
        "a/b": 800,
        "a/early": 50,
        "a/late": 1,
    }
    assert collect_tuples(
        read_table(spark, data_dir, "correlation_history"), "avg_stars"
    ) == [(75,)]
    assert (
        backfill_correlation(Run.start(spark, data_dir, last_day=date_at(0)))
        is JobStatus.REPEATED
    )


def test_different_date_ranges_load_on_same_day(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, **make_weekly_responses({"a/b": 100}, {"a/c": 800})
    )

    def load_day(day_offset: int, run_id: str | None = None) -> JobStatus:
        return load_repo_activity(
            Run.start(
                spark,
                data_dir,
                data_dir,
                run_id,
                date_at(day_offset),
                date_at(day_offset),
            )
        )

    assert [load_day(0), load_day(7), load_day(7)] == [
        JobStatus.LOADED,
        JobStatus.LOADED,
        JobStatus.REPEATED,
    ]
    assert read_stars_by_repo(spark, data_dir) == {"a/b": 100, "a/c": 800}
    with pytest.raises(RunMismatch, match="2025-01-12"):
        load_day(
            7,
            Run.start(
                spark, data_dir, first_day=date_at(0), last_day=date_at(0)
            ).run_id,
        )


def test_csv_load_without_valid_records_empties_question_table(spark, tmp_path):
    records = [{"record_id": 1, "csv_text": "too,few"}]
    data_dir = write_inputs(
        tmp_path, stored_questions=[{"question_id": 1}], question_csv=records
    )
    assert job_load_question_csv(spark, data_dir).isEmpty()


def test_backfill_without_stored_or_analyzed_repos_loads_no_rows(spark, tmp_path):
    run = Run.start(
        spark, write_inputs(tmp_path, search_responses=[make_response(1, page())])
    )
    assert backfill_correlation(run) is JobStatus.LOADED
    assert run.table("stored_repos").read().isEmpty()
