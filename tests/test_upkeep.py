"""Tests for archiving repositories that return 404 and publishing tables as files."""

from __future__ import annotations

import pytest

from devpulse import schemas
from devpulse.plain_sql import load_sql
from devpulse.plans import release
from devpulse.plans.release import (
    ReleaseVerificationError,
    job_publish_tables,
    open_release_store,
)
from devpulse.plans.retirement import open_archive_table, job_retire_gone_repos
from devpulse.plans.run import Run
from tests.builders import SimulatedCrash, timestamp_at, make_response, write_inputs
from tests.compare import run_duckdb_query, read_table_rows, collect_tuples


def test_deleted_repos_are_archived_exactly_once_across_crashes(
    spark, tmp_path, stop_around_commits
):
    responses_by_repo = {
        "gone": [
            (404, None),
            (200, {}),
            (404, {}),
            (200, {"message": "x"}),
            (500, {}),
            (404, ""),
        ],
        "back": [(404, None), (200, {})],
        "down": [(200, {}), (502, None)],
    }
    repo_names = [*responses_by_repo, "GONE"]
    data_dir = write_inputs(
        tmp_path,
        detail_responses=[
            make_response(
                10 * repo_index + response_index, body, repository=name, status=status
            )
            for repo_index, (name, responses) in enumerate(responses_by_repo.items())
            for response_index, (status, body) in enumerate(responses)
        ],
        stored_repos=[
            {"repository": name, "id": repo_id}
            for repo_id, name in enumerate(repo_names)
        ],
        stored_popular=[{"name": "gone", "stars": 5}],
    )
    assert collect_tuples(job_retire_gone_repos(spark, data_dir).drop("language")) == [
        ("stored_popular", "gone", 5, "retired", timestamp_at(seconds=2)),
        *(
            ("stored_repos", name, None, "kept", None)
            for name in ("GONE", "back", "down")
        ),
        ("stored_repos", "gone", None, "retired", timestamp_at(seconds=2)),
    ]

    stop_around_commits()
    for _ in range(8):
        with pytest.raises(SimulatedCrash):
            job_retire_gone_repos(spark, data_dir, data_dir)
    assert (
        collect_tuples(job_retire_gone_repos(spark, data_dir, data_dir), "action")
        == [("kept",)] * 3
    )
    run = Run.start(spark, data_dir, data_dir)
    assert collect_tuples(
        open_archive_table(run, "stored_repos").read(), "repository", "id"
    ) == [("gone", 0)]
    archived_popular_df = open_archive_table(run, "stored_popular").read()
    assert collect_tuples(archived_popular_df, "stars", "gone_since") == [
        (5, timestamp_at(seconds=2))
    ]


def test_manifest_matches_table_column_statistics(spark, any_dir):
    rows_by_table = {
        table_name: read_table_rows(any_dir, table_name) for table_name in schemas.KEYS
    }
    rows_by_table["dashboard"] = run_duckdb_query(any_dir, load_sql("job_dashboard"))
    expected = []
    for table_name, rows in rows_by_table.items():
        for field in schemas.TABLES[table_name]:
            non_empty_values = [
                row[field.name] for row in rows if row[field.name] not in (None, "")
            ]
            total_length = (
                sum(map(len, non_empty_values))
                if field.dataType == schemas.TEXT
                else None
            )
            expected.append(
                (
                    table_name,
                    field.name,
                    len(rows),
                    len(rows) - len(non_empty_values),
                    total_length,
                )
            )
    assert collect_tuples(job_publish_tables(spark, any_dir)) == sorted(expected)


def test_failed_verification_preserves_previous_release(
    spark, tmp_path, messy_dir, out_dir, monkeypatch
):
    title = ' "Größe",\r\n日本語\\ '
    data_dir = write_inputs(
        tmp_path, stored_questions=[{"question_id": 1, "title": title}]
    )
    manifest = collect_tuples(job_publish_tables(spark, data_dir, out_dir))
    assert ("dashboard", "language", 0, 0, 0) in manifest

    with monkeypatch.context() as patch, pytest.raises(ReleaseVerificationError):
        original_read_csv = release.read_csv
        patch.setattr(
            release, "read_csv", lambda *args: original_read_csv(*args).limit(1)
        )
        job_publish_tables(spark, messy_dir, out_dir)
    release_store = open_release_store(Run.start(spark, data_dir, out_dir))
    assert collect_tuples(release_store.read("stored_questions"), "title") == [(title,)]
    assert release_store.read("stored_popular").isEmpty()
