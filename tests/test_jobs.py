"""Tests for each job, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from devpulse import schemas
from devpulse.plans import (
    correlation,
    dashboard,
    exports,
    popular_repos,
    questions,
    repo_activity,
)
from devpulse.plans.repo_history import repo_history_versions
from devpulse.plans.run import JobStatus, Run
from devpulse.sources.tables import TableNotReady, read_table
from tests.builders import (
    timestamp_at,
    make_commit_weeks,
    date_at,
    append_parquet_file,
    page,
    question_document,
    repo_document,
    make_response,
    make_snapshot,
    make_tagged_questions,
    write_inputs,
)
from tests.compare import collect_tuples


@pytest.fixture
def start(spark, tmp_path, out_dir):
    """Return a function that writes the given input tables and creates a run over them."""
    return lambda **tables: Run(
        spark, write_inputs(tmp_path, **tables), out_dir, "first"
    )


def test_popular_load_keeps_first_valid_record_per_name(start):
    first_page = page(
        repo_document("a/new", forks=None),
        repo_document("a/new", 5, 0, updated_at="lately"),
        repo_document("a/new", 6),
        repo_document("a/stored", 99),
    )
    run = start(
        stored_popular=[{"name": "a/stored", "stars": 1}],
        search_responses=[
            make_response(
                1, page(repo_document("a/failed")), language="go", status=503
            ),
            make_response(2, page(repo_document("a/global"))),
            make_response(
                3,
                page(repo_document("a/new", 7)),
                language="rust",
                fetched_at=timestamp_at(hours=1),
            ),
            *[make_response(4, first_page, language="go")] * 2,
        ],
    )
    assert popular_repos.load_popular_repos(run) is JobStatus.LOADED
    assert collect_tuples(run.table("stored_popular").read()) == [
        ("a/new", "go", 5, 0, 5, None, Decimal(5)),
        ("a/stored", None, 1, None, None, None, None),
    ]
    rejects_df = run.quarantine(popular_repos.JOB).read()
    assert collect_tuples(rejects_df, "response_id", "item_index", "reason") == [
        (1, None, "status"),
        (4, 0, "missing_forks_count"),
    ]


def test_activity_load_scores_repos_and_quarantines_failures(start):
    responses = {
        "a/good": (repo_document("a/renamed", 8), make_commit_weeks(1, None, 3), 200),
        "a/bare": ({"language": None}, {"message": "too large"}, 200),
        "a/gone": ({"message": "not found"}, make_commit_weeks(1), 200),
        "a/slow": (repo_document("a/slow"), {}, 202),
    }
    run = start(
        stored_repos=[
            {"repository": "a/good", "id": 3},
            {"repository": "a/slow", "id": 7},
        ],
        search_responses=[
            make_response(1, page(*map(repo_document, [*responses, "a/unasked"])))
        ],
        detail_responses=[
            make_response(n, detail, repository=name)
            for n, (name, (detail, _, _)) in enumerate(responses.items())
        ],
        commit_responses=[
            make_response(n, weeks, repository=name, status=status)
            for n, (name, (_, weeks, status)) in enumerate(responses.items())
        ],
    )
    repo_activity.load_repo_activity(run)
    per_week = Decimal("1.33")
    per_star = Decimal("0.5")
    score = Decimal("2.8")
    assert collect_tuples(run.table("stored_repos").read()) == [
        ("a/bare", 8, 0, 0, 0, 0, 0, "Unknown", None, date_at(0), 0, 0),
        (
            "a/good",
            3,
            8,
            4,
            4,
            per_week,
            5,
            "Python",
            timestamp_at(),
            date_at(0),
            per_star,
            score,
        ),
        ("a/slow", 7, *[None] * 10),
    ]
    assert dict(
        collect_tuples(
            run.quarantine(repo_activity.JOB).read(), "request_key", "reason"
        )
    ) == {
        "a/bare": "commits_message",
        "a/gone": "detail_error",
        "a/slow": "commits_pending",
        "a/unasked": "detail_missing",
    }


def test_refresh_overwrites_all_questions_and_fills_defaults(start):
    question_page = page(
        question_document(None),
        {"question_id": 2**40, "creation_date": 0},
        question_document(2, title="a &amp; b", tags=["x", None, "x"]),
        question_document(2, title="later copy"),
    )
    run = start(
        stored_questions=make_tagged_questions("old"),
        question_responses=[make_response(1, question_page, tag="python", status=502)],
    )
    questions.refresh_questions(run)
    assert collect_tuples(run.table("stored_questions").read()) == [
        (2, "a &amp; b", "x,x", 8, 1, 3, date(2023, 11, 14), True, Decimal("0.125")),
        (2**40, "", "", 0, 0, 0, date(1970, 1, 1), False, 0),
    ]
    rejects_df = run.quarantine(questions.REFRESH_JOB).read()
    assert collect_tuples(rejects_df, "item_index", "reason") == [
        (0, "missing_question_id")
    ]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (popular_repos.load_popular_repos, "stored_popular"),
        (repo_activity.load_repo_activity, "stored_repos"),
        (questions.refresh_questions, "stored_questions"),
        (questions.load_question_csv, "stored_questions"),
    ],
)
def test_job_skips_write_without_valid_input(start, load, table):
    unusable_responses = [
        make_response(1, "<html>", status=502),
        make_response(2, page(), language="go"),
    ]
    run = start(
        search_responses=unusable_responses, question_responses=None, question_csv=None
    )
    assert load(run) is JobStatus.SKIPPED
    assert not Path(run.out_dir, table).exists()


def test_skipped_job_loads_new_input_on_rerun(start):
    run = start(stored_popular=None)
    assert popular_repos.load_popular_repos(run) is JobStatus.SKIPPED
    append_parquet_file(
        run.data_dir,
        "search_responses",
        [make_response(1, page(repo_document("a/b")), language="r")],
    )
    assert popular_repos.load_popular_repos(run) is JobStatus.LOADED
    assert collect_tuples(run.table("stored_popular").read(), "name") == [("a/b",)]


def test_run_filters_input_by_date_range(spark, tmp_path, out_dir):
    responses = [
        make_response(n, page(question_document(n)), on=n, tag="java") for n in range(4)
    ]
    data_dir = write_inputs(tmp_path, question_responses=responses)
    run = Run(
        spark, data_dir, out_dir, "monday", first_day=date_at(1), last_day=date_at(2)
    )
    questions.refresh_questions(run)
    assert collect_tuples(run.table("stored_questions").read(), "question_id") == [
        (1,),
        (2,),
    ]


def test_run_id_rejects_path_traversal(spark):
    with pytest.raises(ValueError):
        Run(spark, "data", "out", "../elsewhere")


def test_correlation_groups_by_raw_language_and_appends_once_per_run(spark, start):
    repos = [
        ("Python", 1),
        ("Python", 2),
        ("python\t", 0),
        ("C#", 5),
        ("Dart", 5),
        (None, 5),
    ]
    question_rows = [("python", answered) for answered in (True, False, None)]
    question_rows += [("python,c#", True), ("c#", True), ("dart", True)]
    run = start(
        stored_repos=[
            {
                "repository": f"a/{n}",
                "language": name,
                "stars": stars,
                "total_commits_last_year": 2,
            }
            for n, (name, stars) in enumerate(repos)
        ],
        stored_questions=[
            {"question_id": n, "tags": tags, "answer_count": n, "is_answered": answered}
            for n, (tags, answered) in enumerate(question_rows)
        ],
        language_tags=[
            {"language": "python", "tag": "python"},
            {"language": "c#", "tag": "c-sharp"},
        ],
        correlation_history=[{"id": 10, "language": "go"}],
    )
    for run_id in ("first", "second", "first"):
        result_df = correlation.job_language_correlation(
            spark, run.data_dir, run.out_dir, run_id
        )
        assert collect_tuples(result_df) == [
            ("python", 0, 2, 3, 1, None, Decimal("0.3333"), None, Decimal("0.67")),
            (
                "python",
                Decimal("1.5"),
                4,
                3,
                1,
                None,
                Decimal("0.3333"),
                2,
                Decimal("1.33"),
            ),
        ]
    history = collect_tuples(run.table("correlation_history").read(), "id", "language")
    assert history == [(10, "go"), *((row_id, "python") for row_id in range(11, 15))]


@pytest.mark.parametrize(
    "load", [correlation.append_correlation, dashboard.load_dashboard]
)
def test_job_raises_if_input_table_is_missing(start, load):
    with pytest.raises(TableNotReady):
        load(start(stored_repos=None))


def test_dashboard_counts_joined_rows_and_by_tag_variant_counts_questions(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        stored_repos=[
            {"repository": f"a/{stars}", "language": language, "stars": stars}
            for language, stars in (("go", 1), ("go", 3), ("Go", 8))
        ],
        stored_questions=make_tagged_questions(
            "go", "web, go", "go, go", "web,go", "", None
        ),
        correlation_history=[
            {"id": row_id, "language": "go", "questions_per_star": Decimal(ratio)}
            for row_id, ratio in enumerate(["0.5", "0.5", "0.25"])
        ],
    )
    dashboard_df = dashboard.job_dashboard(spark, data_dir)
    assert dashboard_df.schema == schemas.DASHBOARD
    assert collect_tuples(dashboard_df) == [
        ("Go", 8, None, 0, None, None),
        ("go", 2, None, 6, None, 0.25),
        ("go", 2, None, 12, None, 0.5),
    ]
    by_tag_df = dashboard.job_dashboard_by_tag(spark, data_dir)
    assert collect_tuples(by_tag_df) == [("go", 3, 4, None, 4, None, 0.25)]


def test_question_upsert_is_idempotent(spark, messy_dir, out_dir):
    first_df = questions.merge_question_upsert(spark, messy_dir, out_dir, "first")
    second_df = questions.merge_question_upsert(spark, messy_dir, out_dir, "second")
    assert collect_tuples(first_df.drop("action")) == collect_tuples(
        second_df.drop("action")
    )
    assert set(collect_tuples(second_df, "action")) == {("kept",), ("unchanged",)}


@pytest.mark.parametrize("hot_share", [0, 100], ids=["all hot", "none hot"])
def test_history_keeps_snapshots_with_nulls_and_counts_duplicates_once(
    spark, tmp_path, monkeypatch, hot_share
):
    def make_row(
        snapshot_id: int | None, hour: int | None, name: str | None, stars: int | None
    ) -> dict:
        return make_snapshot(
            snapshot_id, hour and timestamp_at(hours=hour), repository=name, stars=stars
        )

    # These invalid snapshots are synthetic.
    snapshots = [
        *(make_row(1, 1, None, 5), make_row(2, 2, None, 5), make_row(3, 3, None, None)),
        *(
            make_row(4, None, "a/b", None),
            make_row(5, 1, "a/b", None),
            make_row(None, 1, "a/b", 9),
        ),
        *(
            make_row(6, None, "a/c", 1),
            make_row(7, 1, "a/c", 2),
            make_row(7, 2, "a/c", 1),
        ),
    ]
    monkeypatch.setattr("devpulse.operators.skew._HOT_SHARE", hot_share)
    history_df = repo_history_versions(
        spark, write_inputs(tmp_path, repo_snapshots=snapshots * 2)
    )
    assert collect_tuples(
        history_df, "repository", "valid_from", "valid_to", "stars", "sightings"
    ) == [
        (None, timestamp_at(hours=1), timestamp_at(hours=3), 5, 2),
        (None, timestamp_at(hours=3), None, None, 1),
        ("a/b", timestamp_at(hours=1), None, None, 2),
        ("a/c", None, timestamp_at(hours=1), 1, 1),
        ("a/c", timestamp_at(hours=1), timestamp_at(hours=2), 2, 1),
        ("a/c", timestamp_at(hours=2), None, 1, 1),
    ]


def test_export_overwrites_previous_export(spark, messy_dir, tmp_path, out_dir):
    exports.question_csv_export(spark, messy_dir, out_dir)
    data_dir = write_inputs(tmp_path, stored_questions=make_tagged_questions("NA", ""))
    exported_df = exports.question_csv_export(spark, data_dir, out_dir)
    assert collect_tuples(exported_df, "question_id", "tags") == [(1, "NA"), (2, None)]


def test_rearchiving_one_day_preserves_other_partitions(spark, start):
    def make_row(snapshot_id: int, day_offset: int, **columns) -> dict:
        return make_snapshot(
            snapshot_id,
            timestamp_at(days=day_offset),
            tag="go",
            question_id=1,
            **columns,
        )

    def get_partition_paths() -> dict[str, str]:
        archive = run.output("question_archive", schemas.QUESTION_SNAPSHOTS)
        return {
            Path(path).name: path.removeprefix("file:")
            for path in archive.version.folders
        }

    run = start(question_snapshots=[make_row(1, 0), make_row(1, 0), make_row(2, 1)])
    exports.archive_snapshots_by_day(spark, run.data_dir, run.out_dir)
    paths_before = get_partition_paths()
    append_parquet_file(
        run.data_dir,
        "question_snapshots",
        [make_row(3, 1, landed_at=timestamp_at(days=9))],
    )
    audit_df = exports.archive_snapshots_by_day(
        spark, run.data_dir, run.out_dir, days=[date_at(1)]
    )

    assert collect_tuples(audit_df) == [
        (date_at(0), 2, 1, 1, 0),
        (date_at(1), 2, 2, 1, 1),
    ]
    assert (
        get_partition_paths()["fetch_date=2025-01-05"]
        == paths_before["fetch_date=2025-01-05"]
    )
    rewritten = pq.read_table(
        get_partition_paths()["fetch_date=2025-01-06"], partitioning=None
    )
    assert rewritten.column_names == schemas.QUESTION_SNAPSHOTS.names
    assert sorted(rewritten["snapshot_id"].to_pylist()) == [2, 3]


def test_archive_drops_only_exact_duplicates(spark, start):
    # These invalid snapshots are synthetic.
    base_row = make_snapshot(1, timestamp_at(), question_id=1)
    overrides = [{}, {"title": ""}, {"tags": []}, {"tags": [None]}]
    overrides += [{name: None} for name in base_row]
    distinct_rows = [base_row | override for override in overrides]
    run = start(question_snapshots=distinct_rows * 2)
    audit_df = exports.archive_snapshots_by_day(spark, run.data_dir, run.out_dir)

    assert collect_tuples(audit_df) == [(date_at(0), 14, 7, 1, 0)]
    archived_df = run.output("question_archive", schemas.QUESTION_SNAPSHOTS).read()
    assert archived_df.count() == len(distinct_rows)
    assert (
        read_table(spark, run.data_dir, "question_snapshots")
        .subtract(archived_df)
        .isEmpty()
    )
