"""Tests of selections, metrics and audits against hand-computed tie, null and boundary cases."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pytest import approx

from tests.builders import (
    timestamp_at,
    make_commit_weeks,
    date_at,
    page,
    question_document,
    repo_document,
    make_response,
    make_snapshot,
    make_tagged_questions,
)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_snapshots(columns: str, *values: tuple) -> list[dict]:
    """Build snapshots with sequential IDs, timestamped by each row's ``week`` offset (default 0)."""
    indexed_rows = enumerate(rows(columns, *values))
    return [
        make_snapshot(snapshot_id, timestamp_at(weeks=row.get("week", 0)), **row)
        for snapshot_id, row in indexed_rows
    ]


def make_language_tag_rows(*languages: str) -> list[dict]:
    return [{"language": language, "tag": language} for language in languages]


def test_recently_active_repos_exceed_star_and_push_thresholds_in_latest_snapshot(
    report,
):
    cutoff = datetime(2024, 12, 1, tzinfo=UTC)
    after_cutoff = cutoff + timedelta(microseconds=1)
    snapshots = make_snapshots(
        "repository stars pushed_at last_updated",
        ("undated", 1001, after_cutoff, None),
        ("b", 1001, after_cutoff, timestamp_at()),
        ("B", 1001, after_cutoff, timestamp_at()),
        ("newest", 1001, after_cutoff, timestamp_at(days=1)),
        ("at_the_stars", 1000, after_cutoff, timestamp_at()),
        ("at_the_cutoff", 1001, cutoff, timestamp_at()),
        ("lost_its_push", 1001, after_cutoff, timestamp_at()),
        ("lost_its_push", 1001, None, timestamp_at()),
    )
    active_repos = report("recently_active_repos", repo_snapshots=snapshots * 2)
    assert [row[:2] for row in active_repos] == [
        (1, "newest"),
        (2, "B"),
        (3, "b"),
        (4, "undated"),
    ]
    snapshots_over_limit = make_snapshots(
        "repository stars pushed_at",
        *((f"{i:02d}", 1001, after_cutoff) for i in range(80)),
    )
    assert report("recently_active_repos", repo_snapshots=snapshots_over_limit)[-1][
        :2
    ] == (75, "74")


def test_newest_questions_match_exact_tags_from_latest_snapshot(report):
    snapshots = make_snapshots(
        "question_id tags created_at",
        (1, ["java", "java", "docker"], timestamp_at()),
        (2, ["java"], timestamp_at(days=1)),
        (3, ["Java", " java", None], timestamp_at(days=2)),
        (4, ["java"], timestamp_at(days=2)),
        (4, None, timestamp_at(days=2)),
        (5, ["java"], None),
        *(
            (question_id, ["python"], timestamp_at())
            for question_id in range(160, 100, -1)
        ),
    )
    newest_questions = report("newest_questions_per_tag", question_snapshots=snapshots)
    assert [row[:3] for row in newest_questions] == [
        ("docker", 1, 1),
        ("java", 1, 2),
        ("java", 2, 1),
        *(("python", rank, 100 + rank) for rank in range(1, 51)),
    ]


def test_avg_activity_is_case_sensitive_and_not_rounded(report):
    scores = [
        ("Go", Decimal("0.01")),
        ("Go", 0),
        ("Go", 0),
        ("Go", None),
        ("go", None),
        (None, 2),
    ]
    repos = rows("language activity_score", *scores)
    assert report("avg_activity_by_language", stored_repos=repos) == [
        (None, 1, 2),
        ("Go", 4, approx(0.01 / 3, rel=1e-12)),
        ("go", 1, None),
    ]


def test_stars_questions_correlation_uses_complete_pairs_and_average_ranks(report):
    language_stars = [
        ("A", 0),
        (" a", 2),
        ("a", None),
        ("b", 2),
        ("c", 6),
        ("starless", None),
        ("quiet", 9),
    ]

    def compute_correlation(*tags: str) -> list[tuple]:
        return report(
            "stars_questions_correlation",
            stored_repos=rows("language stars", *language_stars),
            stored_questions=make_tagged_questions(*tags),
            language_tags=make_language_tag_rows("a", "b", "c", "starless", "quiet"),
        )

    # The (average stars, question count) pairs are (1, 1), (2, 2) and (6, 2).
    expected = (3, approx((3 / 7) ** 0.5), approx(3**0.5 / 2))
    assert compute_correlation("a,A,b", "b, c", "c,starless") == [expected]
    assert compute_correlation("a,b") == [(2, None, None)]


def test_repo_growth_uses_first_seen_week_and_language(report):
    snapshot_values = [
        (3, "a", "C"),
        (0, "a", "Go"),
        (0, "b", " go"),
        (0, "b", "C"),
        (1, "c", None),
    ]
    snapshots = make_snapshots(
        "week repository language", *snapshot_values, (3, "d", "GO")
    )
    assert report("weekly_repo_growth", repo_snapshots=snapshots * 2) == [
        (None, date_at(7), 1, 1, None),
        (None, date_at(21), 0, 1, 0),
        ("go", date_at(0), 2, 2, None),
        ("go", date_at(7), 0, 2, 0),
        ("go", date_at(21), 1, 3, 0.5),
    ]


def test_star_gains_are_measured_from_last_week_with_non_null_stars(report):
    snapshot_values = [
        (0, "a", 1),
        (0, "a", 5),
        (1, "a", None),
        (2, "a", 8),
        (1, "b", 0),
        (2, "b", 3),
    ]
    snapshots = make_snapshots(
        "week repository stars", *snapshot_values, (1, "flat", 9), (2, "flat", 9)
    )
    assert report("weekly_star_gainers", repo_snapshots=snapshots) == [
        (date_at(14), 1, "a", 8, 3, 2),
        (date_at(14), 2, "b", 3, 3, 1),
    ]


def test_search_pagination_is_not_counted_as_retries(report):
    attempts = [
        (0, "a", 502),
        (0, "a", 502),
        (60, "a", 403),
        (120, "a", 200),
        (1, "b", 502),
    ]
    detail_responses = [
        make_response(response_id, {}, repository=name, status=status)
        for response_id, name, status in attempts
    ]
    assert report(
        "request_retries",
        detail_responses=[
            *detail_responses,
            make_response(2, {}, on=7, repository="b"),
        ],
        search_responses=[
            make_response(status, page(), language="go", status=status)
            for status in (100, 200, 502)
        ],
    ) == [("detail_responses", 502, 2, 1, 1, 2)]


def test_duplicate_week_in_one_response_is_not_counted_as_revision(report):
    duplicate_weeks = make_commit_weeks(1) + make_commit_weeks(5)
    commit_responses = [
        make_response(day, duplicate_weeks, day, repository="same") for day in (7, 14)
    ]
    commit_responses += [
        make_response(day + 1, make_commit_weeks(day, None), day, repository="grew")
        for day in (7, 14)
    ]
    assert report("commit_revisions", commit_responses=commit_responses) == [
        (0, 1, 0, 0, None),
        (1, 2, 1, 7, 7 / 19),
    ]
    failed_response = make_response(
        99, make_commit_weeks(99), 21, repository="grew", status=500
    )
    assert report(
        "weekly_commit_series", commit_responses=[*commit_responses, failed_response]
    ) == [
        ("grew", date_at(0), 14, True),
        ("grew", date_at(7), 0, False),
        ("same", date_at(0), 5, True),
    ]


def test_missing_value_is_not_counted_as_snapshot_mismatch(report):
    matching_body = repo_document("a", 90, language=" GO")
    mismatched_body = repo_document("a", 89, language="Unknown")
    detail_responses = [
        make_response(
            response_id, body, repository="a", fetched_at=timestamp_at(hours=2)
        )
        for response_id, body in enumerate([{}, matching_body, mismatched_body])
    ]
    snapshots = make_snapshots(
        "week repository stars language", (0, "a", 100, "Go"), (1, "a", 0, "C")
    )
    agreement = report(
        "detail_poll_agreement",
        detail_responses=detail_responses,
        repo_snapshots=snapshots,
    )
    assert agreement == [(date_at(0), 3, 3, 2, 1, 1, 1, 1)]


def test_placeholder_date_does_not_affect_forecast(report):
    dates = [datetime.min.date(), *[date_at(-28)] * 4, date_at(0)]
    questions = rows(
        "question_id tags creation_date",
        *((i, "go", creation_date) for i, creation_date in enumerate(dates)),
    )
    tables = {
        "stored_questions": questions,
        "language_tags": make_language_tag_rows("go"),
    }
    assert report("forecast_weekly_questions", **tables) == [
        ("go", date_at(day), int(day == 0), 0.5, 0.5) for day in (-21, -14, -7, 0)
    ]


def test_landing_delays_count_whole_days(report):
    landing_times = (
        timestamp_at(),
        timestamp_at(days=1, seconds=-1),
        timestamp_at(days=1),
        timestamp_at(days=3),
    )
    snapshots = make_snapshots("landed_at", *zip(landing_times))
    assert report("landing_delays", repo_snapshots=snapshots + snapshots[:1]) == [
        ("repo_snapshots", 0, 2, 0.5),
        ("repo_snapshots", 1, 1, 0.75),
        ("repo_snapshots", 3, 1, 1),
    ]


def test_retagging_ignores_snapshots_with_null_tags(report):
    tag_history = [
        (1, ["a", "b"]),
        (1, None),
        (1, ["b", "c", "c"]),
        (1, ["a", "b", "c"]),
    ]
    snapshots = make_snapshots("question_id tags", *tag_history, (2, ["c"]), (2, []))
    tag_changes = report("question_retagging", question_snapshots=snapshots)
    assert tag_changes == [("a", 1, 1, 1), ("c", 1, 1, 2)]


def test_skipped_runs_report_recovery_date_and_are_excluded_from_trend(report):
    details_by_day = {
        0: repo_document("a"),
        14: {"message": "Not Found"},
        21: {},
        28: {},
        35: {},
    }
    commits_by_day = {0: (200, 10), 28: (202, 0), 35: (200, 5)}
    tables = {
        "search_responses": [
            make_response(day, page(repo_document("a")), day) for day in range(0, 43, 7)
        ],
        "detail_responses": [
            make_response(day, body, day, repository="a")
            for day, body in details_by_day.items()
        ],
        "commit_responses": [
            make_response(
                day, make_commit_weeks(total), day, repository="a", status=status
            )
            for day, (status, total) in commits_by_day.items()
        ],
    }
    assert report("skipped_repos", **tables) == [
        (date_at(7), "a", "detail_missing", date_at(35)),
        (date_at(14), "a", "detail_error", date_at(35)),
        (date_at(21), "a", "commits_missing", date_at(35)),
        (date_at(28), "a", "commits_pending", date_at(35)),
        (date_at(42), "a", "detail_missing", None),
    ]
    assert report("repo_activity_trend", **tables) == [
        ("a", date_at(0), "Python", 10, 10, 5, 8, None, None),
        ("a", date_at(35), "Unknown", 0, 5, 0, 3, date_at(0), -5),
    ]


def test_question_audits_reconcile_items_and_detect_key_conflicts(report):
    question = question_document(1, score=0)
    undated_question = question_document(4, creation_date=None)
    first_response = make_response(
        1,
        page(question, question, question_document(2), question_document(None)),
        tag="go",
    )
    second_response = make_response(
        2,
        page(question | {"score": None}, question_document(3), undated_question),
        1,
        tag="Go",
    )
    tables = {
        "question_responses": [
            first_response,
            first_response,
            second_response,
            make_response(3, "<html>", 1, tag="go"),
        ],
        "stored_questions": [{"question_id": 2}, {"question_id": 9}],
    }
    assert report("question_run_audit", **tables) == [
        (date_at(0), 1, 1, 4, 1, 1, 2, 2),
        (date_at(1), 2, 1, 3, 1, 0, 2, 1),
    ]
    assert report("check_key_conflicts", **tables) == [
        (None, 1, 1, 1, False),
        (1, 3, 2, 2, False),
        (2, 1, 1, 1, True),
    ]


def test_field_drift_distinguishes_null_missing_and_false(report):
    dated_bodies = [(0, {"a": False}), (0, {}), (0, [1]), (7, {"a": None, "b": ""})]
    detail_responses = [
        make_response(i, body, day, repository="a")
        for i, (day, body) in enumerate(dated_bodies)
    ]
    assert report("payload_field_drift", detail_responses=detail_responses * 2) == [
        (date_at(0), "a", 1, 0, 1, date_at(0)),
        (date_at(0), "b", 0, 0, 2, date_at(7)),
        (date_at(7), "a", 0, 1, 0, date_at(0)),
        (date_at(7), "b", 1, 0, 0, date_at(7)),
    ]


def test_language_map_coverage_reports_first_unmatched_reason(report):
    assert report(
        "language_map_coverage",
        stored_repos=rows("language", ("Go",), (" go",), ("C",), ("Zig",), (None,)),
        stored_questions=make_tagged_questions(" GO ", "go,c,C", "r", None),
        language_tags=make_language_tag_rows("go", "c", "r"),
    ) == [
        (None, None, 1, 0, 0, "unmapped"),
        ("c", "c", 1, 0, 1, "no_questions"),
        ("go", "go", 2, 1, 2, "matched"),
        ("r", "r", 0, 1, 1, "no_repos"),
        ("zig", None, 1, 0, 0, "unmapped"),
    ]


def test_lag_correlation_detects_questions_trailing_commits_by_one_week(report):
    question_weeks = [
        week for week, count in enumerate([2, 1, 3, 2]) for _ in range(count)
    ]
    commit_bodies = [
        make_commit_weeks(9, 9),
        make_commit_weeks(1, 3, 2, 1, 7) + make_commit_weeks(0, 0, 0, 1),
        [],
    ]
    tables = {
        "commit_responses": [
            make_response(i, body, repository="a")
            for i, body in enumerate(commit_bodies)
        ],
        "stored_repos": [{"repository": "a", "language": "Go "}],
        "stored_questions": [
            {"tags": "go", "creation_date": date_at(7 * week + 6)}
            for week in question_weeks
        ],
        "language_tags": make_language_tag_rows("go"),
    }
    assert report("weekly_commits_vs_questions", **tables) == [
        ("go", date_at(0), 1, 1, 2, 0.5),
        ("go", date_at(7), 1, 3, 1, 3),
        ("go", date_at(14), 1, 2, 3, 2 / 3),
        ("go", date_at(21), 1, 2, 2, 1),
    ]
    pearson_by_lag = {-1: approx(0), 0: approx(-0.5), 1: approx(1)}
    assert report("commit_question_lag_correlation", **tables) == [
        ("go", lag, 4 - abs(lag), pearson_by_lag.get(lag)) for lag in range(-4, 5)
    ]


def test_trending_tags_compare_against_previous_calendar_week(report):
    tags_and_weeks = [
        (["a", "a", None], 0),
        (["a", "b"], 1),
        (["a"], 1),
        (["b"], 2),
        (["a"], 3),
    ]
    questions = (
        (question_id, tags, timestamp_at(weeks=week))
        for question_id, (tags, week) in enumerate(tags_and_weeks)
    )
    snapshots = make_snapshots(
        "question_id tags created_at", *questions, (9, ["a"], None)
    )
    assert report("trending_tags", question_snapshots=snapshots * 2) == [
        (date_at(0), 1, "a", 1, 0, 1),
        (date_at(7), 1, "a", 2, 1, 1),
        (date_at(7), 2, "b", 1, 0, 1),
        (date_at(21), 1, "a", 1, 0, 1),
    ]


def test_tag_cooccurrence_determines_pair_lift_and_language_roots(report):
    questions = make_tagged_questions(
        "go,web", " WEB,go,go", "go", "web,css", "x,y", "", None
    )
    tag_pairs = report("tag_pair_lift", stored_questions=questions)
    assert tag_pairs == [("go", "web", 2, 3, 3, 10 / 9, 0.5)]
    assert report(
        "tag_language_roots",
        stored_questions=questions,
        language_tags=make_language_tag_rows("go"),
    ) == [
        ("css", "web", "go", 2, "go"),
        ("go", None, "go", 0, "go"),
        ("web", "go", "go", 1, "go"),
        ("x", None, "x", 0, None),
        ("y", "x", "x", 1, None),
    ]
