"""Test reports and data quality checks on small inputs with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import (
    timestamp_at,
    make_commit_weeks,
    date_at,
    page,
    repo_document,
    make_response,
    make_snapshot,
    make_tagged_questions,
)


def test_repo_stars_are_forward_filled_until_next_snapshot(report):
    observations = [
        (0, "a", "Go", 1001),
        (0, "b", "go ", 999),
        (1, "b", "Go", 0),
        (3, "a", "Rust", 50),
    ]
    snapshots = [
        make_snapshot(
            snapshot_id,
            timestamp_at(weeks=week),
            repository=name,
            language=language,
            stars=stars,
        )
        for snapshot_id, (week, name, language, stars) in enumerate(observations)
    ]
    assert report("weekly_language_stars", repo_snapshots=snapshots) == [
        (date_at(0), "go", 2, 2000, 1, 1),
        (date_at(7), "go", 2, 1001, 1, 1),
        (date_at(21), "go", 1, 0, 0, 0),
        (date_at(21), "rust", 1, 50, 0, 1),
    ]


def test_repo_popularity_uses_only_latest_snapshot(report):
    observations = [
        ("fallen", 9000),
        ("fallen", 1000),
        ("b", 1001),
        ("a", 1001),
        ("unknown", None),
    ]
    snapshots = [
        make_snapshot(
            snapshot_id, timestamp_at(), repository=name, language="C#", stars=stars
        )
        for snapshot_id, (name, stars) in enumerate(observations)
    ]
    top_repos = report("top_repos_per_language", repo_snapshots=snapshots)
    assert [row[:3] for row in top_repos] == [("c#", 1, "a"), ("c#", 2, "b")]


def test_star_concentration(report):
    repos = [
        {"repository": f"a/{n}", "stars": stars}
        for n, stars in enumerate([0, 1, 1, 8, -1])
    ]
    assert report("star_concentration", stored_repos=repos) == [(None, 4, 1, 0.8, 0.6)]


def test_time_to_answer_with_and_without_censored_questions(report):
    last_observations = {1: (12, 1), 2: (30, 0), 3: (60, 2), 4: (100, None)}
    snapshots = [
        make_snapshot(
            1000 * question_id + hour,
            timestamp_at(hours=hour),
            tag="go",
            question_id=question_id,
            created_at=timestamp_at(),
            answer_count=answer_count,
        )
        for question_id, last_observation in last_observations.items()
        for hour, answer_count in [(1, 0), last_observation]
    ]
    assert report("time_to_first_answer", question_snapshots=snapshots) == [
        ("go", 4, 2, 36, 36)
    ]
    assert report("answer_survival", question_snapshots=snapshots) == [
        ("go", 0, 4, 1, 0, 0.75),
        ("go", 1, 3, 0, 1, 0.75),
        ("go", 2, 2, 1, 0, 0.375),
        ("go", 4, 1, 0, 1, 0.375),
    ]


def test_backlog_uses_first_tag_and_counts_reopened_questions(report):
    states = [("go", None), ("web", True), ("web", False)]
    snapshots = [
        make_snapshot(
            week, timestamp_at(weeks=week), question_id=1, tag=tag, is_answered=answered
        )
        for week, (tag, answered) in enumerate(states)
    ]
    assert report("unanswered_backlog", question_snapshots=snapshots) == [
        ("go", date_at(0), 1, 1, 1),
        ("go", date_at(7), 1, 0, -1),
        ("go", date_at(14), 1, 1, 1),
    ]


def test_subtotals_count_multi_language_question_once(report):
    questions = make_tagged_questions("go,Rust", "go", "web")
    cube = report("question_cube", stored_questions=questions, language_tags=None)
    totals = {language: count for language, month, count, *_ in cube if month == "all"}
    assert totals == {"go": 2, "rust": 1, "other": 1, "all": 3}


def test_commit_streaks_spikes_and_revisions_for_single_repo(report):
    commits = [
        make_response(1, make_commit_weeks(1, 5), on=7, repository="a/b"),
        make_response(
            2, make_commit_weeks(1, 2, 0, 1, 16, 0, None)[::-1], on=49, repository="a/b"
        ),
        make_response(3, [], on=56, repository="a/b"),
    ]
    streaks = report("repo_commit_streaks", commit_responses=commits)
    assert streaks == [("a/b", 7, 4, 2, 2, 2, date_at(28))]
    assert report("commit_spikes", commit_responses=commits) == [
        ("a/b", date_at(28), 16, 1, 0.8)
    ]
    revisions = report("commit_revisions", commit_responses=commits)
    assert revisions == [(0, 1, 1, -3, 1.5), (1, 1, 0, 0, 0)]


def test_hour_without_requests_ends_outage(report):
    statuses = [
        (0, 502),
        (0, 403),
        (0, 200),
        (1, 502),
        (1, 403),
        (3, 500),
        (4, 500),
        (4, 200),
    ]
    details = [
        make_response(
            response_id,
            None,
            repository="a/b",
            status=status,
            fetched_at=timestamp_at(hours=hour),
        )
        for response_id, (hour, status) in enumerate(statuses)
    ]
    assert report("request_outages", detail_responses=details + details[-2:-1]) == [
        ("detail_responses", timestamp_at(), timestamp_at(hours=2), 5, 4, 403),
        ("detail_responses", timestamp_at(hours=3), timestamp_at(hours=4), 1, 1, 500),
    ]


def test_popular_list_turnover(report):
    repos_by_day = {0: "ab", 7: "bc", 14: "", 21: "ac"}
    searches = [
        make_response(
            day_offset, page(*map(repo_document, names)), on=day_offset, language="go"
        )
        for day_offset, names in repos_by_day.items()
    ]
    assert report("popular_list_turnover", search_responses=searches) == [
        ("go", date_at(0), 2, 0, 2, 0, 0),
        ("go", date_at(7), 2, 1, 1, 0, 1),
        ("go", date_at(21), 2, 1, 0, 1, 1),
    ]


def test_details_are_not_compared_with_later_snapshots(report):
    snapshots = [
        make_snapshot(
            1, timestamp_at(hours=-2), repository="a/b", stars=80, language="python"
        ),
        make_snapshot(
            2, timestamp_at(hours=1), repository="a/b", stars=100, language="Go"
        ),
    ]
    details = [make_response(0, repo_document("a/b", 100), repository="a/b")]
    rows = report(
        "detail_poll_agreement", detail_responses=details, repo_snapshots=snapshots
    )
    assert rows == [(date_at(0), 1, 1, 2, 1, 0, 0, 0)]


def test_repo_renamed_twice_resolves_to_one_row(report):
    renames = [("a/first", "a/second"), ("a/second", "a/third")]
    details = [
        make_response(response_id, repo_document(new_name), repository=old_name)
        for response_id, (old_name, new_name) in enumerate(renames)
    ]
    repos = [
        {"repository": "a/first", "id": 1, "stars": 5, "analysis_date": date_at(0)},
        {"repository": "a/second", "id": 2, "stars": 9, "analysis_date": date_at(7)},
    ]
    rows = report("repos_by_current_name", detail_responses=details, stored_repos=repos)
    assert rows == [("a/third", 2, 1, "a/second", None, 9, None, date_at(7))]


def test_derived_column_check_detects_incorrect_and_missing_ratios(report):
    popular_repos = [
        {"name": f"a/{ratio}", "stars": 5, "forks": 2, "stars_forks_ratio": ratio}
        for ratio in (Decimal("2.5"), Decimal(2), None)
    ]
    rows = report("check_derived_columns", stored_popular=popular_repos)
    assert rows[0] == ("stored_popular", "stars_forks_ratio", 3, 1, 1, 0.5)
