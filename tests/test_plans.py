"""Test the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from devpulse.catalog import QUERIES
from devpulse.functions.dates import is_on_utc_dates
from devpulse.operators import joins, sketches
from devpulse.plans.correlation import correlate
from devpulse.plans.dashboard import literal_dashboard
from devpulse.plans.run import Run
from devpulse.sources.extracts import extract_popular_items
from devpulse.sources.responses import filter_accepted
from devpulse.sources.tables import read_table
from tests.builders import timestamp_at, date_at, make_snapshot, write_inputs
from tests.compare import assert_same_rows, get_physical_plan, collect_dicts

CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def shuffles_and_sorts(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (Exchange|Sort)$", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_language_stars",
        "unanswered_backlog",
        "payload_field_drift",
        "star_concentration",
        "detail_poll_agreement",
        "commit_question_lag_correlation",
    ],
)
def test_grids_and_time_lookups_avoid_cross_joins(spark, sample_dir, name):
    assert not CROSS_JOIN_PATTERN.search(
        get_physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_rank_in_language",
        "stale_popular_repos",
        "frequent_tag_sets",
        "tag_families",
        "tag_communities",
        "predict_question_language",
        "suggest_question_tags",
    ],
)
def test_salted_join_matches_broadcast_join(spark, messy_dir, monkeypatch, name):
    broadcast_rows = collect_dicts(QUERIES[name](spark, messy_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(QUERIES[name](spark, messy_dir), broadcast_rows)


def test_dashboard_aggregates_before_join_and_prunes_titles(spark, sample_dir):
    table_names = ("stored_repos", "stored_questions", "correlation_history")
    plan = get_physical_plan(
        literal_dashboard(
            *(read_table(spark, sample_dir, name) for name in table_names)
        )
    )
    assert not CROSS_JOIN_PATTERN.search(plan)
    assert plan.index("Join") < plan.index("Aggregate")
    assert {"tags", "answer_ratio"} in get_scanned_columns(plan)


def test_correlation_scans_each_table_once_with_column_pruning(spark, sample_dir):
    table_names = ("stored_repos", "stored_questions", "language_tags")
    assert get_scanned_columns(
        get_physical_plan(
            correlate(*(read_table(spark, sample_dir, n) for n in table_names))
        )
    ) == [
        {"language", "stars", "total_commits_last_year"},
        {"language", "tag"},
        {"tags", "answer_count", "score", "is_answered"},
    ]


def test_run_date_filter_is_pushed_down_and_items_are_parsed_once(spark, sample_dir):
    searches_df = Run.start(spark, sample_dir, first_day=date_at(7)).landed(
        "search_responses"
    )
    plan = get_physical_plan(filter_accepted(extract_popular_items(searches_df)))
    assert "GreaterThanOrEqual(run_date,2025-01-12)" in plan
    assert plan.count("from_json(StructField(docs") == 1


def test_top_repos_per_language_limits_rows_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_repos_per_language"](spark, sample_dir))
    assert "partial_max_by" in plan
    assert "row_number(), 20, Partial" in plan


def test_global_top_n_avoids_full_sort(spark, sample_dir):
    plan = get_physical_plan(QUERIES["recently_active_repos"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_skipped_repos_does_not_scan_commit_bodies(spark, sample_dir):
    scans = get_scanned_columns(
        get_physical_plan(QUERIES["skipped_repos"](spark, sample_dir))
    )
    assert ["body" in columns for columns in scans] == [True, True, False]


def test_snapshots_are_prefiltered_before_single_shuffle(
    spark, sample_dir, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    approx_df = QUERIES["approx_unstored_questions"](spark, sample_dir)
    plan_above_scan = get_physical_plan(approx_df).partition("Scan parquet")[0]
    assert re.findall(r"\w*(?:Exchange|Join)", plan_above_scan) == [
        "Exchange",
        "BroadcastHashJoin",
    ]
    monkeypatch.setattr(sketches, "MAX_FILTER_BYTES", 0)
    exact_df = QUERIES["approx_unstored_questions"](spark, sample_dir)
    assert (
        "Broadcast" not in get_physical_plan(exact_df)
        and approx_df.subtract(exact_df).isEmpty()
    )


def test_commit_queries_avoid_shuffling_bodies_and_sorting_entries(spark, sample_dir):
    streaks_plan = get_physical_plan(QUERIES["repo_commit_streaks"](spark, sample_dir))
    assert "partial_max_by" in streaks_plan and not re.search(
        r"partial_max_by.*body", streaks_plan
    )
    for name in ("weekly_commit_series", "commit_revisions"):
        assert "Sort" not in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_field_drift_does_not_rescan_bodies_after_materialization(spark, sample_dir):
    scans = get_scanned_columns(
        get_physical_plan(QUERIES["payload_field_drift"](spark, sample_dir))
    )
    assert not any("body" in columns for columns in scans)


def test_archived_rows_are_shuffled_once(spark, sample_dir, written_plans):
    QUERIES["archive_snapshots_by_day"](spark, sample_dir)
    assert list(map(shuffles_and_sorts, written_plans)) == [["Exchange", "Sort"]]


@pytest.mark.parametrize("hot_rows, shuffles", [(0, 1), (500, 1 + 3)])
def test_repo_history_adds_shuffles_only_for_hot_keys(
    spark, tmp_path, written_plans, hot_rows, shuffles
):
    repo_names = [f"a/{i % 1000}" for i in range(2000)] + ["a/hot"] * hot_rows
    snapshots = [
        make_snapshot(n, timestamp_at(minutes=n), repository=name)
        for n, name in enumerate(repo_names)
    ]
    QUERIES["repo_history_versions"](
        spark, write_inputs(tmp_path, repo_snapshots=snapshots)
    )
    (plan,) = written_plans
    assert shuffles_and_sorts(plan).count("Exchange") == shuffles


def test_date_filter_is_pushed_down_as_ranges(spark, sample_dir):
    snapshots_df = read_table(spark, sample_dir, "question_snapshots")
    plan = get_physical_plan(
        snapshots_df.where(
            is_on_utc_dates("fetched_at", [date_at(1), date_at(2), date_at(9)])
        )
    )
    assert plan.count("GreaterThanOrEqual(fetched_at") == 2
