"""Tests comparing approximate results with exact values computed in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from devpulse.operators import sketches
from devpulse.plans.run import Run
from devpulse.reports import estimates
from tests.compare import normalized, get_week_start, read_table_rows, collect_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_questions(spark, any_dir):
    ids_by_tag = defaultdict(list)
    for row in read_table_rows(any_dir, "question_snapshots"):
        for tag in (row["tag"], None):
            ids_by_tag[tag].append(row["question_id"])
    result = collect_tuples(estimates.approx_distinct_questions(spark, any_dir))
    assert {tag: values for tag, *values in result} == {
        tag: [tag is None, len(ids), approx_count(len(set(ids)))]
        for tag, ids in ids_by_tag.items()
    }


def test_large_hll_estimate_is_accurate_and_ignores_duplicates_and_partitioning(spark):
    def estimate_cardinality(df):
        sketch_df = df.agg(sketches.build_hll_sketch("id").alias("sketch"))
        return sketch_df.select(sketches.estimate_distinct_count("sketch")).first()[0]

    baseline = estimate_cardinality(spark.range(300_000, numPartitions=1))
    assert baseline == approx_count(300_000)
    assert baseline == estimate_cardinality(
        spark.range(299_999, -1, -1, 7).union(spark.range(1000))
    )


def test_rolling_active_repos_and_stored_sketches(spark, any_dir, out_dir):
    active_repos = defaultdict(set)
    for row in read_table_rows(any_dir, "repo_snapshots"):
        if row["pushed_at"]:
            week = get_week_start(row["pushed_at"].date())
            active_repos[normalized(row["language"]), week].add(row["repository"])

    def get_four_week_repos(language, week) -> set[str]:
        return set().union(
            *(
                active_repos.get((language, week - timedelta(7 * n)), ())
                for n in range(4)
            )
        )

    result = collect_tuples(
        estimates.approx_rolling_active_repos(spark, any_dir, out_dir)
    )
    assert {row[:2]: row[2:] for row in result} == {
        key: (approx_count(len(repos)), approx_count(len(get_four_week_repos(*key))))
        for key, repos in active_repos.items()
    }
    run = Run.start(spark, any_dir, out_dir)
    sketches_df = run.output("activity_sketches", estimates.ACTIVITY_SKETCHES).read()
    total_estimate = sketches_df.agg(
        sketches.estimate_distinct_count(F.hll_union_agg("sketch"))
    ).first()[0]
    assert total_estimate == approx_count(len(set().union(*active_repos.values())))


def test_star_quantiles(spark, any_dir):
    snapshots = read_table_rows(any_dir, "repo_snapshots")
    snapshots.sort(key=lambda row: (row["fetched_at"], row["snapshot_id"]))
    stars = defaultdict(list)
    for row in {row["repository"]: row for row in snapshots}.values():
        if row["stars"] is not None:
            stars[normalized(row["language"])].append(row["stars"])

    result = collect_tuples(estimates.approx_star_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in result} == {
        key: len(group) for key, group in stars.items()
    }
    for language, count, *quantile_values in result:
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values, strict=True):
            assert value in stars[language]
            assert (
                sum(other < value for other in stars[language]) / count
                <= quantile + 0.005
            )
            assert (
                sum(other <= value for other in stars[language]) / count
                >= quantile - 0.005
            )


def test_heavy_tag_pairs(spark, any_dir):
    pair_counts = Counter(
        pair
        for row in read_table_rows(any_dir, "question_snapshots")
        for pair in combinations(sorted(set(row["tags"] or ()) - {None}), 2)
    )
    threshold = 0.001 * pair_counts.total()
    heavy_hitters = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > threshold
    )
    assert (
        collect_tuples(estimates.approx_heavy_tag_pairs(spark, any_dir))
        == heavy_hitters
    )


def test_finds_heavy_hitter_when_cardinality_far_exceeds_counters(spark):
    value = F.when(F.col("id") % 99 == 0, -1).otherwise(F.col("id")).alias("value")
    df = spark.range(99_000, numPartitions=5).select(value)
    assert collect_tuples(sketches.find_heavy_hitters(df, "value", 0.01)) == [
        (-1, 1000)
    ]


def test_unstored_questions(spark, any_dir):
    stored_ids = {
        row["question_id"] for row in read_table_rows(any_dir, "stored_questions")
    }
    snapshots = sorted(
        read_table_rows(any_dir, "question_snapshots"),
        key=lambda row: row["fetched_at"],
    )
    first_seen = {row["question_id"]: row["fetched_at"] for row in reversed(snapshots)}
    expected = {pair for pair in first_seen.items() if pair[0] not in stored_ids}
    result = collect_tuples(estimates.approx_unstored_questions(spark, any_dir))
    assert set(result) <= expected
    assert 0 <= len(expected) - len(result) <= max(5, 0.02 * len(expected))


def test_full_bloom_filter_keeps_most_new_keys_and_drops_all_existing_keys(spark):
    new_df = sketches.bloom_filter_new_rows(
        spark.range(400_000), spark.range(200_000), "id"
    )
    min_id, count = new_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 200_000 and count >= 0.99 * 200_000
