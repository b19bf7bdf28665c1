"""Test operators against plain Python reference implementations on skewed data."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from devpulse.operators import (
    joins,
    languages,
    merge,
    ranking,
    selection,
    sequences,
    skew,
)
from devpulse.operators.itemsets import find_frequent_itemsets, generate_item_pairs
from devpulse.sources.tables import Table
from tests.builders import timestamp_at, make_df
from tests.compare import get_physical_plan, collect_tuples

HISTORY_COLUMNS = "key string, time timestamp, id int, value int"


def generate_random_history(seed: int, size: int) -> list[tuple]:
    """Generate sorted rows with tied timestamps, several rows in most hours and some empty hours."""
    rng, values = random.Random(seed), [1, 1, 2, None]
    return sorted(
        (
            rng.choice("aaabcd"),
            timestamp_at(minutes=10 * rng.randrange(99)),
            n,
            rng.choice(values),
        )
        for n in range(size)
    )


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    df = make_df(
        spark, "key int, at int, value int", [(1, 1, 5), (1, 2, None), (None, 1, 7)] * 2
    )
    latest_df = selection.latest_per_key(df, ["key"], ["at"])
    earliest_df = selection.earliest_per_key(df, ["key"], ["at"])
    assert collect_tuples(latest_df) == [(None, 1, 7), (1, 2, None)]
    assert collect_tuples(earliest_df) == [(None, 1, 7), (1, 1, 5)]


def test_split_hot_keys_keeps_each_key_on_one_side(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 5 END AS key"
    splits = skew.split_hot_keys(spark.range(10_000).selectExpr(key_expr), "key")
    hot_counts, other_counts = (
        Counter(key for (key,) in collect_tuples(df)) for df in splits
    )
    assert hot_counts[-1] == hot_counts[None] == 2000 and hot_counts.total() < 4200
    assert (
        hot_counts.total() + other_counts.total() == 10_000
        and not hot_counts.keys() & other_counts.keys()
    )


def test_deduplicate_and_sort_balances_partitions_despite_skew_and_duplicates(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(12_000).selectExpr(
        "if(id < 4000, id % 9, 9) day", "least(id, 7999) id"
    )
    deduplicated_df = selection.deduplicate_and_sort(df, ["day", "id"])
    rows = deduplicated_df.select("*", F.spark_partition_id()).collect()
    assert [row[:2] for row in rows] == collect_tuples(df.distinct())
    partition_sizes = Counter(row[2] for row in rows)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1400


def test_previous_values_carry_across_hours(spark):
    history = generate_random_history(1, 300)
    expected = []
    for _, group in groupby(history, key=lambda row: row[0]):
        rows = list(group)
        expected += [
            (*row, value) for row, value in zip(rows, [None, *(row[3] for row in rows)])
        ]
    rows = make_df(spark, HISTORY_COLUMNS, history)
    assert (
        collect_tuples(
            sequences.with_previous_value(rows, "key", ["time", "id"], "value")
        )
        == expected
    )


def test_as_of_join_returns_latest_state_at_or_before_row(spark):
    history = generate_random_history(2, 120)
    events = [
        ("a", timestamp_at(days=-1), -1, 0),
        *generate_random_history(3, 200),
        ("unseen", timestamp_at(), -2, 0),
    ]

    def get_expected_state_id(key, time):
        return (
            [None] + [row[2] for row in history if row[0] == key and row[1] <= time]
        )[-1]

    events_df = make_df(spark, HISTORY_COLUMNS, events)
    states_df = make_df(spark, HISTORY_COLUMNS, history)
    joined_df = sequences.with_state_as_of(events_df, states_df, "key", ["time", "id"])
    assert dict(
        collect_tuples(joined_df.select("id", F.col("state.id").alias("state_id")))
    ) == {
        event_id: get_expected_state_id(key, time) for key, time, event_id, _ in events
    }


@pytest.mark.parametrize("by_hour", [True, False])
def test_validity_periods_merge_across_hours(spark, by_hour):
    history = generate_random_history(4, 300)
    snapshots = sorted({(key, time): value for key, time, _, value in history}.items())
    runs = [
        list(run) for _, run in groupby(snapshots, key=lambda row: (row[0][0], row[1]))
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], [((None, None), None)]]):
        ((key, start), value), ((next_key, end), _) = run[0], next_run[0]
        expected.append((key, start, end if next_key == key else None, value, len(run)))
    df = make_df(
        spark, "key string, time timestamp, value int", [(*k, v) for k, v in snapshots]
    )
    periods_df = sequences.build_validity_periods(df, "key", "time", ["value"], by_hour)
    assert collect_tuples(periods_df) == expected


def test_ranks_and_medians_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(-40, 40) for _ in range(n)]
        for key, n in ((1, 200), (None, 7))
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    cumulative_df = ranking.compute_cumulative_counts(
        make_df(spark, "key int, x int", rows), ["key"], "x"
    )
    ranks_df = cumulative_df.select("key", "x", ranking.descending_rank("x"))
    assert set(collect_tuples(ranks_df)) == {
        (key, x, None if x is None else 1 + sum(other > x for other in groups[key]))
        for key, x in rows
    }
    medians = dict(
        collect_tuples(cumulative_df.groupBy("key").agg(ranking.median("x")))
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_sequential_ids_have_no_gaps_between_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("place"))
    numbered_df = ranking.with_sequential_ids(df, ["place"], F.lit(40))
    assert collect_tuples(numbered_df) == [(i, i + 41) for i in range(5000)]


def test_insert_and_upsert(spark):
    existing_df = make_df(
        spark, "key int, value string", [(1, "a"), (2, None), (3, None)]
    )
    incoming_df = make_df(
        spark, "key int, value string", [(2, None), (3, ""), (4, None)]
    )
    assert collect_tuples(merge.find_new_rows(incoming_df, existing_df, "key")) == [
        (4, None)
    ]
    assert collect_tuples(
        merge.upsert_with_actions(existing_df, incoming_df, "key")
    ) == [
        (1, "a", "kept"),
        (2, None, "unchanged"),
        (3, "", "updated"),
        (4, None, "inserted"),
    ]


def test_upsert_preserves_ids_with_one_join_and_is_idempotent(spark, out_dir):
    existing_df = make_df(
        spark, "key string, id bigint, value int", [("a", 9, 1), ("b", 2, 1)]
    )
    incoming_df = make_df(
        spark, "key string, value int", [("d", 2), ("b", None), ("c", 2)]
    )
    plan = get_physical_plan(
        merge.upsert_preserving_ids(existing_df, incoming_df, "key")
    )
    assert plan.count("Join type") == 1
    table = Table(spark, out_dir, existing_df.schema, "key")
    table.replace(existing_df)
    for _ in range(2):
        table.upsert(incoming_df, ["key"])
        assert collect_tuples(table.read()) == [
            ("a", 9, 1),
            ("b", 2, None),
            ("c", 10, 2),
            ("d", 11, 2),
        ]


def test_lookup_join_matches_null_keys(spark):
    df = make_df(spark, "key int", [(1,), (None,), (2,)])
    lookup_df = make_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "left")
    assert collect_tuples(joined_df) == [(None, "none"), (1, "one"), (2, None)]


def test_lookup_join_supports_aqe_skew_handling(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.shuffle.partitions", "32")
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.agg(F.count("*"), F.max("id"))
    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "salted"])
def test_salted_lookup_join_balances_partitions(
    spark, set_conf, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    join_key = F.when(F.col("id") >= 10_000, F.col("id") % 10_000)
    df = spark.range(30_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = df.groupBy("key").agg(
        F.count("*").alias("rows"), F.min("id").alias("first")
    )
    joined_df = joins.salted_lookup_join(
        df, lookup_df.where("first != 10007"), ["key"], "rows", "left"
    )
    result = collect_tuples(joined_df.select("id", "first", F.spark_partition_id()))

    first_ids = [
        None if first_id == 10_007 else first_id for first_id in range(10_000, 20_000)
    ]
    assert [first_id for _, first_id, _ in result] == [0] * 10_000 + first_ids * 2
    assert (
        max(Counter(partition_id for _, _, partition_id in result).values())
        < 1.2 * 30_000 / 8
    )


def test_item_pairs_are_generated_per_row(spark):
    df = make_df(
        spark, "items array<string>", [(["c", "a", "b"],), (["d"],), ([],), (None,)]
    )
    assert collect_tuples(generate_item_pairs(df, F.col("items"))) == [
        ("a", "b"),
        ("a", "c"),
        ("b", "c"),
    ]


def test_finds_all_frequent_itemsets_without_enumerating_long_basket_subsets(spark):
    rng = random.Random(6)
    baskets = [rng.sample("abcdefghi", rng.randrange(6)) for _ in range(60)] + [
        [*"abcdefg"]
    ] * 3
    support = Counter(
        subset
        for basket in [*baskets, ["a", "b"]]
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    long_basket = ["a", "b", *(f"rare{n}" for n in range(200))]
    df = make_df(
        spark, "items array<string>, n int", [(b, 1) for b in [*baskets, long_basket]]
    )
    result = collect_tuples(find_frequent_itemsets(df, "items", ["n"], 3))
    assert result == sorted(
        (list(subset), n) for subset, n in support.items() if n >= 3
    )


@pytest.mark.parametrize("inline_entries", [500, 1], ids=["inlined", "joined"])
def test_inlined_and_joined_language_maps_give_same_matches(
    spark, monkeypatch, inline_entries
):
    monkeypatch.setattr(languages, "MAX_INLINE_ENTRIES", inline_entries)
    language_tags_df = make_df(
        spark, "language string, tag string", [("go", "go"), ("golang", "go")]
    )
    rows = [(1, " Go"), (2, "go,go,r"), (3, None)]
    questions_df = make_df(spark, "question_id int, tags string", rows)
    result_df = languages.with_languages(questions_df, language_tags_df)
    assert collect_tuples(
        result_df.select("question_id", F.sort_array("languages"))
    ) == [
        (1, ["go", "golang"]),
        (2, ["go", "golang"]),
        (3, []),
    ]
    assert collect_tuples(
        languages.explode_by_language(questions_df, language_tags_df),
        "question_id",
        "language",
    ) == [
        (question_id, language)
        for question_id in (1, 2)
        for language in ("go", "golang")
    ]
    assert collect_tuples(
        languages.filter_language_only_questions(questions_df, language_tags_df)
    ) == [(1, " Go")]
