"""Streaming tests covering multiple micro-batches, out-of-order data and restarts at each commit."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from devpulse.catalog import STREAMS
from devpulse.plain_sql import load_sql
from devpulse.sources import tables
from devpulse.sources.responses import DETAILS
from devpulse.streaming.landing import LandingStream, land_responses
from devpulse.streaming.questions import (
    DailyTagCounts,
    NewQuestions,
    QuestionProgress,
    stream_new_questions,
)
from devpulse.streaming.repos import LanguageTotals, PopularInsert, stream_repo_upsert
from devpulse.streaming.runner import Pace
from devpulse.streaming.scores import ActivityScores, score_pairs
from tests.builders import (
    timestamp_at,
    make_commit_weeks,
    date_at,
    to_json_line,
    append_parquet_file,
    page,
    repo_document,
    make_response,
    make_snapshot,
    write_inputs,
)
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    run_duckdb_query,
    collect_tuples,
)


def assert_feed_fully_ingested(feed_df, data_dir: str) -> None:
    """Assert that each unstored question appears once and matches one of its source items."""
    candidates = run_duckdb_query(data_dir, load_sql("unstored_question_items"))
    emitted_by_id = collect_by_key(feed_df, "question_id")
    assert emitted_by_id and emitted_by_id.keys() == {
        row["question_id"] for row in candidates
    }
    assert all(row in candidates for row in emitted_by_id.values())


def test_feed_emits_every_unstored_sample_question(spark, sample_dir):
    assert_feed_fully_ingested(stream_new_questions(spark, sample_dir), sample_dir)


def test_redelivered_reject_is_quarantined_once(spark, tmp_path, out_dir):
    search_responses = [
        make_response(1, page(repo_document(None), repo_document("a/b")), language="go")
    ]
    data_dir = write_inputs(tmp_path, search_responses=search_responses)
    append_parquet_file(
        data_dir,
        "search_responses",
        [*search_responses, make_response(2, None, language="go")],
    )
    stream = PopularInsert(spark, data_dir, out_dir, Pace(files_per_batch=1))
    assert collect_tuples(stream.run(), "name") == [("a/b",)]
    rejects = collect_tuples(stream.quarantine().read(), "response_id", "reason")
    assert rejects == [(1, "missing_full_name"), (2, "unreadable")]


def test_totals_reflect_repo_language_change_while_stream_is_running(
    spark, tmp_path, out_dir
):
    def make_repo_snapshot(hour: int, language: str) -> dict:
        return make_snapshot(
            hour,
            timestamp_at(hours=hour),
            repository="a/b",
            language=language,
            stars=1001,
        )

    data_dir = write_inputs(tmp_path, repo_snapshots=[make_repo_snapshot(2, "Go")])
    reader = LanguageTotals(spark, data_dir, out_dir)
    query = LanguageTotals(
        spark, data_dir, out_dir, Pace(interval="100 milliseconds")
    ).start()
    try:
        query.processAllAvailable()
        assert collect_tuples(reader.result()) == [("go", 1, 1, 1001, 0)]
        append_parquet_file(
            data_dir,
            "repo_snapshots",
            [make_repo_snapshot(3, "Rust"), make_repo_snapshot(1, "C")],
        )
        query.processAllAvailable()
        assert collect_tuples(reader.result()) == [("rust", 1, 1, 1001, 0)]
    finally:
        query.stop()


def test_responses_within_15_minutes_join_despite_late_arrival(
    spark, tmp_path, out_dir
):
    def make_commit_response(response_id: int, **time_offset: float) -> dict:
        return make_response(
            response_id,
            make_commit_weeks(1, 2),
            repository="a/b",
            fetched_at=timestamp_at(**time_offset),
        )

    detail_response = make_response(0, repo_document("a/b"), repository="a/b")
    data_dir = write_inputs(
        tmp_path,
        detail_responses=[detail_response],
        commit_responses=[make_commit_response(9, days=300)],
    )
    assert ActivityScores(spark, data_dir, out_dir).run().isEmpty()
    late_responses = [
        make_commit_response(1, minutes=-15),
        make_commit_response(2, minutes=15),
        make_commit_response(3, minutes=15, microseconds=1),
    ]
    append_parquet_file(data_dir, "commit_responses", late_responses)
    append_parquet_file(data_dir, "detail_responses", [detail_response])
    scores_df = ActivityScores(spark, data_dir, out_dir).run()
    assert collect_tuples(scores_df, "detail_id", "commit_id", "total_commits") == [
        (0, 1, 3),
        (0, 2, 3),
    ]


@pytest.mark.parametrize("kind", [LanguageTotals, DailyTagCounts, QuestionProgress])
def test_micro_batch_does_not_rescan_history(
    spark, tmp_path, out_dir, monkeypatch, set_conf, kind
):
    def make_keyed_snapshot(snapshot_id: int) -> dict:
        key_columns = {
            "repository": f"a/{snapshot_id % 500}",
            "question_id": snapshot_id % 500,
            "tag": "go",
        }
        return make_snapshot(
            snapshot_id,
            timestamp_at(seconds=snapshot_id),
            stars=snapshot_id,
            **key_columns,
        )

    table_names = ("repo_snapshots", "question_snapshots")
    data_dir = write_inputs(
        tmp_path,
        **dict.fromkeys(table_names, list(map(make_keyed_snapshot, range(2000)))),
    )
    set_conf("spark.sql.shuffle.partitions", "3")
    stream = kind(spark, data_dir, out_dir)
    stream.run()
    for table_name in table_names:
        append_parquet_file(
            data_dir, table_name, [make_keyed_snapshot(0), make_keyed_snapshot(2000)]
        )
    with monkeypatch.context() as patch:
        patch.delattr(tables.Table, "_read")
        query = stream.start()
        query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numRowsUpdated, state_operator.numShufflePartitions) == (
        1,
        3,
    )
    assert_matches_sql(stream.result(), data_dir, f"stream_{kind.name}")


def test_bucketing_repos_bounds_state_row_count(spark, tmp_path, out_dir):
    snapshots = [
        make_snapshot(i, timestamp_at(), repository=f"a/{i}") for i in range(20_000)
    ]
    stream = LanguageTotals(
        spark, write_inputs(tmp_path, repo_snapshots=snapshots), out_dir
    )
    query = stream.start()
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated <= 2**14
    assert collect_tuples(stream.result()) == [(None, 20_000, 0, None, 0)]


def test_repos_in_same_state_bucket_are_updated_independently(
    spark, tmp_path, out_dir, monkeypatch, set_conf
):
    def make_repo_snapshot(
        index: int, hour: int, repository: str, language: str | None, stars: int | None
    ) -> dict:
        columns = {"language": language, "stars": stars, "open_issues": index}
        # IDs this large lose precision and all compare equal if cast to double.
        return make_snapshot(
            2**60 + index, timestamp_at(hours=hour), repository=repository, **columns
        )

    def ingest_and_collect_totals(*snapshots: dict) -> list[tuple]:
        append_parquet_file(tmp_path, "repo_snapshots", list(snapshots))
        return collect_tuples(LanguageTotals(spark, str(tmp_path), out_dir).run())

    monkeypatch.setattr("devpulse.streaming.state.BUCKETS", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    first_batch = [
        make_repo_snapshot(1, 5, "a/b", "Go", 2000),
        make_repo_snapshot(2, 5, "a/B", "Go", 10),
        make_repo_snapshot(3, 5, "a/c", "C", 1),
    ]
    assert ingest_and_collect_totals(*first_batch) == [
        ("c", 1, 0, 1, 3),
        ("go", 2, 1, 1005, 3),
    ]

    late = make_repo_snapshot(4, 4, "a/b", "C", 7)
    same_timestamp = make_repo_snapshot(5, 5, "a/c", None, None)
    newer = make_repo_snapshot(7, 6, "a/B", "C", 20)
    latest = make_repo_snapshot(6, 7, "a/B", "Rust", 30)
    expected_totals = [
        (None, 1, 0, None, 5),
        ("go", 2, 1, 1002, 9),
        ("rust", 1, 0, 30, 6),
    ]
    assert (
        ingest_and_collect_totals(
            newer,
            late,
            same_timestamp,
            make_repo_snapshot(8, 1, "a/d", "Go", 4),
            latest,
        )
        == expected_totals
    )
    assert ingest_and_collect_totals(*first_batch, latest) == expected_totals
    assert ingest_and_collect_totals(
        make_repo_snapshot(9, 8, "a/b", "Rust", 50),
        make_repo_snapshot(10, 8, "a/c", "Go", None),
    ) == [
        ("go", 2, 0, 4, 18),
        ("rust", 2, 0, 40, 15),
    ]


def test_skewed_join_key_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "101")
    skewed_df = spark.range(60).selectExpr(
        "id response_id", "'a/b' repository", "now() fetched_at"
    )
    pairs_df = score_pairs(
        skewed_df.selectExpr("*", "1 stars", "1 open_issues"),
        skewed_df.selectExpr("*", "1 total_commits", "1 week_count"),
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 * 60 and max(partition_sizes) < 60 * 20


def test_only_hot_key_responses_are_replicated_across_all_salts(
    spark, tmp_path, out_dir
):
    def ingest_and_count_state_updates(repository: str, response_ids: range) -> int:
        for table_name, body in ("detail_responses", {}), ("commit_responses", []):
            append_parquet_file(
                tmp_path,
                table_name,
                [
                    make_response(response_id, body, repository=repository)
                    for response_id in response_ids
                ],
            )
        query = ActivityScores(spark, str(tmp_path), out_dir).start()
        query.awaitTermination()
        state_operators = {
            operator.operatorName: operator
            for operator in query.lastProgress.stateOperators
        }
        return state_operators["symmetricHashJoin"].numRowsUpdated

    assert ingest_and_count_state_updates("a/quiet", range(5)) == 5 * (2 + 2)
    assert ingest_and_count_state_updates("a/busy", range(100, 160)) == 60 * (8 + 4)


def test_each_response_pair_is_emitted_once_with_or_without_skew(
    spark, tmp_path, out_dir
):
    def ingest_and_collect_pairs(
        response_ids: list[int | None], **overrides: object
    ) -> list[tuple]:
        for table_name, body in ("detail_responses", {}), (
            "commit_responses",
            make_commit_weeks(1, None),
        ):
            base_response = make_response(0, body, repository="a/b") | overrides
            append_parquet_file(
                tmp_path,
                table_name,
                [
                    base_response | {"response_id": response_id}
                    for response_id in response_ids
                ],
            )
        scores_df = ActivityScores(spark, str(tmp_path), out_dir).run()
        return collect_tuples(scores_df.fillna(-1), "detail_id", "commit_id")

    assert ingest_and_collect_pairs(list(range(100, 140)), repository=None) == []
    assert ingest_and_collect_pairs(list(range(200, 240)), fetched_at=None) == []
    assert ingest_and_collect_pairs([300], body=None) == []
    assert ingest_and_collect_pairs([None, None, 0, 0]) == list(
        product(range(-1, 1), repeat=2)
    )
    assert ingest_and_collect_pairs([*range(40), 7]) == list(
        product(range(-1, 40), repeat=2)
    )
    assert ingest_and_collect_pairs([7, 40]) == list(product(range(-1, 41), repeat=2))


def test_activity_score_state_stores_do_not_preallocate_disk_space(
    spark, tmp_path, out_dir
):
    def list_manifests() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory()).parent.glob(
                "StateStoreId*/*/MANIFEST-*"
            )
        )

    detail_response = make_response(0, repo_document("a/b"), repository="a/b")
    existing_manifests = list_manifests()
    ActivityScores(
        spark, write_inputs(tmp_path, detail_responses=[detail_response]), out_dir
    ).run()
    allocated_bytes = [
        path.stat().st_blocks * 512 for path in list_manifests() - existing_manifests
    ]
    assert allocated_bytes and max(allocated_bytes) < 2**20


def test_inbox_files_are_ingested_once_and_feed_downstream_streams(
    spark, tmp_path, out_dir
):
    def make_response_line(response_id: int, body: object, **overrides: object) -> str:
        envelope = make_response(
            response_id,
            None,
            on=response_id,
            repository=f"a/{response_id}",
            **overrides,
        )
        return to_json_line(envelope | {"body": body})

    inbox_dir = tmp_path / "detail_responses"
    inbox_dir.mkdir()
    (inbox_dir / "1.json").write_text(
        make_response_line(1, repo_document("a/1", 7))
        + make_response_line(2, "<html>", status=502)
    )
    land_responses(spark, str(tmp_path), out_dir)
    # The line with a missing status and the truncated line are synthetic.
    (inbox_dir / "2.json").write_text(
        make_response_line(3, "{}")
        + make_response_line(4, {}, status=None)
        + make_response_line(5, {})[:-9]
    )
    landing_stream = LandingStream(spark, str(tmp_path), out_dir, DETAILS, Pace())

    assert collect_tuples(
        landing_stream.run(), "response_id", "run_date", "fetched_at"
    ) == [(i, date_at(i), timestamp_at(days=i, seconds=i)) for i in (1, 2, 3)]
    rejects_df = landing_stream.quarantine().read()
    assert collect_tuples(rejects_df, "reason") == [
        ("missing_status",),
        ("unreadable",),
    ]
    repos_df = stream_repo_upsert(spark, out_dir)
    assert collect_tuples(repos_df, "repository", "stars", "analysis_date") == [
        ("a/1", 7, date_at(1)),
        ("a/3", 0, date_at(3)),
    ]
