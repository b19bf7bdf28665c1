"""Tests for atomic, idempotent writes and materializing intermediate data in the shared directory."""

from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from devpulse import schemas, session
from devpulse.operators.constraints import ConstraintViolation
from devpulse.sources import tables
from devpulse.sources.tables import Table, TableNotReady, read_table
from devpulse.sources.versions import LoadId
from tests.builders import make_df, write_inputs
from tests.compare import get_physical_plan, collect_tuples

SCHEMA = schemas.make_schema(key=schemas.INT)


@pytest.fixture
def reopen(spark, out_dir):
    """Return a factory for new handles to the same table, simulating separate processes."""
    return lambda: Table(spark, out_dir, SCHEMA, key="key")


@pytest.fixture
def keys(spark):
    return lambda *values: make_df(spark, "key int", [(value,) for value in values])


def test_missing_table_reads_as_empty_but_is_not_ready(reopen):
    assert reopen().read().schema == SCHEMA
    with pytest.raises(TableNotReady):
        reopen().read_ready()
    reopen().create()
    assert reopen().read_ready().isEmpty()


def test_partial_write_failure_preserves_existing_rows(spark, reopen, keys):
    reopen().replace(keys(1))
    failing_column = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error(F.lit("lost"))
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        reopen().replace(
            spark.range(8, numPartitions=8).select(failing_column.alias("key"))
        )
    assert collect_tuples(reopen().read()) == [(1,)]


@pytest.mark.parametrize("added", [(1,), (2, 2), (None,)])
def test_rows_violating_key_constraint_are_not_committed(reopen, keys, added):
    reopen().append(keys(1))
    with pytest.raises(ConstraintViolation):
        reopen().append(keys(*added))
    assert collect_tuples(reopen().read()) == [(1,)]


def test_append_is_idempotent_per_load_id(reopen, keys):
    reopen().append(keys(1), LoadId("stream", 0))
    reopen().append(keys(2), LoadId("stream", 1))
    reopen().append(keys(3), LoadId("stream", 0))
    assert collect_tuples(reopen().read()) == [(1,), (2,)]


def test_table_resolves_latest_of_many_versions(reopen):
    for batch_id in range(12):
        reopen().publish([], [], [LoadId("stream", batch_id)])
    assert reopen().has(LoadId("stream", 11)) and not reopen().has(LoadId("stream", 12))


def test_overwriting_table_from_itself_preserves_reader_snapshot(reopen, keys):
    reopen().replace(keys(1))
    old_folders = reopen().version.folders
    snapshot_df = reopen().read()
    reopen().replace(snapshot_df.withColumn("key", F.col("key") + 1))
    assert (collect_tuples(snapshot_df), collect_tuples(reopen().read())) == (
        [(1,)],
        [(2,)],
    )
    assert reopen().superseded_folders() == old_folders


def test_stale_writer_fails_on_commit_conflict(reopen, keys):
    stale_writer = reopen()
    assert not stale_writer.exists()
    reopen().append(keys(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(keys(2))
    assert collect_tuples(reopen().read()) == [(1,)]


def test_compaction_preserves_rows_and_skips_large_folder(reopen, keys, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = reopen()
    for values in (range(20_000), [-1], [-2]):
        table.append(keys(*values))
    large_folder = table.version.folders[0]
    table.compact()
    assert reopen().version.folders[:-1] == [large_folder]
    assert collect_tuples(reopen().read()) == [(value,) for value in range(-2, 20_000)]


def test_copied_table_reads_files_from_new_location(spark, tmp_path):
    original_dir = write_inputs(
        tmp_path / "the original", correlation_history=[{"id": 1}]
    )
    history_table = tables.open_table(spark, original_dir, "correlation_history")
    history_table.append(history_table.read().withColumn("id", F.lit(2)))
    restored_dir = shutil.copytree(original_dir, tmp_path / "restored")
    restored_df = read_table(spark, str(restored_dir), "correlation_history")
    assert collect_tuples(restored_df, "id") == [(1,), (2,)]
    assert all("/restored/" in path for path in restored_df.inputFiles())


def test_only_landing_tables_are_readable_during_write(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    for table_name in ("stored_repos", "repo_snapshots"):
        (tmp_path / f"{table_name}.parquet" / "_temporary").mkdir()
    assert read_table(spark, data_dir, "repo_snapshots").isEmpty()
    with pytest.raises(TableNotReady):
        read_table(spark, data_dir, "stored_repos")


def test_materialize_truncates_lineage_using_shared_dir(spark):
    df, metrics = session.materialize_with_metrics(spark.range(4), total=F.sum("id"))
    assert metrics == {"total": 6}
    assert all(
        spark.conf.get(session.CHECKPOINT_DIR_KEY) in path for path in df.inputFiles()
    )
    assert collect_tuples(df) == [(0,), (1,), (2,), (3,)]


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_settings_restores_session_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session.temporary_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["99", "5"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_only_large_single_file_input_is_repartitioned(
    spark, sample_dir, messy_dir, monkeypatch
):
    def is_shuffled(data_dir: str) -> bool:
        return "Exchange" in get_physical_plan(
            tables.read_documents(spark, data_dir, "commit_responses")
        )

    assert not is_shuffled(sample_dir)
    monkeypatch.setattr(tables, "SPREAD_FROM_BYTES", 1)
    assert is_shuffled(sample_dir) and not is_shuffled(messy_dir)
