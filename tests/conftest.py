"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from devpulse.catalog import QUERIES
from devpulse.session import CHECKPOINT_DIR_KEY, build_session
from devpulse.sources.versions import VersionedFolder
from tests.builders import SimulatedCrash, write_inputs
from tests.compare import get_physical_plan, collect_tuples
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables, which are large enough to train and score models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture
def report(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Provide a function that runs a query on the given tables and returns its sorted rows."""

    def run_query(name: str, **tables: list[dict] | None) -> list[tuple]:
        data_dir = write_inputs(tmp_path_factory.mktemp("tables"), **tables)
        return collect_tuples(QUERIES[name](spark, data_dir))

    return run_query


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_around_commits(monkeypatch: pytest.MonkeyPatch) -> Callable[[], Counter]:
    """Provide a function that injects crashes into table commits.

    Each table crashes just before committing on its first attempt, and just after on its second.
    """
    attempts = Counter()
    original_publish = VersionedFolder.publish

    def crashing_publish(table: VersionedFolder, *args: object) -> None:
        attempts[table.path] += 1
        if attempts[table.path] > 1:
            original_publish(table, *args)
        if attempts[table.path] <= 2:
            raise SimulatedCrash(table.path)

    def inject_crashes() -> Counter:
        monkeypatch.setattr(VersionedFolder, "publish", crashing_publish)
        return attempts

    return inject_crashes
