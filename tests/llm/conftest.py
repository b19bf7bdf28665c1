"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest

from devpulse.llm.subwords import Vocabulary
from devpulse.llm.tables import SCHEMAS
from devpulse.plain_sql import load_sql


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def corpus_sql(sample_dir: str) -> Callable[[str], list[dict]]:
    """Provide a function that runs a named SQL query against the sample corpus in DuckDB."""

    def run_query(name: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(load_sql(name)).to_arrow_table().to_pylist()

    return run_query
