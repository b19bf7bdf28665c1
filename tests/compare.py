"""Helpers for comparing Spark results with expected rows and reference SQL run in DuckDB."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from devpulse import schemas
from devpulse.plain_sql import load_sql


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(result: DataFrame | list[dict], key: str) -> dict:
    """Collect rows into a dictionary indexed by ``key``, which must be unique."""
    rows = result if isinstance(result, list) else collect_dicts(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def normalized(text: str | None) -> str | None:
    return text and text.lower().strip()


def parse_question_tags(question: dict) -> list[str]:
    """Return the distinct normalized tags of a stored question, preserving order."""
    tags = map(normalized, (question["tags"] or "").split(","))
    return [tag for tag in dict.fromkeys(tags) if tag]


def get_week_start(day: date) -> date:
    return day - timedelta(day.isoweekday() % 7)


def _sort_key(row: dict) -> tuple:
    non_floats = [str(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring row order and allowing a small tolerance for doubles."""
    rows = actual if isinstance(actual, list) else collect_dicts(actual)
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"got {row}, expected {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | list[dict], data_dir: str, query_name: str
) -> None:
    assert_same_rows(result, run_duckdb_query(data_dir, load_sql(query_name)))
