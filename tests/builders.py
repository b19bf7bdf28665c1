"""Builders for small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devpulse import schemas

# Base timestamp for test data; falls on a Sunday.
START = datetime(2025, 1, 5, tzinfo=UTC)

INPUTS = [name for name in schemas.TABLES if not name.startswith("dashboard")]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def date_at(day_offset: int) -> date:
    return timestamp_at(days=day_offset).date()


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def append_parquet_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))
    temp_path = table_dir / ".draft"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_inputs(data_dir: Path | str, **tables: list[dict] | None) -> str:
    """Write all input tables. Omitted tables are written empty; those set to None are skipped."""
    for name, rows in (dict.fromkeys(INPUTS, []) | tables).items():
        if rows is not None:
            append_parquet_file(data_dir, name, rows)
    return str(data_dir)


def make_response(
    response_id: int, body: object, on: int = 0, **overrides: object
) -> dict:
    """Build an HTTP 200 response fetched ``response_id`` seconds into the run on day ``on``."""
    return {
        "response_id": response_id,
        "run_date": date_at(on),
        "fetched_at": timestamp_at(days=on, seconds=response_id),
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides


def to_json_line(row: dict) -> str:
    """Serialize a response in the JSON Lines format that fetchers write."""
    return json.dumps(row, default=lambda value: value.isoformat()) + "\n"


def make_snapshot(snapshot_id: int, fetched_at: datetime, **columns: object) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    } | columns


def page(*items: dict | None) -> dict:
    return {"items": list(items)}


def repo_document(
    name: str | None, stars: int = 10, forks: int | None = 4, **fields
) -> dict:
    return {
        "full_name": name,
        "stargazers_count": stars,
        "forks_count": forks,
        "open_issues_count": 5,
        "language": "Python",
        "updated_at": "2025-01-05T00:00:00Z",
    } | fields


def question_document(question_id: int | None, **fields: object) -> dict:
    return {
        "question_id": question_id,
        "title": "Sorting a list",
        "tags": ["python"],
        "view_count": 8,
        "answer_count": 1,
        "score": 3,
        "creation_date": 1_700_000_000,
        "is_answered": True,
    } | fields


def make_commit_weeks(*totals: int | None) -> list[dict]:
    """Build commit totals for consecutive weeks, beginning at ``START``."""
    return [
        {"total": total, "week": int(timestamp_at(weeks=week).timestamp())}
        for week, total in enumerate(totals)
    ]


def make_tagged_questions(*tag_strings: str | None) -> list[dict]:
    return [{"question_id": i, "tags": tags} for i, tags in enumerate(tag_strings, 1)]
