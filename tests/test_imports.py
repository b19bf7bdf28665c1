"""Tests for importing tables from CSV dumps. The dumps are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from devpulse.operators.constraints import ConstraintViolation
from devpulse.plans.imports import import_table
from devpulse.sources.tables import open_table, read_table
from tests.builders import timestamp_at
from tests.compare import collect_tuples

HEADER = "note,stars,name,language,forks,open_issues,last_updated,stars_forks_ratio"


@pytest.fixture
def import_popular(spark, tmp_path, out_dir):
    def run_import(*lines: str) -> None:
        dump_path = tmp_path / "dump.csv"
        dump_path.write_text("\r\n".join(lines), newline="")
        import_table(spark, out_dir, "stored_popular", str(dump_path))

    return run_import


def test_import_matches_columns_by_name_and_casts_to_schema(
    spark, import_popular, out_dir
):
    import_popular(
        HEADER, 'x,5,"a,""b""",NaN,3,,2025-01-05 00:00:00,1.666', "x,0,c,,0,0,NaN,nan"
    )
    assert collect_tuples(read_table(spark, out_dir, "stored_popular")) == [
        ('a,"b"', "NaN", 5, 3, None, timestamp_at(), Decimal("1.67")),
        ("c", None, 0, 0, 0, None, None),
    ]
    with pytest.raises(FileExistsError):
        import_popular(HEADER)


@pytest.mark.parametrize(
    ("lines", "error", "culprit"),
    [
        (["name,stars", "a,1"], ConstraintViolation, "language"),
        ([HEADER, ",,a,,,,,", ",,a,,,,,"], ConstraintViolation, "name"),
        ([HEADER, ",many,a,,,,,"], SparkRuntimeException, "stars"),
        ([HEADER, ",,a,,,,,1e9"], SparkRuntimeException, "stars_forks_ratio"),
    ],
)
def test_invalid_dump_does_not_create_table(
    spark, import_popular, out_dir, lines, error, culprit
):
    with pytest.raises(error, match=culprit):
        import_popular(*lines)
    assert not open_table(spark, out_dir, "stored_popular").exists()
