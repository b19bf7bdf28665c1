"""Tests for loading external CSV extracts. The malformed records are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from devpulse import schemas
from devpulse.plans.csv_loads import ActivityCsvLoad, CorrelationCsvLoad, PopularCsvLoad
from devpulse.plans.run import JobStatus, Run
from devpulse.sources.tables import TableNotReady
from tests.builders import SimulatedCrash, timestamp_at, date_at, write_inputs
from tests.compare import collect_tuples


@pytest.fixture
def extract(tmp_path_factory):
    """Return a function that writes a directory with one CSV file per list of lines."""

    def write_extract(*files: list[str], line_end: str = "\n") -> str:
        extract_dir = tmp_path_factory.mktemp("extract")
        for index, lines in enumerate(files):
            text = "".join(line + line_end for line in lines)
            (extract_dir / f"{index}.csv").write_bytes(text.encode())
        return str(extract_dir)

    return write_extract


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_popular_load_inserts_first_valid_record_per_new_name(
    spark, tmp_path, extract, line_end
):
    header = "stars,name,forks,open_issues,last_updated,stars_forks_ratio,note,language"
    first_file = [
        header,
        "1,a/old,1,1,,1,,go",
        ",a/new,1,1,,1,,go",
        '2,a/new,1,1,2025-01-05T01:00:00+01:00,1.005,," Go, ""x""\r\n"',
        "3,a/new,1,1,,1,,go",
        "4,A/new,1,1,yesterday,2.5e1,,",
    ]
    second_file = [
        header,
        *["5,a/new,1,1,,1,,go"] * 20,
        "6,b,1,1,2025-01-05 00:00:00,0,,c",
    ]
    invalid_file = [header, "1,,1,1,,1,,", "1,c,2147483648,1,,1,,", "1,c"]
    invalid_file += ["1,c,1,1,,inf,,", "1,c,1,1,,1e8,,"]
    run = Run.start(spark, write_inputs(tmp_path, stored_popular=[{"name": "a/old"}]))
    loader = PopularCsvLoad(
        run, extract(first_file, second_file, invalid_file, line_end=line_end)
    )

    assert (loader.load(), loader.load()) == (JobStatus.LOADED, JobStatus.REPEATED)
    assert collect_tuples(run.table("stored_popular").read()) == [
        ("A/new", None, 4, 1, 1, None, 25),
        ("a/new", ' Go, "x"\r\n', 2, 1, 1, timestamp_at(), Decimal("1.01")),
        ("a/old", *[None] * 6),
        ("b", "c", 6, 1, 1, timestamp_at(), 0),
    ]
    expected_rejects = {
        "forks": 1,
        "name": 1,
        "record": 1,
        "stars": 1,
        "stars_forks_ratio": 2,
    }
    assert run.reject_counts(loader.job) == expected_rejects


def test_activity_load_upserts_last_valid_record_and_preserves_id(
    spark, tmp_path, extract
):
    def make_line(repository: str, stars: object, date: str = "2025-01-05") -> str:
        return f"{repository},{stars},1,1,0.125,1,Go,,{date},0.00005,9"

    stored_repos = [
        {"repository": "kept", "id": 7},
        {"repository": "old", "id": 3, "analysis_date": date_at(9)},
    ]
    lines = [
        make_line("old", 1, "2025-02-02"),
        make_line("old", 2),
        make_line("old", "x"),
        make_line("new", 4),
    ]
    path = extract(
        [
            ",".join(schemas.REPO_ANALYSIS.names),
            *lines,
            make_line("new", 5, "2025-02-30"),
        ]
    )
    data_dir = write_inputs(tmp_path, stored_repos=stored_repos)
    for run_id in ("first", "again"):
        run = Run(spark, data_dir, data_dir, run_id)
        assert ActivityCsvLoad(run, path).load() is JobStatus.LOADED
        columns = ("repository", "id", "stars", "analysis_date", "commits_per_star")
        assert collect_tuples(run.table("stored_repos").read(), *columns) == [
            ("kept", 7, None, None, None),
            ("new", 8, 4, date_at(0), Decimal("0.0001")),
            ("old", 3, 2, date_at(0), Decimal("0.0001")),
        ]


def test_correlation_records_are_appended_once_per_load(
    spark, tmp_path, out_dir, extract, stop_around_commits, monkeypatch
):
    valid_line = "rust,-1.005,1,1,1,1,1,1,"
    invalid_lines = ["go,inf,,,,,,,", "go,,1.5,,,,,,", "go,,,,,,,", ",,,,,,,,,"]
    path = extract(["any header", valid_line, *invalid_lines, ",,,,,,,,", valid_line])
    run = Run(
        spark,
        write_inputs(tmp_path, correlation_history=[{"id": 40}]),
        out_dir,
        "weekly",
    )
    stop_around_commits()
    for _ in range(4):
        with pytest.raises(SimulatedCrash):
            CorrelationCsvLoad(run, path).load()
    monkeypatch.undo()
    assert CorrelationCsvLoad(run, path).load() is JobStatus.REPEATED
    assert (
        CorrelationCsvLoad(run, extract(["any header", "c,,,,,,,,"])).load()
        is JobStatus.LOADED
    )
    assert collect_tuples(
        run.table("correlation_history").read(), "id", "language", "avg_stars"
    ) == [
        (40, None, None),
        (41, "rust", Decimal("-1.01")),
        (42, None, None),
        (43, "rust", Decimal("-1.01")),
        (44, "c", None),
    ]


def test_handles_missing_or_empty_extracts_and_missing_tables(spark, tmp_path, extract):
    run = Run.start(spark, str(tmp_path))
    missing_path = str(tmp_path / "missing.csv")
    for loader_cls in (PopularCsvLoad, CorrelationCsvLoad):
        with pytest.raises(TableNotReady, match="no extract"):
            loader_cls(run, missing_path).load()
        assert not run.table(loader_cls.table).exists()
    for path in (
        missing_path,
        extract(),
        extract([]),
        extract([",".join(schemas.REPO_ANALYSIS.names)]),
    ):
        assert ActivityCsvLoad(run, path).load() is JobStatus.SKIPPED
    CorrelationCsvLoad(run, extract(["header", "go,,,,,,,,"]) + "/0.csv").load()
    assert collect_tuples(
        run.table("correlation_history").read(), "id", "language"
    ) == [(1, "go")]
