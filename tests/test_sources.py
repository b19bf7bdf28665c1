"""Tests for reading JSON bodies, JSON files and CSV. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from devpulse import schemas
from devpulse.quality.rejects import rejected_responses
from devpulse.sources.csv_files import CsvFolder, read_csv
from devpulse.sources.csv_records import parse_records
from devpulse.sources.extracts import extract_commit_totals
from devpulse.sources.json_files import SearchFiles
from devpulse.sources.tables import read_table
from tests.builders import timestamp_at, make_df, page, make_response, write_inputs
from tests.compare import collect_by_key, collect_tuples
from tests.messy import TITLES


def test_rejected_responses_report_rejection_reason(spark, tmp_path):
    search_responses = [
        make_response(1, page()),
        make_response(2, {"error_message": "busy"}, status=202),
        make_response(3, '{"items": [{"full_name": "a/b"}]'),
        make_response(4, '{"items": []} trailing'),
        make_response(
            5, {"message": "slow down", "error_message": "other", "items": []}
        ),
        make_response(6, [page()]),
        make_response(7, {"items": None}),
    ]
    commit_responses = [
        make_response(8, {}, status=202),
        make_response(9, []),
        make_response(10, {}),
        make_response(11, [0]),
    ]
    data_dir = write_inputs(
        tmp_path,
        search_responses=search_responses * 2,
        commit_responses=commit_responses,
        detail_responses=[
            make_response(12, {}),
            make_response(13, []),
            make_response(14, None),
        ],
    )
    assert collect_tuples(
        rejected_responses(spark, data_dir), "response_id", "reason", "message"
    ) == [
        (2, "status", "busy"),
        (3, "unreadable", None),
        (4, "unreadable", None),
        (5, "message", "slow down"),
        (6, "shape", None),
        (7, "shape", None),
        (8, "pending", None),
        (10, "shape", None),
        (13, "shape", None),
        (14, "unreadable", None),
    ]


def test_extract_commit_totals_counts_weeks_and_sums_commits(spark, tmp_path):
    bodies = [[], [{}, {"total": 4}, None], {"total": 9}, '[{"total": 1}, {"tot']
    data_dir = write_inputs(
        tmp_path, commit_responses=[make_response(*args) for args in enumerate(bodies)]
    )
    totals_df = extract_commit_totals(read_table(spark, data_dir, "commit_responses"))
    assert collect_tuples(
        totals_df, "response_id", "week_count", "total_commits", "reason"
    ) == [
        (0, 0, 0, None),
        (1, 3, 4, None),
        (2, 0, 0, "shape"),
        (3, 0, 0, "unreadable"),
    ]


def test_search_files_can_be_read_by_language(spark, tmp_path, out_dir):
    languages = ["c#", "c++", "007", "", None]
    search_responses = [
        make_response(i, "{\n}", language=language)
        for i, language in enumerate(languages)
    ]
    data_dir = write_inputs(tmp_path, search_responses=search_responses * 2)
    search_files = SearchFiles(spark, out_dir)
    assert search_files.read().columns == ["response_id", "body", "language"]
    assert search_files.read().isEmpty()

    search_files.replace(read_table(spark, data_dir, "search_responses"))
    assert collect_tuples(search_files.read("c#")) == [(0, "{\n}", "c#")]
    assert collect_tuples(search_files.read(), "response_id", "language") == list(
        enumerate(["c#", "c++", "007", None, None])
    )


def test_csv_round_trips_special_characters_in_spark_and_python(spark, out_dir):
    texts = [*TITLES, "\ufeffmark", '""', "\r", "\n", '",\n"', "x" * 100_000]
    df = make_df(
        spark,
        "text string, n int, time timestamp",
        [(text, 1, timestamp_at()) for text in texts],
    )
    csv_folder = CsvFolder(spark, out_dir, df.schema)
    csv_folder.replace(df.repartition(3))
    assert collect_tuples(csv_folder.read()) == collect_tuples(df)

    python_texts = []
    for path in Path(out_dir).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            python_texts += [
                record["text"] for record in csv.DictReader(file, strict=True)
            ]
    assert sorted(python_texts) == sorted(text or "" for text in texts)


def test_read_csv_maps_columns_by_position_and_fails_on_malformed_record(
    spark, tmp_path
):
    schema = schemas.make_schema(language=schemas.TEXT, stars=schemas.INT)
    (tmp_path / "good.csv").write_text("stars,other\ngo,3\n,\n")
    (tmp_path / "bad.csv").write_text("language,stars\ngo,many\n")
    assert collect_tuples(read_csv(spark, [f"{tmp_path}/good.csv"], schema)) == [
        (None, None),
        ("go", 3),
    ]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, [f"{tmp_path}/bad.csv"], schema).collect()


def test_csv_records_are_parsed_strictly(spark):
    valid_record = '+1,"a ""b"",\nc",, 7 ,0,-2,2024-02-29,TRUE,5e-05'
    expected_reasons = {
        valid_record: None,
        "1,t,a,1,1,1,2024-01-05,1,1e-999999999": None,
        None: "record",
        "1,t,a,1,1,1,2024-01-05,true": "record",
        '1,"t"x,a,1,1,1,2024-01-05,true,0': "record",
        "9223372036854775808,t,a,x,1,1,2024-01-05,true,0": "question_id",
        "1,t,a,12.0,1,1,2024-01-05,true,0": "view_count",
        "1,t,a,1,,1,2024-01-05,true,0": "answer_count",
        "1,t,a,1,1,2147483648,2024-01-05,true,0": "score",
        "1,t,a,1,1,1,2023-02-29,true,0": "creation_date",
        "1,t,a,1,1,1,2024-01-05,true,nan": "answer_ratio",
        "1,t,a,1,1,1,2024-01-05,true,999999.99995": "answer_ratio",
    }
    header = ",".join(schemas.QUESTIONS.names)
    records_df = make_df(
        spark, "text string", [(text,) for text in [header, *expected_reasons]]
    )
    parsed = collect_by_key(
        parse_records(records_df, "text", schemas.QUESTIONS), "text"
    )
    assert {text: row["reason"] for text, row in parsed.items()} == expected_reasons
    expected_values = [
        1,
        'a "b",\nc',
        "",
        7,
        0,
        -2,
        date(2024, 2, 29),
        True,
        Decimal("0.0001"),
    ]
    assert [
        parsed[valid_record][name] for name in schemas.QUESTIONS.names
    ] == expected_values
