"""Fuzz test reading and writing against Python's standard JSON and CSV modules.

All malformed documents and random strings are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from devpulse import schemas
from devpulse.sources.csv_files import CsvFolder
from devpulse.sources.csv_records import parse_records
from devpulse.sources.responses import parse_bodies
from tests.builders import (
    make_commit_weeks,
    make_df,
    page,
    question_document,
    repo_document,
)
from tests.compare import collect_tuples

SPECIAL_CHARS = [*'"",,\\\r\n\t #\'a', "\0", "\ufeff", "\u2028", "\U0001f600"]


def generate_random_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(6))) for _ in range(count)
    ]


def mutate_text(text: str, rng: random.Random) -> str:
    """Delete or replace a random substring of ``text``. The result may still be valid JSON."""
    start = rng.choice(
        [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
    )
    end = rng.choice([start, start + 1, start + 9, len(text)])
    return (
        text[:start]
        + rng.choice(["", "", *'{}[]",: \n\\0-', "null", "]}"])
        + text[end:]
    )


def get_json_root_type(text: str) -> str | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return {dict: "object", list: "array"}.get(type(value), "scalar")


@pytest.mark.parametrize(
    "document", [schemas.QUESTION_DOCUMENT, schemas.COMMIT_DOCUMENT]
)
def test_body_validation_matches_python_json_parser(spark, document):
    rng = random.Random(1)
    valid_documents = [
        page(question_document(1)),
        repo_document("a/b"),
        make_commit_weeks(1, 20),
        [],
        {},
    ]
    bodies = sorted(
        {mutate_text(json.dumps(rng.choice(valid_documents)), rng) for _ in range(8000)}
    )
    parsed_df = parse_bodies(
        make_df(spark, "body string", [(body,) for body in bodies]), document
    )
    assert dict(collect_tuples(parsed_df, "body", "root")) == {
        body: get_json_root_type(body) for body in bodies
    }


def test_csv_round_trip_preserves_arbitrary_text(spark, out_dir):
    rows = list(
        zip(generate_random_texts(5000, 2), range(5000), generate_random_texts(5000, 3))
    )
    df = make_df(spark, "first string, number int, last string", rows)
    folder = CsvFolder(spark, out_dir, df.schema)
    folder.replace(df)
    assert collect_tuples(folder.read()) == sorted(rows)


def test_parse_records_reads_python_csv_output(spark):
    def to_csv_record(fields: tuple[str, str]) -> tuple[str]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return (buffer.getvalue().removesuffix("\r\n"),)

    rows = list(zip(generate_random_texts(5000, 4), generate_random_texts(5000, 5)))
    records_df = make_df(
        spark, "text string", [to_csv_record(fields) for fields in rows]
    )
    parsed_df = parse_records(
        records_df, "text", schemas.make_schema(first=schemas.TEXT, last=schemas.TEXT)
    )
    assert collect_tuples(parsed_df, "first", "last", "reason") == sorted(
        (*row, None) for row in rows
    )
