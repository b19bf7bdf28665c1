"""Small test tables dense in edge cases: ties, nulls, duplicates, extremes and malformed text.

All data is synthetic, including the corrupted documents and records.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from devpulse import schemas
from tests.builders import timestamp_at, date_at

NAMES = [
    *(f"{owner}/{name}" for owner in ("ann", "Ann", "bo") for name in "abcdefgh"),
    *(
        "",
        "solo",
        "a/b/c",
        "#hash/x",
        ' q"uote,/x ',
        "line\r\nbreak/x",
        "\uff5e/x",
        "\U0001f600/x",
    ),
]
LANGUAGES = [
    *(
        "Python",
        "python",
        "python",
        "PYTHON",
        " Python\t",
        "Go",
        "go",
        "\u00a0Go",
        "golang",
    ),
    *("C#", "C++", "Java", "java", "Rust", "Dart", "Unknown", "", " ", None),
]
TAGS = [
    *(
        "python",
        "python",
        "java",
        "go",
        "rust",
        "c++",
        "c#",
        "docker",
        "web",
        "db",
        "naïve",
    ),
    *("Python", " java", "go\u2003", "two words", "\uff5e", "\U0001f600", ""),
]
TITLES = [
    *(
        "Sorting a list",
        "Why is my loop slow?",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "#1",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        " padded\t",
        "&amp;",
        "日本語",
        "NA",
        "null",
        "",
    ),
    *("long " * 2000, None),
]
COUNTS = [
    0,
    0,
    1,
    2,
    3,
    8,
    16,
    200,
    201,
    1000,
    1001,
    5000,
    5000,
    70_000,
    -4,
    2**31 - 1,
    None,
]
QUESTION_IDS = [0, -5, *range(2**33, 2**33 + 70)]
LANGUAGE_TAGS = {
    "python": "python",
    "java": "java",
    "go": "go",
    "golang": "go",
    "rust": "rust",
    "c++": "c++",
    "c#": "c-sharp",
    "perl": "web",
}
BAD_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>502</html>",
        "{}",
        "[]",
        "null",
        "7",
        '"text"',
        "{'items': []}",
    ),
    *(
        '{"message": "quota"}',
        '{"error_message": "busy"}',
        '{"items": null}',
        '{"items": []} x',
    ),
    *(
        '{"message": null, "items": []}',
        '{"message": "partial", "items": [null]}',
        "[] []",
    ),
]
CSV_FIELDS = {
    "integer": [
        "+7",
        " 12 ",
        "-3",
        "007",
        "12.0",
        "",
        "1e3",
        "2147483648",
        "١٢",
        "9" * 20,
    ],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "",
        "0000-01-01",
        "1500-06-01",
    ],
    "ratio": [
        "5e-05",
        "4.9e-05",
        "-0.00005",
        ".5",
        "1.",
        "inf",
        "nan",
        "999999.99995",
        "1e9",
        "",
    ],
}


class _MessyDataGenerator(random.Random):
    def key(self, keys: list) -> object:
        """Pick a key with skew: a third of all draws go straight to the first key."""
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def instant(self, day_offset: int) -> datetime:
        minutes = self.choice([0, 0, 1, 15, 29, 30, 45, 60, 61, 150, 24 * 60])
        return timestamp_at(
            days=day_offset,
            minutes=minutes,
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )

    def poll_instant(self) -> datetime:
        return self.instant(self.choice([0, 1, 6, 7, 8, 28, 29, 35, 43]))

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def decimal(self) -> Decimal | None:
        return self.or_null(
            Decimal(self.choice(["0", "0.25", "0.25", "1.5", "-2", "4000.01"]))
        )

    def tags(self) -> list[str | None]:
        return [
            self.or_null(self.key(TAGS))
            for _ in range(self.choice([0, 1, 1, 1, 2, 3, 6]))
        ]

    def with_gaps(self, **fields: object) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def repo(self) -> dict:
        return self.with_gaps(
            full_name=self.choice([*NAMES, None]),
            stargazers_count=self.choice(COUNTS),
            forks_count=self.choice(COUNTS),
            open_issues_count=self.choice(COUNTS),
            language=self.choice(LANGUAGES),
            updated_at=self.choice(
                ["2025-01-31T23:59:59Z", "2025-02-30T00:00:00Z", "soon", None]
            ),
            owner={"message": "nested"},
            Archived=self.choice([False, None]),
        )

    def question(self) -> dict:
        return self.with_gaps(
            question_id=self.or_null(self.key(QUESTION_IDS)),
            title=self.choice(TITLES),
            tags=self.or_null(self.tags()),
            view_count=self.choice(COUNTS),
            answer_count=self.choice(COUNTS),
            score=self.choice(COUNTS),
            creation_date=self.choice([0, -1, 86_399, 86_400, 1_700_000_000, None]),
            is_answered=self.choice([True, False, None]),
        )

    def weeks(self) -> list[dict]:
        week_starts = [
            timestamp_at(weeks=self.randrange(9), days=self.choice([0] * 9 + [2]))
            for _ in range(12)
        ]
        return [
            self.with_gaps(
                total=self.choice(COUNTS + [0] * 9), week=int(start.timestamp())
            )
            for start in week_starts[: self.choice([1, 3, 8, 12])]
        ]

    def page(self, make_item: Callable[[], dict]) -> dict:
        return {
            "items": [make_item() for _ in range(self.randrange(12))],
            "has_more": False,
        }

    def responses(
        self, count: int, key_column: str, keys: list, make_document: Callable
    ) -> list[dict]:
        rows = []
        for response_id in self.sample(range(10 * count), count):
            day_offset = self.choice([0, 7, 7, 13, 14, 28])
            body = json.dumps(make_document(), indent=1)
            bodies = [body] * 8 + [body[:-1], *self.sample(BAD_BODIES, 2)]
            statuses = [200] * (2 if day_offset == 13 else 20) + [
                202,
                403,
                403,
                502,
                502,
            ]
            row = {
                "response_id": response_id,
                "run_date": date_at(day_offset),
                "fetched_at": self.instant(day_offset),
            }
            response = {"status": self.choice(statuses), "body": self.choice(bodies)}
            rows.append(row | response | {key_column: self.key(keys)})
        return self.with_copies(rows)

    def snapshots(self, count: int, make_fields: Callable[[], dict]) -> list[dict]:
        rows = []
        for snapshot_id in self.sample(range(10 * count), count):
            fetched_at = self.poll_instant()
            delay = timedelta(seconds=self.choice([0, 60, 86_400, 86_401, 1_000_000]))
            timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
            rows.append({"snapshot_id": snapshot_id} | timestamps | make_fields())
        return self.with_copies(rows)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicates = self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def repo_columns(self) -> dict:
        count_columns = ("stars", "forks", "open_issues", "total_commits_last_year")
        ratio_columns = (
            "stars_forks_ratio",
            "avg_weekly_commits",
            "commits_per_star",
            "activity_score",
        )
        return {
            "repository": self.key(NAMES),
            "language": self.key(LANGUAGES),
            "last_updated": self.or_null(self.instant(0)),
            "pushed_at": self.or_null(
                self.instant(self.choice([-35, -35, -14, 0, 7, 28]))
            ),
            "analysis_date": self.or_null(date_at(self.choice([-7, 70]))),
            **{name: self.choice(COUNTS) for name in count_columns},
            **{name: self.decimal() for name in ratio_columns},
        }

    def question_columns(self) -> dict:
        return self.question() | {
            "question_id": self.key(QUESTION_IDS),
            "tag": self.key(TAGS[:5] + TAGS[-7:]),
            "created_at": self.or_null(self.instant(self.choice([-1, 0, 0, 6, 7]))),
            "creation_date": self.or_null(date_at(self.randrange(-10, 63))),
            "answer_ratio": self.decimal(),
        }

    def stored_question(self, question_id: int) -> dict:
        tags = self.choice([",", ",", ", "]).join(tag or "" for tag in self.tags())
        return self.question_columns() | {
            "question_id": question_id,
            "tags": self.or_null(tags),
        }

    def csv_record(self) -> str | None:
        def fuzz_field(field_type: str, default: object) -> object:
            return (
                self.choice(CSV_FIELDS[field_type]) if self.random() < 0.15 else default
            )

        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(
            [
                fuzz_field("integer", self.key(QUESTION_IDS)),
                self.choice(TITLES),
                self.choice(["", "go", "a,b"]),
                *(fuzz_field("integer", self.randrange(9)) for _ in range(3)),
                fuzz_field("date", "2024-12-31"),
                self.choice(["true", "TRUE", "False", "1", " true", ""]),
                fuzz_field("ratio", self.random()),
            ]
        )
        text = buffer.getvalue()[:-2]
        header = ",".join(schemas.QUESTIONS.names)
        malformed = [
            None,
            "",
            header,
            f"{text},",
            f'"{text}',
            text.partition(",")[2],
            f'x"{text}',
        ]
        return self.choice(malformed) if self.random() < 0.2 else text


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    gen = _MessyDataGenerator(seed)
    languages = [None, "python", "c#", "c++", "objective c", ""]
    stored_ids = [*gen.sample(QUESTION_IDS, 30), *range(1, 250)]
    return {
        "search_responses": gen.responses(
            90, "language", languages, lambda: gen.page(gen.repo)
        ),
        "detail_responses": gen.responses(400, "repository", NAMES[:-3], gen.repo),
        "commit_responses": gen.responses(400, "repository", NAMES, gen.weeks),
        "question_responses": gen.responses(
            80, "tag", TAGS, lambda: gen.page(gen.question)
        ),
        "repo_snapshots": gen.snapshots(300, gen.repo_columns),
        "question_snapshots": gen.snapshots(400, gen.question_columns),
        "question_csv": [
            {"record_id": -n, "csv_text": gen.csv_record()} for n in range(400)
        ],
        "stored_popular": [
            gen.repo_columns() | {"name": name} for name in gen.sample(NAMES, 12)
        ],
        "stored_repos": [
            gen.repo_columns() | {"repository": name, "id": 3 * index}
            for index, name in enumerate(
                gen.sample(NAMES, 22) + [f"cy/{n}" for n in range(60)]
            )
        ],
        "stored_questions": [
            gen.stored_question(question_id) for question_id in stored_ids
        ],
        "correlation_history": [
            {
                "id": n,
                "language": gen.choice(LANGUAGES),
                "questions_per_star": gen.decimal(),
            }
            for n in range(60)
        ],
        "language_tags": [
            {"language": name, "tag": tag} for name, tag in LANGUAGE_TAGS.items()
        ],
    }
