"""Schemas for the raw data, its JSON payloads and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()
DECIMAL_2 = DecimalType(10, 2)
DECIMAL_4 = DecimalType(10, 4)


def make_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# JSON payloads. Field names match the two source APIs.

ERROR_DOCUMENT = make_schema(message=TEXT, error_message=TEXT)

REPO_FIELDS = make_schema(
    full_name=TEXT,
    stargazers_count=INT,
    forks_count=INT,
    open_issues_count=INT,
    language=TEXT,
    updated_at=TEXT,
    pushed_at=TEXT,
)

QUESTION_FIELDS = make_schema(
    question_id=BIGINT,
    title=TEXT,
    tags=ArrayType(TEXT),
    view_count=INT,
    answer_count=INT,
    score=INT,
    creation_date=BIGINT,
    is_answered=BOOLEAN,
)

SEARCH_DOCUMENT = make_schema(ERROR_DOCUMENT, items=ArrayType(REPO_FIELDS))
DETAIL_DOCUMENT = make_schema(ERROR_DOCUMENT, REPO_FIELDS)
COMMIT_DOCUMENT = ArrayType(make_schema(total=INT, week=BIGINT))
QUESTION_DOCUMENT = make_schema(ERROR_DOCUMENT, items=ArrayType(QUESTION_FIELDS))

# Raw landing tables.

_RESPONSE = make_schema(
    response_id=BIGINT, run_date=DATE, fetched_at=TIMESTAMP, status=INT, body=TEXT
)
_SNAPSHOT = make_schema(snapshot_id=BIGINT, fetched_at=TIMESTAMP, landed_at=TIMESTAMP)

SEARCH_RESPONSES = make_schema(_RESPONSE, language=TEXT)
REPO_RESPONSES = make_schema(_RESPONSE, repository=TEXT)
QUESTION_RESPONSES = make_schema(_RESPONSE, tag=TEXT)

REPO_SNAPSHOTS = make_schema(
    _SNAPSHOT,
    repository=TEXT,
    language=TEXT,
    stars=INT,
    forks=INT,
    open_issues=INT,
    last_updated=TIMESTAMP,
    pushed_at=TIMESTAMP,
)

QUESTION_SNAPSHOTS = make_schema(
    _SNAPSHOT,
    tag=TEXT,
    question_id=BIGINT,
    title=TEXT,
    tags=ArrayType(TEXT),
    view_count=INT,
    answer_count=INT,
    score=INT,
    created_at=TIMESTAMP,
    is_answered=BOOLEAN,
)

QUESTION_CSV = make_schema(record_id=BIGINT, csv_text=TEXT)

# Stored tables.

POPULAR = make_schema(
    name=TEXT,
    language=TEXT,
    stars=INT,
    forks=INT,
    open_issues=INT,
    last_updated=TIMESTAMP,
    stars_forks_ratio=DECIMAL_2,
)

REPO_METRICS = make_schema(
    stars=INT,
    forks=INT,
    total_commits_last_year=INT,
    avg_weekly_commits=DECIMAL_2,
    open_issues=INT,
    language=TEXT,
    last_updated=TIMESTAMP,
    analysis_date=DATE,
    commits_per_star=DECIMAL_4,
    activity_score=DECIMAL_2,
)
REPO_ANALYSIS = make_schema(make_schema(repository=TEXT), REPO_METRICS)
REPOS = make_schema(make_schema(repository=TEXT, id=BIGINT), REPO_METRICS)

QUESTIONS = make_schema(
    question_id=BIGINT,
    title=TEXT,
    tags=TEXT,
    view_count=INT,
    answer_count=INT,
    score=INT,
    creation_date=DATE,
    is_answered=BOOLEAN,
    answer_ratio=DECIMAL_4,
)

CORRELATION = make_schema(
    language=TEXT,
    avg_stars=DECIMAL_2,
    total_commits=BIGINT,
    question_count=BIGINT,
    avg_answers=DECIMAL_2,
    avg_score=DECIMAL_2,
    answer_ratio=DECIMAL_4,
    questions_per_star=DECIMAL_4,
    commits_per_question=DECIMAL_2,
)
CORRELATION_HISTORY = make_schema(make_schema(id=BIGINT), CORRELATION)

DASHBOARD = make_schema(
    language=TEXT,
    avg_stars=DOUBLE,
    avg_commits=DOUBLE,
    question_count=BIGINT,
    answer_ratio=DOUBLE,
    questions_per_star=DOUBLE,
)
TAG_DASHBOARD = make_schema(
    make_schema(language=TEXT, repo_count=BIGINT),
    select_fields(DASHBOARD, *DASHBOARD.names[1:]),
)

LANGUAGE_TAGS = make_schema(language=TEXT, tag=TEXT)

# item_index is a rejected item's position in its response, or null if the whole response was rejected.
QUARANTINE = make_schema(
    source_table=TEXT,
    run_date=DATE,
    request_key=TEXT,
    response_id=BIGINT,
    item_index=INT,
    reason=TEXT,
    payload=TEXT,
)

# Append-only landing tables. Reads include the files that have arrived so far.
LANDED_TABLES = {
    "search_responses": SEARCH_RESPONSES,
    "detail_responses": REPO_RESPONSES,
    "commit_responses": REPO_RESPONSES,
    "question_responses": QUESTION_RESPONSES,
    "repo_snapshots": REPO_SNAPSHOTS,
    "question_snapshots": QUESTION_SNAPSHOTS,
}

# Target tables written by the jobs.
STORED_TABLES = {
    "stored_popular": POPULAR,
    "stored_repos": REPOS,
    "stored_questions": QUESTIONS,
    "correlation_history": CORRELATION_HISTORY,
    "dashboard": DASHBOARD,
    "dashboard_by_tag": TAG_DASHBOARD,
}

TABLES = {
    **LANDED_TABLES,
    **STORED_TABLES,
    "question_csv": QUESTION_CSV,
    "language_tags": LANGUAGE_TAGS,
}

# Primary keys. Every load keeps these columns unique and non-null.
KEYS = {
    "stored_popular": "name",
    "stored_repos": "repository",
    "stored_questions": "question_id",
    "correlation_history": "id",
}
