"""Extract typed rows from the four kinds of raw API responses.

Batch and streaming jobs share these transformations so that both apply the same validation.
Each returns accepted and rejected rows together; rejected rows have a non-null ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import metrics
from devpulse.functions.arrays import array_sum
from devpulse.functions.columns import coalesce_zero
from devpulse.functions.dates import epoch_date, parse_timestamp
from devpulse.functions.text import join_tags
from devpulse.sources.responses import (
    COMMITS,
    DETAILS,
    QUESTIONS,
    RESPONSE_ORDER,
    SEARCHES,
    response_error_reason,
    flatten_items,
    has_items,
    has_root_type,
    is_ok,
    parse_responses,
)

# Default language for repositories whose payload does not specify one.
UNKNOWN_LANGUAGE = "Unknown"

# Repository table columns populated from the detail response.
DETAIL_FIELDS = ("stars", "forks", "open_issues", "language", "last_updated")

QUESTION_DEFAULTS = {
    "title": "",
    "view_count": 0,
    "answer_count": 0,
    "score": 0,
    "is_answered": False,
}
_METADATA_COLUMNS = (*schemas.QUARANTINE.names, "fetched_at")


def repo_columns(struct_column: str) -> list[Column]:
    """Return a repository struct's name, counts and update time, aliased to table column names."""
    repo = F.col(struct_column)
    return [
        repo["full_name"].alias("name"),
        repo["stargazers_count"].alias("stars"),
        repo["forks_count"].alias("forks"),
        repo["open_issues_count"].alias("open_issues"),
        parse_timestamp(repo["updated_at"]).alias("last_updated"),
    ]


def extract_popular_items(searches_df: DataFrame) -> DataFrame:
    """Extract repositories from per-language searches, labeled with the requested language."""
    parsed_df = parse_responses(searches_df.where(F.isnotnull("language")), SEARCHES)
    required_fields = [
        "full_name",
        "stargazers_count",
        "forks_count",
        "open_issues_count",
    ]
    items_df = flatten_items(
        parsed_df, SEARCHES, is_ok() & has_items(), required_fields
    )
    return items_df.select(
        *_METADATA_COLUMNS,
        F.col("request_key").alias("language"),
        *repo_columns("item"),
    )


def extract_listed_items(searches_df: DataFrame) -> DataFrame:
    """Extract repository names from the global searches for recent activity."""
    parsed_df = parse_responses(searches_df.where(F.isnull("language")), SEARCHES)
    items_df = flatten_items(parsed_df, SEARCHES, is_ok() & has_items(), ["full_name"])
    return items_df.select(
        *_METADATA_COLUMNS, F.col("item.full_name").alias("repository")
    )


def _select_response_rows(
    parsed_df: DataFrame, reason: Column, *columns: Column | str
) -> DataFrame:
    return parsed_df.select(
        "source_table",
        "run_date",
        "request_key",
        *RESPONSE_ORDER,
        F.lit(None).cast("int").alias("item_index"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("payload"),
        "repository",
        "status",
        *columns,
    )


def extract_raw_details(details_df: DataFrame) -> DataFrame:
    """Extract one row per detail response, without filling defaults.

    Any JSON object without a ``message`` is valid, regardless of HTTP status. ``name`` comes from
    the payload and differs from ``repository`` if the repository was renamed.
    """
    is_valid = has_root_type("object") & F.isnull("message")
    return _select_response_rows(
        parse_responses(details_df, DETAILS),
        F.when(~is_valid, response_error_reason(DETAILS)),
        F.col("doc.language").alias("language"),
        *repo_columns("doc"),
    )


def extract_repo_details(details_df: DataFrame) -> DataFrame:
    """Extract repository details, filling missing values with the table defaults."""
    defaults = {"stars": 0, "forks": 0, "open_issues": 0, "language": UNKNOWN_LANGUAGE}
    return extract_raw_details(details_df).fillna(defaults)


def extract_commit_totals(commits_df: DataFrame) -> DataFrame:
    """Extract one row per commit response, with its ``week_count`` and ``total_commits``.

    If the body is not a JSON array, ``reason`` is set and both counts are zero.
    """
    return _select_response_rows(
        parse_responses(commits_df, COMMITS),
        F.when(~has_root_type("array"), response_error_reason(COMMITS)),
        coalesce_zero(F.array_size("doc")).alias("week_count"),
        array_sum("doc.total").alias("total_commits"),
    )


def extract_question_items(responses_df: DataFrame) -> DataFrame:
    """Extract raw questions from every response that has ``items``, regardless of HTTP status."""
    parsed_df = parse_responses(responses_df, QUESTIONS)
    items_df = flatten_items(
        parsed_df, QUESTIONS, has_items(), ["question_id", "creation_date"]
    )
    return items_df.select(*_METADATA_COLUMNS, "item.*").withColumn(
        "creation_date", epoch_date("creation_date")
    )


def to_stored_questions(questions_df: DataFrame) -> DataFrame:
    """Fill default values, concatenate the tags and compute answers per view."""
    return questions_df.fillna(QUESTION_DEFAULTS).withColumns(
        {"tags": join_tags("tags"), "answer_ratio": metrics.answers_per_view()}
    )
