"""Data quality checks for the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import metrics
from devpulse.functions.text import language_key, normalize_key
from devpulse.operators.constraints import ConstraintViolation, require_columns
from devpulse.operators.languages import filter_language_only_questions
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.tables import open_table, read_table

logger = logging.getLogger(__name__)

# Columns of the repository table that downstream consumers require.
REQUIRED_REPO_COLUMNS = ("repository", "stars", "language")

UNIQUE_COLUMNS = (*schemas.KEYS.items(), ("stored_repos", "id"))


class DerivedColumn(NamedTuple):
    """A stored column computed by ``formula`` from the ``inputs`` columns of the same row."""

    table: str
    column: str
    formula: Callable[..., Column]
    inputs: tuple[str, ...]


DERIVED_COLUMNS = (
    DerivedColumn(
        "stored_popular",
        "stars_forks_ratio",
        metrics.stars_forks_ratio,
        ("stars", "forks"),
    ),
    DerivedColumn(
        "stored_repos",
        "commits_per_star",
        metrics.commits_per_star,
        ("total_commits_last_year", "stars"),
    ),
    DerivedColumn(
        "stored_repos",
        "activity_score",
        metrics.activity_score,
        ("avg_weekly_commits", "open_issues"),
    ),
    DerivedColumn(
        "stored_questions",
        "answer_ratio",
        metrics.answers_per_view,
        ("answer_count", "view_count"),
    ),
)


def column_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report whether each required column is present in ``df``, along with its null count."""

    def profile_column(name: str) -> Column:
        is_present = name in df.columns
        null_count = (
            F.count_if(F.isnull(name)) if is_present else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(is_present).alias("is_present"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
        )

    return df.agg(F.array(*map(profile_column, required)).alias("report")).select(
        F.inline("report")
    )


def check_required_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the repository table has its required columns, and count their nulls.

    A missing column is logged as an error and shown in the report. It makes the ``check``
    command fail, and raises ``ConstraintViolation`` if ``strict`` is set.
    """
    repos = open_table(spark, data_dir, "stored_repos").read_as_written()
    try:
        require_columns(repos, REQUIRED_REPO_COLUMNS)
    except ConstraintViolation as violation:
        logger.error(
            "The repository table in %s fails its check: %s", data_dir, violation
        )
        if strict:
            raise
    return column_report(repos, REQUIRED_REPO_COLUMNS)


def check_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the keys and ids of the stored tables are unique and non-null.

    Loads enforce these constraints on write, but this check also covers imported tables.
    ``repeated_rows`` counts the duplicates beyond the first row of each key.
    """

    def check_key(table: str, key: str) -> DataFrame:
        row_count = F.count("*")
        non_null_count = F.count(key)
        distinct_count = F.count_distinct(key)
        return read_table(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_keys"),
            (non_null_count - distinct_count).alias("repeated_rows"),
            (row_count == distinct_count).alias("is_valid"),
        )

    return reduce(
        DataFrame.union, (check_key(table, key) for table, key in UNIQUE_COLUMNS)
    )


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored ratios and scores, and count the rows that do not match.

    This detects rows written with different weights or rounding, and partially updated rows.
    Rows with a null input are skipped.
    """

    def check_column(derived: DerivedColumn) -> DataFrame:
        stored = F.col(derived.column)
        expected = derived.formula(*derived.inputs)
        df = read_table(spark, data_dir, derived.table).dropna(subset=derived.inputs)
        return df.agg(
            F.lit(derived.table).alias("table_name"),
            F.lit(derived.column).alias("column_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(stored.isNull() & expected.isNotNull()).alias("missing_values"),
            F.count_if(stored.isNotNull() & ~stored.eqNullSafe(expected)).alias(
                "wrong_values"
            ),
            F.max(F.abs(stored - expected)).cast("double").alias("largest_error"),
        )

    return reduce(DataFrame.union, map(check_column, DERIVED_COLUMNS))


def language_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which languages the correlation drops, with their repository and question counts.

    ``sole_questions`` counts questions whose entire tag string is the mapped tag, which is what
    the correlation matches on. ``tagged_questions`` counts those with it anywhere in their tags.
    """
    repos = read_table(spark, data_dir, "stored_repos")
    repo_counts = repos.groupBy(language_key()).agg(F.count("*").alias("repo_count"))
    questions = read_table(spark, data_dir, "stored_questions")
    language_tags = read_language_tags(spark, data_dir)
    single_tag_counts = (
        filter_language_only_questions(questions, language_tags)
        .groupBy(normalize_key("tags").alias("tag"))
        .agg(F.count("*").alias("sole_questions"))
    )
    normalized_tags = F.array_distinct(F.transform(F.split("tags", ","), normalize_key))
    tag_counts = (
        questions.select(F.explode(normalized_tags).alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("tagged_questions"))
    )
    mapped = language_tags.join(single_tag_counts, "tag", "left").join(
        tag_counts, "tag", "left"
    )
    coverage = (
        F.when(F.isnull("tag"), "unmapped")
        .when(F.col("repo_count") == 0, "no_repos")
        .when(F.col("sole_questions") == 0, "no_questions")
        .otherwise("matched")
    )
    count_columns = ["repo_count", "sole_questions", "tagged_questions"]
    languages = repo_counts.join(mapped, "language", "full").fillna(0, count_columns)
    return languages.select(
        "language", "tag", *count_columns, coverage.alias("coverage")
    )
