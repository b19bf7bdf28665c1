"""Reports that reproduce the scheduled API queries from the snapshots.

Each uses only the latest snapshot per record; nulls are not filled from older snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.metrics import (
    POPULAR_STARS_THRESHOLD,
    is_popular,
    stars_forks_ratio,
)
from devpulse.functions.text import language_key
from devpulse.operators.selection import top_n, top_per_group
from devpulse.sources.snapshots import get_latest_questions, get_latest_repos
from devpulse.sources.tables import read_table

# Languages and tags tracked by the scheduled API queries.
TRACKED_LANGUAGES = (
    "python",
    "javascript",
    "java",
    "go",
    "typescript",
    "c++",
    "c#",
    "ruby",
    "rust",
    "kotlin",
    "php",
    "swift",
    "scala",
    "dart",
    "shell",
    "r",
    "elixir",
    "haskell",
    "objective-c",
    "perl",
)
TRACKED_TAGS = ("python", "javascript", "java", "docker")

# A repository is considered active if it has a push after this timestamp.
PUSH_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def top_repos_per_language(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    count: int = 20,
    min_stars: int = POPULAR_STARS_THRESHOLD,
) -> DataFrame:
    """Return the most starred popular repositories for each tracked language."""
    cols = ("stars", "forks", "open_issues", "last_updated")
    latest = get_latest_repos(
        read_table(spark, data_dir, "repo_snapshots"), "language", *cols
    )
    popular = latest.where(is_popular(min_stars)).withColumn("language", language_key())
    tracked = popular.where(F.col("language").isin(*languages))
    return top_per_group(
        tracked, ["language"], [F.desc("stars"), "repository"], count
    ).select(
        "language",
        "place",
        F.col("repository").alias("name"),
        *cols,
        stars_forks_ratio().alias("stars_forks_ratio"),
    )


def recently_active_repos(
    spark: SparkSession,
    data_dir: str,
    pushed_after: datetime = PUSH_CUTOFF,
    count: int = 75,
    min_stars: int = POPULAR_STARS_THRESHOLD,
) -> DataFrame:
    """Return the most recently updated popular repositories with a push after ``pushed_after``."""
    cols = ("language", "stars", "last_updated", "pushed_at")
    latest = get_latest_repos(read_table(spark, data_dir, "repo_snapshots"), *cols)
    active = latest.where(is_popular(min_stars) & (F.col("pushed_at") > pushed_after))
    order_by = [F.desc_nulls_last("last_updated"), "repository"]
    return top_n(active, order_by, count).select("place", "repository", *cols)


def newest_questions_per_tag(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = TRACKED_TAGS,
    count: int = 50,
) -> DataFrame:
    """Return the newest questions with each tracked tag, regardless of the tag used to poll."""
    cols = ("title", "created_at", "is_answered")
    latest = get_latest_questions(
        read_table(spark, data_dir, "question_snapshots"), "tags", *cols
    )
    tagged = latest.where(F.isnotnull("created_at")).select(
        F.explode(F.array_intersect("tags", F.lit(list(tags)))).alias("tag"),
        "question_id",
        *cols,
    )
    newest_questions = top_per_group(
        tagged, ["tag"], [F.desc("created_at"), "question_id"], count
    )
    return newest_questions.select("tag", "place", "question_id", *cols)
