"""Models on four repository count metrics, log1p-transformed because they are heavy-tailed."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.text import language_key
from devpulse.models.kmeans import with_clusters
from devpulse.schemas import DOUBLE, INT, TEXT, make_schema
from devpulse.sources.tables import create_empty_df, read_table

_COUNT_COLUMNS = {
    "stars": "stars",
    "forks": "forks",
    "issues": "open_issues",
    "commits": "total_commits_last_year",
}
_PREDICTORS = ("forks", "issues", "commits")
_SEGMENT_SCHEMA = make_schema(repository=TEXT, segment=INT, distance=DOUBLE)


def _load_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log1p-transformed counts, excluding repositories with any null or negative count."""
    repos = read_table(spark, data_dir, "stored_repos").dropna(
        subset=list(_COUNT_COLUMNS.values())
    )
    return repos.where(F.least(*_COUNT_COLUMNS.values()) >= 0).select(
        "repository",
        "language",
        *(F.log1p(column).alias(name) for name, column in _COUNT_COLUMNS.items()),
    )


def _moment_column_name(a: str, b: str) -> str:
    """Return the column name for the sum of centered cross-products of two metrics."""
    return "_by_".join(sorted((a, b)))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 moment matrix of the predictors against ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_moment_column_name(row, column)) for column in columns]
        for row in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_star_model(
    spark: SparkSession, data_dir: str, penalty: float = 1.0, min_repos: int = 10
) -> DataFrame:
    """Fit a ridge regression of stars on forks, open issues and commits for each language.

    A single aggregation computes the moments for all languages, and Cramer's rule solves the three
    normal equations for each. This avoids shuffling all of a language's repositories to one task.
    """
    moments = (
        (F.covar_pop(a, b) * F.count("*") + penalty * (a == b != "stars")).alias(
            _moment_column_name(a, b)
        )
        for a, b in combinations_with_replacement(_COUNT_COLUMNS, 2)
    )
    language_stats = (
        _load_log_counts(spark, data_dir)
        .groupBy(language_key())
        .agg(
            F.count("*").alias("repo_count"),
            (F.min("stars") < F.max("stars")).alias("stars_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in _COUNT_COLUMNS),
            *moments,
        )
        .where(F.col("repo_count") >= min_repos)
    )
    gram_det = _determinant(list(_PREDICTORS))
    slope_exprs = {
        f"{name}_slope": _determinant(
            ["stars" if x == name else x for x in _PREDICTORS]
        )
        / gram_det
        for name in _PREDICTORS
    }
    slopes = {name: F.col(f"{name}_slope") for name in _PREDICTORS}
    intercept = F.col("mean_stars") - sum(
        slopes[x] * F.col(f"mean_{x}") for x in slopes
    )
    explained_ss = sum(
        slopes[x] * (F.col(_moment_column_name(x, "stars")) + penalty * slopes[x])
        for x in slopes
    )
    r_squared = F.when(
        F.col("stars_vary"), explained_ss / F.col(_moment_column_name("stars", "stars"))
    )
    return language_stats.withColumns(slope_exprs).select(
        "language",
        "repo_count",
        intercept.alias("intercept"),
        *slope_exprs,
        r_squared.alias("r_squared"),
    )


def cluster_repo_activity(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster repositories by popularity and activity, numbering segments by ascending stars.

    ``distance`` to the segment's centroid is in standard deviations; large values indicate outliers.
    """
    repos = _load_log_counts(spark, data_dir)
    feature_stats = repos.agg(
        *(
            F.array(F.round(F.avg(x), 12), F.round(F.stddev_pop(x), 12)).alias(x)
            for x in _COUNT_COLUMNS
        )
    ).first()
    if feature_stats.stars[0] is None:
        return create_empty_df(spark, _SEGMENT_SCHEMA)
    standardized = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in feature_stats.asDict().items()
    }
    clustered = with_clusters(
        repos.withColumns(standardized), list(_COUNT_COLUMNS), segments
    )
    return clustered.select("repository", F.col("cluster").alias("segment"), "distance")
