"""Resolve renamed repositories, which appear as duplicates in tables keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.graphs.chains import resolve_chains
from devpulse.operators.selection import latest_per_key
from devpulse.sources.extracts import extract_repo_details
from devpulse.sources.responses import RESPONSE_ORDER, filter_accepted, is_ok
from devpulse.sources.tables import read_documents, read_table


def repo_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old repository name to the current one, through any number of renames.

    A name is old if its latest accepted detail response returns a different name. If the renames
    lead into a cycle, ``current_name`` is null and ``in_loop`` is true.
    """
    responses = read_documents(spark, data_dir, "detail_responses").where(is_ok())
    details = filter_accepted(extract_repo_details(responses))
    name_mappings = details.where(F.isnotnull("name")).select(
        F.col("repository").alias("node"), F.col("name").alias("next"), *RESPONSE_ORDER
    )
    renames = latest_per_key(name_mappings, ["node"], RESPONSE_ORDER).where(
        F.col("node") != F.col("next")
    )
    return resolve_chains(renames.select("node", "next")).select(
        F.col("node").alias("repository"),
        F.col("next").alias("next_name"),
        F.col("end").alias("current_name"),
        F.col("hops").cast("int"),
        F.isnull("end").alias("in_loop"),
    )


def repos_by_current_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored repositories across renames, returning one row per current name.

    Values come from the most recently analysed row, and ``first_id`` is the lowest id among the
    merged rows. A repository whose renames lead into a cycle keeps its stored name.
    """
    chains = repo_rename_chains(spark, data_dir).select("repository", "current_name")
    repos = read_table(spark, data_dir, "stored_repos").join(
        chains, "repository", "left"
    )
    repo_attributes = F.struct(
        F.col("repository").alias("newest_stored_name"),
        "language",
        "stars",
        "activity_score",
        "analysis_date",
    )
    deduplicated_df = repos.groupBy(
        F.coalesce("current_name", "repository").alias("current_name")
    ).agg(
        F.count("*").alias("stored_names"),
        F.min("id").alias("first_id"),
        F.max_by(repo_attributes, F.struct("analysis_date", "id")).alias("newest"),
    )
    return deduplicated_df.select(
        "current_name", "stored_names", "first_id", "newest.*"
    )
