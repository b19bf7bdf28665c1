"""Jobs that complement the repository upsert with surrogate keys and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators.ranking import get_max_id, with_sequential_ids
from devpulse.operators.selection import latest_per_key
from devpulse.operators.sequences import build_validity_periods
from devpulse.operators.skew import split_hot_keys
from devpulse.plans.run import Run
from devpulse.schemas import (
    BIGINT,
    REPO_SNAPSHOTS,
    TEXT,
    TIMESTAMP,
    make_schema,
    select_fields,
)
from devpulse.session import materialize
from devpulse.sources.tables import read_table

_TRACKED_COLUMNS = ("language", "stars", "forks", "open_issues")
_HISTORY = make_schema(
    make_schema(repository=TEXT, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
    select_fields(REPO_SNAPSHOTS, *_TRACKED_COLUMNS),
    sightings=BIGINT,
)


def _build_scd2_versions(snapshots: DataFrame, by_hour: bool) -> DataFrame:
    # This key order lets deduplication and the validity periods share a single sort.
    dedup_keys = ["repository", "fetched_at"]
    deduplicated = latest_per_key(
        snapshots.select(*dedup_keys, "snapshot_id", *_TRACKED_COLUMNS),
        dedup_keys,
        ["snapshot_id"],
    )
    return build_validity_periods(
        deduplicated, "repository", "fetched_at", _TRACKED_COLUMNS, by_hour
    )


def repo_history_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 history: one row per repository and period of unchanged language and counts.

    Snapshots with the same timestamp are deduplicated, keeping the highest snapshot id.
    """
    snapshots = read_table(spark, data_dir, "repo_snapshots")
    hot_rows, other_rows = split_hot_keys(snapshots, "repository")
    # Partitioning a history by hour costs two extra shuffles, which only pays off for hot keys.
    versions = _build_scd2_versions(other_rows.repartition("repository"), by_hour=False)
    history = Run.start(spark, data_dir, out_dir).output("repo_history", _HISTORY)
    history.replace(versions.unionByName(_build_scd2_versions(hot_rows, by_hour=True)))
    return history.read()


def assign_repo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known repository with its id, assigning new ids in first-seen order.

    New ids continue from the maximum stored id without gaps. Ties are broken by name, so a rerun
    assigns the same ids regardless of snapshot arrival order.
    """
    stored = read_table(spark, data_dir, "stored_repos").select("repository", "id")
    snapshots = read_table(spark, data_dir, "repo_snapshots")
    first_seen = snapshots.groupBy("repository").agg(
        F.min("fetched_at").alias("first_seen")
    )
    repos = materialize(first_seen.join(stored, "repository", "full"))
    unassigned = repos.where(F.isnull("id")).drop("id")
    new_repos = with_sequential_ids(
        unassigned, ["first_seen", "repository"], get_max_id(stored)
    )
    existing_repos = repos.where(F.isnotnull("id")).withColumn("is_new", F.lit(False))
    all_repos = existing_repos.unionByName(new_repos.withColumn("is_new", F.lit(True)))
    return all_repos.select("repository", "id", "is_new", "first_seen")
