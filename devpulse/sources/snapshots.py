"""Snapshots from continuous polling, with one row per fetch of a repository or question."""

from __future__ import annotations

from pyspark.sql import DataFrame

from devpulse.operators.selection import latest_per_key

# Snapshot sort keys. Rows with the same ID are duplicates, so ties can be broken arbitrarily.
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")


def _get_latest_snapshots(
    snapshots_df: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    return latest_per_key(
        snapshots_df.select(key, *columns, *SNAPSHOT_ORDER), [key], SNAPSHOT_ORDER
    )


def get_latest_repos(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each repository's latest snapshot, with its fetch time and ID."""
    return _get_latest_snapshots(snapshots_df, "repository", columns)


def get_latest_questions(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each question's latest snapshot, with its fetch time and ID."""
    return _get_latest_snapshots(snapshots_df, "question_id", columns)
