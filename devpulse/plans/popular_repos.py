"""Weekly job: load the popular repositories for each language.

The table is insert-only: it stores each repository as it first appeared in the search results.
The API has already filtered and ranked the results, so every item from a successful language search
is accepted unless its name or its star, fork or open issue count is missing.

The job has two steps. The extract step stages the earliest listings as CSV and quarantines rejects,
then the load step reads that CSV. A retry reuses the extract if it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse import schemas
from devpulse.functions.metrics import stars_forks_ratio
from devpulse.operators.selection import earliest_per_key
from devpulse.plans.run import JobStatus, Run
from devpulse.session import cached
from devpulse.sources.extracts import extract_popular_items
from devpulse.sources.responses import ITEM_ORDER, filter_accepted, to_quarantine_rows

JOB = "popular_repos"


def get_earliest_listings(items: DataFrame) -> DataFrame:
    """Return the earliest accepted search item per name, with the table and ordering columns."""
    accepted_items = filter_accepted(items).select(
        "name", "language", "stars", "forks", "open_issues", "last_updated", *ITEM_ORDER
    )
    earliest_items = earliest_per_key(accepted_items, ["name"], ITEM_ORDER)
    return earliest_items.withColumn("stars_forks_ratio", stars_forks_ratio())


def load_popular_repos(run: Run) -> JobStatus:
    """Insert repositories whose names are not already in the table."""
    table = run.table("stored_popular")
    load_id = run.load(JOB)
    if table.has(load_id):
        return JobStatus.REPEATED
    extract = run.hand_off(JOB, schemas.POPULAR)
    if extract.is_empty():
        with cached(extract_popular_items(run.documents("search_responses"))) as items:
            run.quarantine(JOB).replace(to_quarantine_rows(items))
            extract.replace(get_earliest_listings(items))
    if extract.is_empty():
        return JobStatus.SKIPPED
    table.insert_new(extract.read(), load_id)
    return JobStatus.LOADED


def job_popular_repos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Add newly listed repositories to the popular table, and return that table."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    load_popular_repos(run)
    return run.table("stored_popular").read()
