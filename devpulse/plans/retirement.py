"""Archive repositories deleted upstream and remove them from both repository tables.

Loads never delete rows, so a deleted repository would otherwise count toward its language's metrics
indefinitely. Its rows are appended to an archive before they are removed from the source table.
Both steps are idempotent, so the job can be interrupted at any point and rerun under any run id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.operators.joins import lookup_join
from devpulse.operators.merge import find_new_rows
from devpulse.plans.run import JobStatus, Run
from devpulse.session import materialize, materialize_with_metrics
from devpulse.sources.responses import (
    DETAILS,
    RESPONSE_ORDER,
    has_root_type,
    is_ok,
    parse_bodies,
)
from devpulse.sources.tables import Table, read_documents

TABLES = ("stored_repos", "stored_popular")

HTTP_NOT_FOUND = 404


def find_deleted_repos(details: DataFrame) -> DataFrame:
    """Return each ``repository`` with a 404 after its last successful response.

    ``gone_since`` is the time of the first such 404. Other failures do not indicate deletion.
    """
    sort_key = F.struct(*RESPONSE_ORDER)
    last_success = (
        parse_bodies(details.where(is_ok()), schemas.ERROR_DOCUMENT)
        .where(has_root_type("object") & F.isnull("doc.message"))
        .groupBy("repository")
        .agg(F.max(sort_key).alias("last_good"))
    )
    return (
        lookup_join(
            details.where(F.col("status") == HTTP_NOT_FOUND),
            last_success,
            ["repository"],
            "left",
        )
        .where(F.isnull("last_good") | (sort_key > F.col("last_good")))
        .groupBy("repository")
        .agg(F.min("fetched_at").alias("gone_since"))
    )


def open_archive_table(run: Run, table_name: str) -> Table:
    """Open the archive of rows removed from ``table_name``, which adds a ``gone_since`` column."""
    schema = schemas.make_schema(
        schemas.TABLES[table_name], gone_since=schemas.TIMESTAMP
    )
    return run.output(f"retired_{table_name}", schema)


def _retire_from_table(
    run: Run, table_name: str, deleted: DataFrame
) -> tuple[DataFrame, int]:
    """Retire deleted repositories, returning the action per row and the number of rows removed."""
    table = run.table(table_name)
    archive = open_archive_table(run, table_name)
    existing = table.read()
    deleted = deleted.withColumnRenamed("repository", table.key)
    retired, metrics = materialize_with_metrics(
        existing.join(deleted, table.key), rows=F.count("*")
    )
    if metrics["rows"]:
        archive.append(retired.to(archive.schema).subtract(archive.read()))
        table.replace(find_new_rows(existing, retired, table.key))
    actions = existing.join(deleted, table.key, "left").select(
        F.lit(table_name).alias("source_table"),
        F.col(table.key).alias("repository"),
        "language",
        "stars",
        F.when(F.isnull("gone_since"), "kept").otherwise("retired").alias("action"),
        "gone_since",
    )
    return actions, metrics["rows"]


def _retire_from_all_tables(run: Run) -> tuple[DataFrame, int]:
    # Ignore the run's date range, since earlier or later responses can change the result.
    deleted = materialize(
        find_deleted_repos(read_documents(run.spark, run.data_dir, DETAILS.table))
    )
    actions, counts = zip(*(_retire_from_table(run, name, deleted) for name in TABLES))
    return reduce(DataFrame.union, actions), sum(counts)


def retire_repos(run: Run) -> JobStatus:
    """Archive and remove deleted repositories. The job is skipped if there are none to remove."""
    return JobStatus.LOADED if _retire_from_all_tables(run)[1] else JobStatus.SKIPPED


def job_retire_gone_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive deleted repositories and report whether each stored row was kept or retired.

    A repository is considered deleted if the host has returned a 404 since its last successful
    detail response.
    """
    return _retire_from_all_tables(Run.start(spark, data_dir, out_dir))[0]
