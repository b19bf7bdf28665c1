"""Jobs that export data to files for downstream tools or archival, and read those files back."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.dates import is_late_arrival, is_on_utc_dates, utc_date
from devpulse.operators.selection import deduplicate_and_sort
from devpulse.plans.run import Run
from devpulse.sources.csv_files import CsvFolder
from devpulse.sources.extracts import repo_columns
from devpulse.sources.json_files import SearchFiles
from devpulse.sources.responses import parse_bodies
from devpulse.sources.snapshots import SNAPSHOT_ORDER
from devpulse.sources.tables import read_table


def extract_search_items(responses: DataFrame) -> DataFrame:
    """Explode search responses into one row per item, with its index. No items are filtered out."""
    parsed = parse_bodies(responses, schemas.SEARCH_DOCUMENT)
    items = parsed.select("*", F.posexplode("doc.items").alias("item_index", "item"))
    return items.select("response_id", "item_index", "language", *repo_columns("item"))


def search_items_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write search responses as JSON files partitioned by language, and read back their items.

    This lets downstream tools read the raw responses for a single language. ``language`` is the
    requested language, or null for the global search.
    """
    run = Run.start(spark, data_dir, out_dir)
    search_files = SearchFiles(spark, f"{run.out_dir}/search_files")
    search_files.replace(run.landed("search_responses"))
    return extract_search_items(search_files.read())


def question_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the question table, and read back the exported rows.

    Most tools cannot distinguish empty strings from nulls in CSV, so both become empty fields.
    """
    run = Run.start(spark, data_dir, out_dir)
    questions = run.table("stored_questions").read_ready()
    export = CsvFolder(spark, f"{run.out_dir}/question_export", schemas.QUESTIONS)
    export.replace(
        questions.withColumns({c: F.nullif(c, F.lit("")) for c in ("title", "tags")})
    )
    return export.read()


def archive_snapshots_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Archive question snapshots by fetch date, and return audit counts for each partition.

    Snapshots are deduplicated and partitioned by UTC fetch date, even if they arrived late. If
    ``days`` is given, only those partitions are overwritten.
    """
    run = Run.start(spark, data_dir, out_dir)
    archive = run.output("question_archive", schemas.QUESTION_SNAPSHOTS)
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    snapshots = read_table(spark, data_dir, "question_snapshots").select(
        "*", fetch_date
    )
    selected = (
        snapshots
        if days is None
        else snapshots.where(is_on_utc_dates("fetched_at", days))
    )
    deduplicated = deduplicate_and_sort(selected, ["fetch_date", *SNAPSHOT_ORDER])
    archive.replace_partitions(deduplicated, "fetch_date", rebalance=False)

    source_counts = snapshots.groupBy("fetch_date").agg(F.count("*").alias("rows_read"))
    archived_by_date = archive.read().groupBy(fetch_date)
    return source_counts.join(
        archived_by_date.agg(
            F.count("*").alias("rows_written"),
            F.count_distinct("question_id").alias("question_count"),
            F.count_if(is_late_arrival()).alias("late_rows"),
        ),
        "fetch_date",
    )
