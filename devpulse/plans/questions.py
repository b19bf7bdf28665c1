"""Load the question table from API responses, staged CSV records or snapshots.

The daily refresh and the CSV load overwrite the table and deduplicate by keeping the first row per
question. The merge upserts each question's latest snapshot into the existing table. Missing strings
default to empty, missing counts to 0 and a missing ``is_answered`` to false. The CSV load is the
exception: it rejects records with missing numeric values instead of applying defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.dates import utc_date
from devpulse.operators.merge import upsert_with_actions
from devpulse.operators.selection import earliest_per_key
from devpulse.plans.run import JobStatus, Run
from devpulse.session import cached
from devpulse.sources.csv_records import parse_records
from devpulse.sources.extracts import to_stored_questions, extract_question_items
from devpulse.sources.responses import ITEM_ORDER, filter_accepted
from devpulse.sources.snapshots import get_latest_questions
from devpulse.sources.tables import open_table, read_documents

REFRESH_JOB = "question_refresh"
CSV_JOB = "question_csv"
MERGE_JOB = "question_merge"

CSV_REJECTS = schemas.make_schema(
    record_id=schemas.BIGINT, reason=schemas.TEXT, csv_text=schemas.TEXT
)
_MERGED_QUESTIONS = schemas.make_schema(schemas.QUESTIONS, action=schemas.TEXT)


def first_items_and_rejects(items: DataFrame) -> DataFrame:
    """Return each question's ``first`` accepted item and each distinct ``reject`` in one pass."""
    is_rejected = F.isnotnull("reason")
    earliest_item = F.min_by(
        F.struct(*schemas.QUESTION_FIELDS.names), F.struct(*ITEM_ORDER)
    )
    return items.groupBy(
        F.when(~is_rejected, F.col("question_id")).alias("key"),
        F.when(is_rejected, F.struct(*schemas.QUARANTINE.names)).alias("reject"),
    ).agg(earliest_item.alias("first"))


def refresh_questions(run: Run) -> JobStatus:
    """Fully refresh the table from the landed responses, staging the rows as a CSV extract.

    Items must have an ID and a creation date. If none qualify, the table is left unchanged.
    """
    table = run.table("stored_questions")
    load_id = run.load(REFRESH_JOB)
    if table.has(load_id):
        return JobStatus.REPEATED
    extract = run.hand_off(REFRESH_JOB, schemas.QUESTIONS)
    if extract.is_empty():
        items = extract_question_items(run.documents("question_responses"))
        with cached(first_items_and_rejects(items)) as deduplicated:
            run.quarantine(REFRESH_JOB).replace(
                deduplicated.where("reject IS NOT NULL").select("reject.*")
            )
            extract.replace(
                to_stored_questions(
                    deduplicated.where("reject IS NULL").select("first.*")
                )
            )
    if extract.is_empty():
        return JobStatus.SKIPPED
    table.replace(extract.read(), load_id)
    return JobStatus.LOADED


def parse_question_records(records: DataFrame) -> DataFrame:
    """Parse staged CSV records into typed columns, setting ``reason`` for invalid records."""
    return parse_records(records, "csv_text", schemas.QUESTIONS)


def load_question_csv(run: Run) -> JobStatus:
    """Overwrite the table from the staged CSV records.

    A missing input leaves the table unchanged, but an input with no valid records truncates it.
    """
    table = run.table("stored_questions")
    load_id = run.load(CSV_JOB)
    if table.has(load_id):
        return JobStatus.REPEATED
    if not open_table(run.spark, run.data_dir, "question_csv").exists():
        return JobStatus.SKIPPED
    records = parse_question_records(
        read_documents(run.spark, run.data_dir, "question_csv")
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("csv_text"))
    with cached(records.withColumn("csv_text", rejected_text)) as records:
        run.quarantine(CSV_JOB, CSV_REJECTS).replace(
            records.where(F.isnotnull("reason"))
        )
        accepted_records = filter_accepted(records).select(
            "record_id", *schemas.QUESTIONS.names
        )
        table.replace(
            earliest_per_key(accepted_records, ["question_id"], ["record_id"]), load_id
        )
    return JobStatus.LOADED


def merge_question_snapshots(run: Run) -> JobStatus:
    """Upsert each question's latest snapshot, retaining questions a full refresh would drop."""
    table = run.table("stored_questions", _MERGED_QUESTIONS)
    load_id = run.load(MERGE_JOB)
    if table.has(load_id):
        return JobStatus.REPEATED
    fields = (
        "title",
        "tags",
        "view_count",
        "answer_count",
        "score",
        "created_at",
        "is_answered",
    )
    latest = get_latest_questions(run.landed("question_snapshots"), *fields)
    updates = to_stored_questions(
        latest.withColumn("creation_date", utc_date("created_at"))
    )
    table.replace(
        upsert_with_actions(table.read().drop("action"), updates, "question_id"),
        load_id,
    )
    return JobStatus.LOADED


def job_question_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the question table from the landed responses, and return it."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    refresh_questions(run)
    return run.table("stored_questions").read()


def job_load_question_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the question table with the valid staged CSV records, and return it."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    load_question_csv(run)
    return run.table("stored_questions").read()


def merge_question_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the latest snapshots, and return the table with each row's merge ``action``."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    merge_question_snapshots(run)
    return run.table("stored_questions", _MERGED_QUESTIONS).read()
