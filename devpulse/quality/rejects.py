"""Reports on rejected input records and their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.documents import is_non_empty_json_array
from devpulse.plans.questions import CSV_REJECTS, parse_question_records
from devpulse.plans.repo_activity import get_skip_reasons
from devpulse.plans.run import Run
from devpulse.schemas import BIGINT, INT, TEXT, make_schema
from devpulse.sources.extracts import extract_listed_items
from devpulse.sources.responses import (
    COMMITS,
    ResponseSource,
    union_sources,
    response_error_reason,
    is_ok,
    parse_responses,
)
from devpulse.sources.tables import read_documents, read_table

_REJECTED_RESPONSES = make_schema(
    source_table=TEXT,
    response_id=BIGINT,
    request_key=TEXT,
    status=INT,
    reason=TEXT,
    message=TEXT,
    body=TEXT,
)


def find_invalid_responses(responses: DataFrame, source: ResponseSource) -> DataFrame:
    """Return the invalid responses of one source, with the service's error message if present."""
    if source is COMMITS:
        # Entries in a commit array never cause a rejection, so skip parsing them.
        responses = responses.where(~(is_ok() & is_non_empty_json_array("body")))
    classified = parse_responses(responses, source).withColumns(
        {
            "reason": response_error_reason(source),
            "message": F.coalesce("message", "error_message"),
        }
    )
    return classified.where(F.isnotnull("reason")).select(*_REJECTED_RESPONSES.names)


def rejected_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine pending, failed or unparseable responses, error payloads and schema mismatches.

    The raw body is preserved so that the response can be inspected or replayed.
    """
    run = Run.start(spark, data_dir, out_dir)
    invalid = union_sources(
        lambda source: find_invalid_responses(run.documents(source.table), source)
    )
    quarantine = run.output("rejected_responses", _REJECTED_RESPONSES)
    quarantine.replace(invalid.distinct())
    return quarantine.read()


def question_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each question CSV record that cannot be loaded, naming its first invalid field."""
    run = Run.start(spark, data_dir, out_dir)
    records = parse_question_records(run.documents("question_csv"))
    quarantine = run.output("question_csv_rejects", CSV_REJECTS)
    quarantine.replace(records.where(F.isnotnull("reason")))
    return quarantine.read()


def skipped_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories that a weekly run listed but could not analyse, with the reason.

    ``recovered_on`` is the date of the next run that successfully analysed the repository.
    """
    requests = get_skip_reasons(
        extract_listed_items(read_documents(spark, data_dir, "search_responses")),
        read_documents(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "commit_responses"),
    )
    # Each repository's window partition holds one row per run.
    later_runs_window = Window.partitionBy("repository").orderBy(F.desc("run_date"))
    recovered_on = F.min(F.when(F.isnull("reason"), F.col("run_date"))).over(
        later_runs_window
    )
    return requests.withColumn("recovered_on", recovered_on).where(
        F.isnotnull("reason")
    )
