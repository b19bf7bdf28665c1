"""Audits of the landed responses. Every audit counts duplicate responses only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from devpulse import schemas
from devpulse.functions.columns import coalesce_zero
from devpulse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_hour,
    micros_between,
)
from devpulse.session import materialize
from devpulse.sources.responses import (
    COMMITS,
    DETAILS,
    HTTP_OK,
    RESPONSE_ORDER,
    has_root_type,
    is_failure,
    is_ok,
    parse_bodies,
    read_request_log,
)
from devpulse.sources.tables import read_documents, read_table


def _read_question_pages(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated question responses, parsing only the given fields of ``items``.

    ``items`` is null for unusable responses. Deduplication happens after parsing, so only the
    selected fields are shuffled rather than the full bodies.
    """
    body_schema = schemas.make_schema(
        items=ArrayType(schemas.select_fields(schemas.QUESTION_FIELDS, *fields))
    )
    parsed = parse_bodies(
        read_documents(spark, data_dir, "question_responses"), body_schema
    )
    pages = parsed.select("response_id", "run_date", "tag", "doc.items")
    return pages.dropDuplicates(["response_id"])


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find question ids that would conflict on load: null, duplicated or already stored.

    A ``version_count`` above 1 means that the duplicates differ in views, answers or score.
    """
    metric_columns = ("view_count", "answer_count", "score")
    pages = _read_question_pages(spark, data_dir, "question_id", *metric_columns)
    items = pages.select("tag", F.explode("items").alias("item")).select(
        "tag", "item.*"
    )
    key_stats = items.groupBy("question_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("tag").alias("tag_count"),
        F.count_distinct(F.struct(*metric_columns)).alias("version_count"),
    )
    stored = read_table(spark, data_dir, "stored_questions").select(
        "question_id", F.lit(True).alias("is_stored")
    )
    key_stats = key_stats.join(stored, "question_id", "left").fillna(
        {"is_stored": False}
    )
    return key_stats.where(
        F.isnull("question_id") | (F.col("item_count") > 1) | F.col("is_stored")
    )


def question_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily question run, counting every item as rejected, duplicate or loaded.

    ``new_questions`` counts the loaded questions that no earlier run had accepted.
    """
    pages = _read_question_pages(spark, data_dir, "question_id", "creation_date")
    items = pages.select(
        "run_date",
        F.isnotnull("items").alias("is_usable"),
        F.posexplode_outer("items").alias("position", "item"),
    )
    accepted_id = F.when(F.isnotnull("item.creation_date"), F.col("item.question_id"))
    # Count each response once: at its first item, or at its only row if it has no items.
    is_first_row = coalesce_zero("position") == 0
    by_question = items.groupBy("run_date", accepted_id.alias("question_id")).agg(
        F.count_if(is_first_row).alias("responses"),
        F.count_if(is_first_row & F.col("is_usable")).alias("usable_responses"),
        F.count("position").alias("items"),
    )
    # Each question's window partition holds one row per run.
    first_run = F.min("run_date").over(Window.partitionBy("question_id"))
    is_loaded = F.isnotnull("question_id")
    item_count = F.col("items")
    return (
        by_question.withColumn("is_new", F.col("run_date") == first_run)
        .groupBy("run_date")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("usable_responses").alias("usable_responses"),
            F.sum(item_count).alias("item_count"),
            F.sum(F.when(is_loaded, 0).otherwise(item_count)).alias("rejected_items"),
            F.sum(F.when(is_loaded, item_count - 1).otherwise(0)).alias(
                "repeated_items"
            ),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(is_loaded & F.col("is_new")).alias("new_questions"),
        )
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repository documents per run in which each field ever seen is set, null or absent.

    The jobs fill in defaults for missing fields and ignore unknown ones, so upstream schema drift
    would otherwise go unnoticed.
    """
    details = read_documents(spark, data_dir, "detail_responses").where(is_ok())
    parsed = parse_bodies(details, MapType(schemas.TEXT, schemas.TEXT)).where(
        has_root_type("object")
    )
    documents = parsed.select(
        "response_id",
        "run_date",
        F.array_distinct(F.map_keys("doc")).alias("names"),
        F.map_keys(F.map_filter("doc", lambda _, value: value.isNull())).alias(
            "null_names"
        ),
    )
    # There are few distinct field sets, so aggregate the documents before exploding their fields.
    field_sets = materialize(
        documents.distinct().groupBy("run_date", "names", "null_names").count()
    )
    run_totals = field_sets.groupBy("run_date").agg(F.sum("count").alias("documents"))

    null_count = F.when(
        F.array_contains("null_names", F.col("field_name")), F.col("count")
    )
    field_counts = (
        field_sets.withColumn("field_name", F.explode_outer("names"))
        .groupBy("field_name", "run_date")
        .agg(
            F.struct(
                F.sum("count").alias("present"), F.sum(null_count).alias("nulls")
            ).alias("use")
        )
        .where(F.isnotnull("field_name"))
    )
    # Both collected lists are bounded: they hold one entry per run.
    fields = field_counts.groupBy("field_name").agg(
        F.map_from_entries(F.collect_list(F.struct("run_date", "use"))).alias("uses"),
        F.min("run_date").alias("first_run"),
    )
    all_runs = run_totals.agg(
        F.collect_list(F.struct("run_date", "documents"))
    ).scalar()
    field_run_pairs = fields.withColumn("runs", all_runs).select(
        *fields.columns, F.inline("runs")
    )
    counts = F.col("uses")[F.col("run_date")]
    present = coalesce_zero(counts["present"])
    with_null = coalesce_zero(counts["nulls"])
    return field_run_pairs.select(
        "run_date",
        "field_name",
        (present - with_null).alias("with_value"),
        with_null.alias("with_null"),
        (F.col("documents") - present).alias("absent"),
        "first_run",
    )


def request_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: consecutive clock hours in which most requests to a service failed.

    Outages explain gaps in the loaded data. ``main_status`` is the most frequent failure status.
    """
    request_log = read_request_log(partial(read_table, spark, data_dir))
    requests = request_log.drop("run_date", "request_key").distinct()
    hour, count = F.col("hour"), F.col("count")
    by_status = requests.groupBy(
        "source_table", epoch_hour("fetched_at").alias("hour"), "status"
    )
    failures = F.when(is_failure(), count).otherwise(0)

    # The windows hold one row per hour and status, regardless of request volume. Gaps and islands:
    # hour minus dense rank is constant across consecutive outage hours, so it identifies an outage.
    hour_window = Window.partitionBy("source_table", "hour")
    rank_window = Window.partitionBy("source_table").orderBy("hour")
    outage_hours = (
        by_status.count()
        .withColumn(
            "is_bad",
            2 * F.sum(failures).over(hour_window) > F.sum(count).over(hour_window),
        )
        .where("is_bad")
        .withColumn("outage", hour - F.dense_rank().over(rank_window))
    )
    status_failures = F.sum(failures).over(
        Window.partitionBy("source_table", "outage", "status")
    )
    return (
        outage_hours.withColumn("with_status", status_failures)
        .groupBy("source_table", "outage")
        .agg(
            F.timestamp_seconds(F.min(hour) * SECONDS_PER_HOUR).alias("started_at"),
            F.timestamp_seconds((F.max(hour) + 1) * SECONDS_PER_HOUR).alias("ended_at"),
            F.sum(count).alias("requests"),
            F.sum(failures).alias("failures"),
            F.min_by("status", F.struct(-F.col("with_status"), "status")).alias(
                "main_status"
            ),
        )
        .drop("outage")
    )


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries and their outcomes for requests that did not succeed on the first attempt.

    One row per service and initial status shows which failures are worth retrying and how long to
    wait. A request counts as ``recovered`` if a later response in the same run had status 200.

    Only details and commits are included, since there the repository identifies a single request.
    Responses for a language or tag may be different pages, which are indistinguishable from
    retries.
    """
    responses = read_request_log(
        partial(read_table, spark, data_dir), (DETAILS, COMMITS)
    )
    succeeded_at = F.min(F.when(is_ok(), F.col("fetched_at")))
    requests = responses.groupBy("source_table", "run_date", "request_key").agg(
        F.min_by("status", F.struct(*RESPONSE_ORDER)).alias("first_status"),
        (F.min("response_id") < F.max("response_id")).alias("was_retried"),
        micros_between(F.min("fetched_at"), succeeded_at).alias("wait"),
    )
    return (
        requests.where(F.col("first_status") != HTTP_OK)
        .groupBy("source_table", "first_status")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("was_retried").alias("retried"),
            F.count("wait").alias("recovered"),
            (F.avg("wait") / (60 * MICROS_PER_SECOND)).alias("mean_minutes_to_recover"),
        )
    )
