"""Checks on continuous polling: ingestion latency and consistency with the weekly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from devpulse.functions.text import normalize_key
from devpulse.operators.sequences import with_state_as_of
from devpulse.sources.extracts import extract_raw_details
from devpulse.sources.responses import RESPONSE_ORDER, filter_accepted
from devpulse.sources.snapshots import SNAPSHOT_ORDER
from devpulse.sources.tables import read_documents, read_table


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of fetch-to-landing delays, in whole days, per snapshot table.

    ``landed_share`` is the cumulative share landed by the end of that day. It shows how long to
    wait for late data before treating a day's metrics as final. Duplicate snapshots count once.
    """
    days_late = F.floor(
        micros_between("fetched_at", "landed_at") / MICROS_PER_DAY
    ).cast("int")
    repos, questions = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source_table"),
            days_late.alias("days_late"),
            "snapshot_id",
        )
        for name in ("repo_snapshots", "question_snapshots")
    )
    delays = repos.union(questions).groupBy("source_table", "days_late")
    table_window = Window.partitionBy("source_table")
    total = F.sum("snapshot_count")
    return delays.agg(
        F.count_distinct("snapshot_id").alias("snapshot_count")
    ).withColumn(
        "landed_share",
        total.over(table_window.orderBy("days_late")) / total.over(table_window),
    )


def detail_poll_agreement(
    spark: SparkSession, data_dir: str, tolerance_percent: int = 10
) -> DataFrame:
    """Reconcile each weekly run's repository details against the polled snapshots.

    Each valid detail response is compared with its repository's latest snapshot as of the fetch
    time. Stars mismatch if they differ by more than ``tolerance_percent`` of the larger count, and
    languages if they differ after normalization. A value missing from a response counts as absent,
    not as a mismatch. Many mismatches or absent values in one run suggest a broken fetch that the
    status codes did not reveal.
    """
    columns = ("repository", "stars", "language")
    details = filter_accepted(
        extract_raw_details(read_documents(spark, data_dir, "detail_responses"))
    )
    joined = with_state_as_of(
        details.select("run_date", *columns, *RESPONSE_ORDER).distinct(),
        read_table(spark, data_dir, "repo_snapshots").select(*columns, *SNAPSHOT_ORDER),
        "repository",
        SNAPSHOT_ORDER,
    )
    stars = F.col("stars").cast("bigint")
    polled_stars = F.col("state.stars")
    stars_differ = 100 * F.abs(stars - polled_stars) > tolerance_percent * F.greatest(
        stars, polled_stars
    )
    languages_differ = normalize_key("language") != normalize_key("state.language")
    age_hours = micros_between("state.fetched_at", "fetched_at") / MICROS_PER_HOUR
    return joined.groupBy("run_date").agg(
        F.count("*").alias("details"),
        F.count("state").alias("compared"),
        F.avg(age_hours).alias("mean_age_hours"),
        F.count_if(stars_differ).alias("stars_disagree"),
        F.count_if(languages_differ).alias("languages_disagree"),
        F.count_if(F.isnull("stars")).alias("stars_absent"),
        F.count_if(F.isnull("language")).alias("languages_absent"),
    )
