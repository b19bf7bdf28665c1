"""Streaming failure alerts based on each service's API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devpulse.schemas import BIGINT, TEXT, TIMESTAMP, make_schema
from devpulse.sources.responses import is_failure, read_request_log
from devpulse.streaming.runner import Pace, StatefulStream
from devpulse.streaming.state import MergeOnReadTable, deduplicate_stream

# Minimum number of failures in a one-hour window to raise an alert, however high the failure rate.
MIN_FAILURES = 3

_WINDOW_COUNTS = make_schema(
    source_table=TEXT, window_start=TIMESTAMP, requests=BIGINT, failures=BIGINT
)


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest counts per window. Counts never decrease, so the maximum is the latest."""
    by_window = rows.groupBy("source_table", "window_start")
    return by_window.agg(
        F.max("requests").alias("requests"), F.max("failures").alias("failures")
    )


class FailureAlerts(StatefulStream):
    """Counts requests in sliding windows and writes the windows updated by each micro-batch."""

    name = "failure_alerts"

    def _windows(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.table("windows", _WINDOW_COUNTS), _get_latest_counts
        )

    def writer(self) -> DataStreamWriter:
        requests_df = read_request_log(self.landed).drop("run_date", "request_key")
        deduplicated_df = deduplicate_stream(
            requests_df, ["source_table", "response_id", "fetched_at"]
        )
        counts_df = (
            deduplicated_df.groupBy(
                "source_table", F.window("fetched_at", "60 minutes", "15 minutes")
            )
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_failure()).alias("failures"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return self.merge_into(counts_df, self._windows()).outputMode("update")

    def result(self) -> DataFrame:
        failures = F.col("failures")
        is_alert = (failures >= MIN_FAILURES) & (2 * failures > F.col("requests"))
        return self._windows().read().withColumn("is_alert", is_alert)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count requests and failures per service in one-hour windows that slide every 15 minutes.

    A request failed if its status is 400 or higher. ``is_alert`` flags windows with at least three
    failures and a failure rate above 50%.
    """
    return FailureAlerts(spark, data_dir, out_dir, pace).run()
