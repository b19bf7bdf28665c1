"""Streaming repository activity scores, computed without waiting for the weekly job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devpulse.functions.metrics import activity_score, ratio_or_zero
from devpulse.schemas import BIGINT, DECIMAL_2, INT, TEXT, make_schema
from devpulse.sources import files
from devpulse.sources.extracts import extract_commit_totals, extract_repo_details
from devpulse.sources.responses import RESPONSE_ORDER, filter_accepted, is_ok
from devpulse.sources.tables import create_empty_df
from devpulse.streaming.runner import Pace, StatefulStream
from devpulse.streaming.state import deduplicate_stream

# Maximum difference in fetch time for a detail response to join with a commit response.
MAX_GAP = timedelta(minutes=15)

# Salts per join side for burst rows, giving a NUM_SALTS x NUM_SALTS grid of ``part`` values.
# Changing this breaks existing checkpoints.
NUM_SALTS = 3

# Two extra ``part`` values handle quiet (non-burst) responses. The first joins quiet details with
# all commit responses. The second joins quiet commit responses with burst details.
_QUIET_DETAILS, _QUIET_COMMITS = -1, -2

_SETTINGS = {
    # RocksDB would preallocate 4 MB of disk per state store, and this stream has six per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # A retried task may detect different bursts, so Spark must not mix output from both attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_SCORES = make_schema(
    detail_id=BIGINT,
    commit_id=BIGINT,
    repository=TEXT,
    stars=INT,
    open_issues=INT,
    total_commits=BIGINT,
    activity_score=DECIMAL_2,
)


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (2 * MAX_GAP.total_seconds()))


def _salt_join_inputs(
    details: DataFrame, commits: DataFrame, in_burst: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides so that each detail/commit pair shares exactly one ``part``."""
    salt = F.pmod(F.xxhash64("response_id"), NUM_SALTS).cast("int")
    grid_row = [salt * NUM_SALTS + other_salt for other_salt in range(NUM_SALTS)]
    grid_column = [other_salt * NUM_SALTS + salt for other_salt in range(NUM_SALTS)]
    quiet_details = F.lit(_QUIET_DETAILS)
    quiet_commits = F.lit(_QUIET_COMMITS)

    def explode_salts(burst: list[Column], quiet: list[Column]) -> Column:
        return F.explode(F.when(in_burst, F.array(*burst)).otherwise(F.array(*quiet)))

    detail_salts = explode_salts(
        burst=[quiet_commits, *grid_row], quiet=[quiet_details]
    )
    commit_salts = explode_salts(
        burst=[quiet_details, *grid_column], quiet=[quiet_details, quiet_commits]
    )
    return details.withColumn("part", detail_salts), commits.withColumn(
        "part", commit_salts
    )


def score_pairs(
    details: DataFrame, commits: DataFrame, in_burst: Column | bool = True
) -> DataFrame:
    """Join detail and commit responses fetched within ``MAX_GAP`` and score each pair.

    The join key includes the repository and a 30-minute time bucket, so responses from different
    runs are never compared. Rows matching ``in_burst`` are salted across several tasks, at the cost
    of extra replication in the join. The output does not depend on which rows are flagged.
    """
    details, commits = _salt_join_inputs(details, commits, F.lit(in_burst))
    first_slot = _time_bucket(F.col("fetched_at") - MAX_GAP)
    details = details.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    commits = commits.withColumn("slot", _time_bucket(F.col("fetched_at")))
    detail_ts = F.col("detail.fetched_at")
    commits_ts = F.col("commits.fetched_at")
    join_conditions = [
        *(
            F.col(f"detail.{c}") == F.col(f"commits.{c}")
            for c in ("repository", "slot", "part")
        ),
        commits_ts.between(detail_ts - MAX_GAP, detail_ts + MAX_GAP),
    ]
    joined_df = details.alias("detail").join(commits.alias("commits"), join_conditions)
    avg_weekly_commits = ratio_or_zero("total_commits", "week_count", DECIMAL_2)
    return joined_df.select(
        F.col("detail.response_id").alias("detail_id"),
        F.col("commits.response_id").alias("commit_id"),
        "detail.repository",
        "stars",
        "open_issues",
        "total_commits",
        activity_score(avg_weekly_commits, "open_issues").alias("activity_score"),
    )


class ActivityScores(StatefulStream):
    """Stream-stream join of details and commits. State holds metrics, not response bodies."""

    name = "activity_scores"

    def settings(self) -> dict[str, str]:
        return super().settings() | _SETTINGS

    def _figures(self, responses: DataFrame, *metric_cols: str) -> DataFrame:
        metrics_df = filter_accepted(responses).select(
            "repository", *RESPONSE_ORDER, *metric_cols
        )
        burst_key = ["repository", _time_bucket(F.col("fetched_at"))]
        return deduplicate_stream(
            metrics_df, ["response_id", "fetched_at"], bursts_of=burst_key
        )

    def writer(self) -> DataStreamWriter:
        details = extract_repo_details(self.documents("detail_responses"))
        commits = extract_commit_totals(
            self.documents("commit_responses").where(is_ok())
        )
        scores = score_pairs(
            self._figures(details, "stars", "open_issues"),
            self._figures(commits, "total_commits", "week_count"),
            F.col("in_burst"),
        )
        return scores.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )

    def result(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.folder}/scores"):
            return create_empty_df(self.spark, _SCORES)
        return self.spark.read.schema(_SCORES).parquet(f"{self.folder}/scores")


def stream_activity_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score a repository once its detail and commit responses have both landed.

    Accepted responses are joined if they were fetched within 15 minutes of each other. Each pair is
    written once, in the micro-batch containing its second response, however late that arrives.
    """
    return ActivityScores(spark, data_dir, out_dir, pace).run()
