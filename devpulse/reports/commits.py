"""Weekly commit reports: time series, streaks, spikes, and correlation with questions.

Only successful responses containing a JSON array are used. Entries with a null week are dropped,
and a null total is treated as zero commits.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.arrays import array_sum, sorted_median, sum_by_key
from devpulse.functions.columns import prevent_inlining, coalesce_zero
from devpulse.functions.dates import epoch_date, week_start
from devpulse.functions.metrics import pearson_corr
from devpulse.functions.text import language_key
from devpulse.operators.selection import latest_per_key
from devpulse.reports.questions import weekly_question_counts
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.responses import RESPONSE_ORDER, is_ok, parse_bodies
from devpulse.sources.tables import read_documents, read_table


def get_latest_commit_weeks(
    responses: DataFrame, to_week: Callable[[Column], Column]
) -> DataFrame:
    """Return the weekly commits from each repository's latest non-empty document.

    ``weeks`` is an array of (week, commits) structs. ``to_week`` maps an entry's epoch seconds to
    its week, and entries in the same week are summed. Each body is parsed once, and only two
    numeric arrays are shuffled.
    """

    def to_week_struct(seconds: Column, total: Column) -> Column:
        commits = coalesce_zero(total).cast("bigint").alias("commits")
        return F.when(
            seconds.isNotNull(), F.struct(to_week(seconds).alias("week"), commits)
        )

    documents = parse_bodies(responses.where(is_ok()), schemas.COMMIT_DOCUMENT)
    non_empty = documents.where(F.array_size("doc") > 0)
    commit_arrays = non_empty.select(
        "repository", "doc.week", "doc.total", *RESPONSE_ORDER
    )
    entries = F.array_compact(F.zip_with("week", "total", to_week_struct))
    weeks = sum_by_key("entries", "week", "commits")
    return (
        latest_per_key(commit_arrays, ["repository"], RESPONSE_ORDER)
        .select("repository", prevent_inlining(entries).alias("entries"))
        .where(F.size("entries") > 0)
        .select("repository", prevent_inlining(weeks).alias("weeks"))
    )


def explode_commit_weeks(responses: DataFrame) -> DataFrame:
    """Explode all documents into one row per dated entry, with ``week_start`` and ``commits``.

    ``place`` is the document's chronological sort key. It is set on the document's last entry for
    each week and is null on earlier duplicates. Encoding it as a single number lets Spark avoid a
    sort-based aggregation.
    """
    fetched_micros = F.unix_micros("fetched_at").cast("decimal(18, 0)")
    sort_key = fetched_micros * F.lit(Decimal(2**64)) + F.col("response_id")
    documents = parse_bodies(responses.where(is_ok()), schemas.COMMIT_DOCUMENT).select(
        "repository",
        "run_date",
        "doc.total",
        sort_key.alias("place"),
        prevent_inlining(F.transform("doc.week", lambda week: epoch_date(week))).alias(
            "weeks"
        ),
    )
    entries = documents.withColumn("backwards", F.reverse("weeks")).select(
        "*", F.posexplode("backwards").alias("from_end", "week_start")
    )
    is_last = (
        F.array_position("backwards", F.col("week_start")) == F.col("from_end") + 1
    )
    return entries.where(F.isnotnull("week_start")).select(
        "repository",
        "run_date",
        "week_start",
        F.when(is_last, F.col("place")).alias("place"),
        coalesce_zero(F.element_at("total", -1 - F.col("from_end"))).alias("commits"),
    )


def weekly_commit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping documents from all runs into one weekly series per repository.

    Each week uses its latest commit count, and missing weeks are not filled in. ``is_revised``
    flags weeks that were ever reported with a different count.
    """
    entries = explode_commit_weeks(read_documents(spark, data_dir, "commit_responses"))
    return entries.groupBy("repository", "week_start").agg(
        F.max_by("commits", "place").alias("commits"),
        (F.min("commits") != F.max("commits")).alias("is_revised"),
    )


def commit_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revisions to weekly commit counts by the week's age when first reported.

    This shows how old a week must be before its count is reliable. Only weeks reported by multiple
    runs are included, using their last entry in each document. ``relative_error`` is the sum of
    absolute changes divided by the sum of final commit counts.
    """
    entries = explode_commit_weeks(read_documents(spark, data_dir, "commit_responses"))
    weeks = entries.groupBy("repository", "week_start").agg(
        F.min_by("run_date", "place").alias("first_run"),
        F.min_by("commits", "place").alias("first"),
        F.max_by("commits", "place").cast("bigint").alias("final"),
        (F.min("run_date") < F.max("run_date")).alias("was_repeated"),
    )
    age_weeks = F.floor(F.datediff("first_run", "week_start") / 7).cast("int")
    delta = F.col("final") - F.col("first")
    return (
        weeks.where("was_repeated")
        .groupBy(age_weeks.alias("age_weeks"))
        .agg(
            F.count("*").alias("week_count"),
            F.count_if(delta != 0).alias("revised_count"),
            F.sum(delta).alias("net_change"),
            F.try_divide(F.sum(F.abs(delta)), F.sum("final")).alias("relative_error"),
        )
    )


def repo_commit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and idle streaks to distinguish maintained from abandoned repositories.

    The weeks in each repository's latest document are encoded as a string such as 'xx--x-', where
    'x' is active and '-' is idle. Splitting on one character yields the streaks of the other.
    ``trailing_idle`` counts the idle weeks at the end.
    """
    responses = read_documents(spark, data_dir, "commit_responses")
    weeks = get_latest_commit_weeks(responses, lambda seconds: seconds)
    activity_flags = F.transform(
        F.sort_array("weeks"),
        lambda week: F.when(week["commits"] > 0, "x").otherwise("-"),
    )
    encoded = weeks.select(
        "repository",
        F.array_join(activity_flags, "").alias("chart"),
        F.filter("weeks", lambda week: week["commits"] > 0)["week"].alias("active"),
    )

    def get_longest_streak(delimiter: str) -> Column:
        return F.length(F.array_max(F.split("chart", delimiter)))

    return encoded.select(
        "repository",
        F.length("chart").alias("week_count"),
        F.size("active").alias("active_weeks"),
        get_longest_streak("-").alias("longest_active"),
        get_longest_streak("x").alias("longest_idle"),
        F.length(F.substring_index("chart", "x", -1)).alias("trailing_idle"),
        epoch_date(F.array_max("active")).alias("last_active_week"),
    )


def commit_spikes(
    spark: SparkSession, data_dir: str, min_commits: int = 10, factor: float = 5
) -> DataFrame:
    """Find outlier weeks whose high commit counts distort a repository's score.

    A spike has at least ``min_commits`` commits and more than ``factor`` times the weekly median
    of the latest document. ``year_share`` is its fraction of that document's total commits.
    """
    weeks = get_latest_commit_weeks(
        read_documents(spark, data_dir, "commit_responses"), epoch_date
    )
    repo_stats = weeks.withColumn(
        "ascending", F.sort_array("weeks.commits")
    ).withColumns(
        {
            "median_commits": sorted_median("ascending"),
            "all_commits": array_sum("ascending"),
        }
    )
    commits = F.col("commits")
    return (
        repo_stats.select(
            "repository", "median_commits", "all_commits", F.inline("weeks")
        )
        .where((commits >= min_commits) & (commits > factor * F.col("median_commits")))
        .select(
            "repository",
            F.col("week").alias("week_start"),
            "commits",
            "median_commits",
            F.try_divide("commits", "all_commits").alias("year_share"),
        )
    )


def weekly_commits_vs_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly commit and new question counts per mapped language, keeping weeks with both.

    Commits come from each stored repository's latest document and are attributed to its stored
    language.
    """
    language_tags = read_language_tags(spark, data_dir)
    repos = read_table(spark, data_dir, "stored_repos").select(
        "repository", language_key()
    )
    responses = read_documents(spark, data_dir, "commit_responses")
    weeks = get_latest_commit_weeks(
        responses, lambda seconds: week_start(epoch_date(seconds))
    )
    commits = (
        weeks.join(repos, "repository")
        .select("language", F.inline("weeks"))
        .groupBy("language", F.col("week").alias("week_start"))
        .agg(F.count("*").alias("repo_count"), F.sum("commits").alias("commits"))
    )
    questions = weekly_question_counts(
        read_table(spark, data_dir, "stored_questions"), language_tags
    )
    return commits.join(questions, ["language", "week_start"]).withColumn(
        "commits_per_question", F.col("commits") / F.col("question_count")
    )


def commit_question_lag_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 4
) -> DataFrame:
    """Compute the cross-correlation of commits and questions per language at weekly lags.

    Commits per repository are paired with the question count ``lag_weeks`` later, so a peak at a
    positive lag means that commits lead questions. The correlation is null with fewer than three
    pairs.
    """
    # Partitions are small: one row per week for each language.
    language_window = Window.partitionBy("language").orderBy(F.unix_date("week_start"))

    def build_lag_struct(lag: int) -> Column:
        questions = F.max("question_count").over(
            language_window.rangeBetween(7 * lag, 7 * lag)
        )
        return F.struct(F.lit(lag).alias("lag_weeks"), questions.alias("y"))

    series = weekly_commits_vs_questions(spark, data_dir).withColumn(
        "shifts", F.array(*map(build_lag_struct, range(-max_lag, max_lag + 1)))
    )
    commits_per_repo = F.when(F.isnotnull("y"), F.col("commits") / F.col("repo_count"))
    return (
        series.select("*", F.inline("shifts"))
        .groupBy("language", "lag_weeks")
        .agg(
            F.count("y").alias("pair_count"),
            F.when(F.count("y") >= 3, pearson_corr(commits_per_repo, "y")).alias(
                "pearson"
            ),
        )
    )
