"""Weekly job: correlate each language's repositories with questions tagged with only that language.

Both sides are grouped by their stored values before the join keys are normalized, so two spellings
of a language produce two rows. ``reports.languages.correlation_by_any_tag`` merges them instead.

Here ``answer_ratio`` is the fraction of questions that are answered, whereas in the question table
it is answers per view. Averages ignore nulls, and a ratio is null if it is undefined or overflows
its column type. The history is append-only so that metrics can be tracked over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.metrics import WIDE_INTEGER, rounded_ratio
from devpulse.functions.text import normalize_key
from devpulse.operators.languages import filter_language_only_questions
from devpulse.operators.ranking import get_max_id
from devpulse.plans.run import JobStatus, Run
from devpulse.schemas import DECIMAL_2, DECIMAL_4
from devpulse.sources.language_map import read_language_tags

JOB = "language_correlation"


def repo_sum_exprs() -> list[Column]:
    """Return repository aggregate expressions. All are additive, so partial results can be summed."""
    return [
        F.sum("stars").alias("star_sum"),
        F.count("stars").alias("star_count"),
        F.sum("total_commits_last_year").alias("total_commits"),
    ]


def question_sum_exprs() -> list[Column]:
    """Return question aggregate expressions."""
    return [
        F.count("*").alias("question_count"),
        F.sum("answer_count").alias("answer_sum"),
        F.count("answer_count").alias("answer_counts"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_count"),
        F.count_if("is_answered").alias("answered"),
    ]


def correlate_sums(
    repo_sums: DataFrame,
    question_sums: DataFrame,
    language_tags: DataFrame,
    *period_cols: str,
) -> DataFrame:
    """Join repository and question sums on language tag and ``period_cols``, then derive metrics."""
    tagged_repo_sums = repo_sums.withColumn("language", normalize_key("language")).join(
        language_tags, "language"
    )
    joined = tagged_repo_sums.join(
        question_sums.withColumn("tag", normalize_key("tags")), ["tag", *period_cols]
    )
    questions_times_repos = F.col("question_count").cast(WIDE_INTEGER) * F.col(
        "star_count"
    )
    return joined.select(
        *period_cols,
        "language",
        rounded_ratio("star_sum", "star_count", DECIMAL_2).alias("avg_stars"),
        "total_commits",
        "question_count",
        rounded_ratio("answer_sum", "answer_counts", DECIMAL_2).alias("avg_answers"),
        rounded_ratio("score_sum", "score_count", DECIMAL_2).alias("avg_score"),
        rounded_ratio("answered", "question_count", DECIMAL_4).alias("answer_ratio"),
        rounded_ratio(questions_times_repos, "star_sum", DECIMAL_4).alias(
            "questions_per_star"
        ),
        rounded_ratio("total_commits", "question_count", DECIMAL_2).alias(
            "commits_per_question"
        ),
    )


def correlate(
    repos: DataFrame, questions: DataFrame, language_tags: DataFrame
) -> DataFrame:
    """Compute correlation rows from the given repositories and questions."""
    repo_sums = repos.groupBy("language").agg(*repo_sum_exprs())
    questions_by_tags = filter_language_only_questions(
        questions, language_tags
    ).groupBy("tags")
    return correlate_sums(
        repo_sums, questions_by_tags.agg(*question_sum_exprs()), language_tags
    )


def with_history_ids(df: DataFrame, history: DataFrame, *period_cols: str) -> DataFrame:
    """Assign sequential IDs to correlation rows, starting after the history's maximum ID.

    Within a period and language, the row with the most questions and commits gets the highest ID,
    so selecting the latest row returns the dominant spelling. An unpartitioned window is safe
    because there is only one row per pair of spellings, regardless of input size.
    """
    window = Window.orderBy(
        *period_cols, "language", "question_count", "total_commits", "avg_stars"
    )
    return df.withColumn("id", F.row_number().over(window) + get_max_id(history))


def append_correlation(run: Run) -> JobStatus:
    """Append this run's correlation rows to the history."""
    history = run.table("correlation_history")
    load_id = run.load(JOB)
    if history.has(load_id):
        return JobStatus.REPEATED
    extract = run.hand_off(JOB, schemas.CORRELATION)
    if extract.is_empty():
        repos = run.table("stored_repos").read_ready()
        questions = run.table("stored_questions").read_ready()
        extract.replace(
            correlate(repos, questions, read_language_tags(run.spark, run.data_dir))
        )
    history.append(with_history_ids(extract.read(), history.read()), load_id)
    return JobStatus.LOADED


def job_language_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append the current correlation to its history, and return the appended rows."""
    run = Run.start(spark, data_dir, out_dir, run_id)
    append_correlation(run)
    return run.table("correlation_history").read_load(run.load(JOB)).drop("id")
