"""Question reports: volume, time to first answer, and unanswered backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import indicator, coalesce_zero
from devpulse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_week_start,
    week_start,
)
from devpulse.operators.languages import explode_by_language, with_languages
from devpulse.operators.ranking import median, compute_cumulative_counts
from devpulse.operators.weekly import running_weekly_totals, compute_state_deltas
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.snapshots import SNAPSHOT_ORDER
from devpulse.sources.tables import read_table


def weekly_question_counts(questions: DataFrame, language_tags: DataFrame) -> DataFrame:
    """Count the questions tagged with each mapped language, by creation week."""
    exploded = explode_by_language(
        questions.where(F.isnotnull("creation_date")), language_tags
    )
    weekly = exploded.groupBy(
        "language", week_start("creation_date").alias("week_start")
    )
    return weekly.agg(F.count("*").alias("question_count"))


def question_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate questions by language and month, with subtotals labelled 'all'.

    A question counts under each of its languages ('other' if none), but only once per subtotal.
    """
    questions = with_languages(
        read_table(spark, data_dir, "stored_questions"),
        read_language_tags(spark, data_dir),
    )
    monthly = questions.groupBy(
        "languages", F.trunc("creation_date", "month").alias("month")
    ).agg(
        F.count("*").alias("questions"),
        F.count_if("is_answered").alias("answered"),
        F.sum(coalesce_zero("view_count")).alias("views"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scores"),
    )
    languages = F.when(F.size("languages") > 0, F.col("languages")).otherwise(
        F.lit(["other"])
    )
    month = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown"))
    return (
        monthly.withColumn(
            "language", F.explode(F.array_union(languages, F.lit(["all"])))
        )
        .withColumn("month_label", F.explode(F.array(month, F.lit("all"))))
        .groupBy("language", "month_label")
        .agg(
            F.sum("questions").alias("question_count"),
            F.sum("answered").alias("answered_count"),
            F.sum("views").alias("total_views"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_score"),
        )
    )


def get_questions_seen_early(snapshots: DataFrame) -> DataFrame:
    """Return questions first seen within a day of creation, with their first polled tag.

    ``wait`` is the time from creation to the first snapshot with an answer, or null if none exists.
    ``watched`` is the time from creation to the last snapshot. Both are in microseconds.
    """
    questions = snapshots.groupBy("question_id").agg(
        F.min(F.struct(*SNAPSHOT_ORDER, "tag", "created_at")).alias("first"),
        F.min(F.when(F.col("answer_count") > 0, F.col("fetched_at"))).alias(
            "answered_at"
        ),
        F.max("fetched_at").alias("last_seen"),
    )
    first_seen_age = micros_between("first.created_at", "first.fetched_at")
    return questions.where(first_seen_age.between(0, MICROS_PER_DAY)).select(
        "first.tag",
        micros_between("first.created_at", "answered_at").alias("wait"),
        micros_between("first.created_at", "last_seen").alias("watched"),
    )


def time_to_first_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median hours to first answer per tag.

    Answer timestamps are not collected, so each wait ends at the first snapshot with an answer and
    is an upper bound. Only questions first seen within a day of creation are included.
    """
    questions = get_questions_seen_early(
        read_table(spark, data_dir, "question_snapshots")
    )
    wait_counts = compute_cumulative_counts(
        questions, ["tag"], "wait", unit=MICROS_PER_SECOND
    )
    total_hours = F.sum(F.col("wait") / MICROS_PER_HOUR * F.col("tied"))
    return wait_counts.groupBy("tag").agg(
        F.sum("tied").alias("question_count"),
        F.max("total").alias("answered_count"),
        F.try_divide(total_hours, F.max("total")).alias("mean_hours"),
        (median("wait") / MICROS_PER_HOUR).alias("median_hours"),
    )


def answer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each tag's questions still unanswered, by age in whole days.

    The mean wait excludes right-censored questions (those last seen without an answer), so it is
    biased low for slow tags. The Kaplan-Meier estimator (1958) keeps them in the risk set
    (``waiting``) through the day they are censored (``lost``). Days with no answers or censoring
    are omitted.
    """
    questions = get_questions_seen_early(
        read_table(spark, data_dir, "question_snapshots")
    )
    age_days = F.floor(F.coalesce("wait", "watched") / MICROS_PER_DAY).cast("int")
    daily = questions.groupBy("tag", age_days.alias("age_days")).agg(
        F.count("wait").alias("answered"), F.count_if(F.isnull("wait")).alias("lost")
    )
    tag_window = Window.partitionBy("tag")
    at_risk = F.sum(F.col("answered") + F.col("lost")).over(
        tag_window.orderBy(F.desc("age_days"))
    )
    survival_prob = F.product(1 - F.col("answered") / F.col("waiting"))
    return daily.select(
        "tag", "age_days", at_risk.alias("waiting"), "answered", "lost"
    ).withColumn("unanswered_share", survival_prob.over(tag_window.orderBy("age_days")))


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known unanswered questions per tag as of the end of each polled week.

    Each question is attributed to its first polled tag and can revert from answered to unanswered.
    """
    snapshots = read_table(spark, data_dir, "question_snapshots")
    snapshots = snapshots.withColumn("week_start", utc_week_start("fetched_at"))
    sort_key = F.struct(*SNAPSHOT_ORDER)
    weekly = snapshots.groupBy("question_id", "week_start").agg(
        F.min_by("tag", sort_key).alias("tag"),
        F.max_by(1 - indicator("is_answered"), sort_key).alias("open_count"),
    )
    first_tag = F.first("tag").over(
        Window.partitionBy("question_id").orderBy("week_start")
    )
    states = weekly.withColumns({"tag": first_tag, "seen_count": F.lit(1)})
    measures = ["seen_count", "open_count"]
    deltas = compute_state_deltas(states, "question_id", ["tag"], measures)
    return running_weekly_totals(deltas, snapshots, ["tag"], measures).select(
        "tag", "week_start", *measures, F.col("open_count_change").alias("open_change")
    )
