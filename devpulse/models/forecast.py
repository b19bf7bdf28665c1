"""Weekly question count forecasts for each mapped language.

The baseline is the eight-week moving average. A regression pooled across all languages adjusts it
towards the two-week and 26-week moving averages. As a result, small, noisy counts rely more on the
long-term average, and large counts on the short-term average.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.functions.dates import week_start
from devpulse.reports.questions import weekly_question_counts
from devpulse.schemas import BIGINT, DATE, DOUBLE, TEXT, make_schema
from devpulse.session import materialize_with_metrics
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.tables import create_empty_df, read_table

SHORT_WEEKS = 2
BASELINE_WEEKS = 8
LONG_WEEKS = 26

# Keeps the regression solvable when there is little history.
RIDGE_PENALTY = 1.0

# Shrinkage factor: half the correction keeps most of the benefit and halves the impact when it is wrong.
CORRECTION_WEIGHT = 0.5

_FORECAST_SCHEMA = make_schema(
    language=TEXT, week_start=DATE, actual=BIGINT, baseline=DOUBLE, forecast=DOUBLE
)


def _build_forecast_features(series: DataFrame, horizon: int) -> DataFrame:
    """Pair the features as of each ``origin`` week with the actual count for each week in the horizon."""

    def rolling_agg(agg_func: Callable[[str], Column], start: int, end: int) -> Column:
        window = Window.partitionBy("language").orderBy("week").rangeBetween(start, end)
        return agg_func("question_count").over(window)

    baseline = rolling_agg(F.avg, 1 - BASELINE_WEEKS, 0)
    future_counts = [
        rolling_agg(F.max, offset, offset) for offset in range(1, horizon + 1)
    ]
    origins = series.select(
        "language",
        F.col("week").alias("origin"),
        rolling_agg(F.count, 1 - BASELINE_WEEKS, 0).alias("weeks_known"),
        baseline.alias("baseline"),
        (rolling_agg(F.avg, 1 - SHORT_WEEKS, 0) - baseline).alias("short"),
        (rolling_agg(F.avg, 1 - LONG_WEEKS, 0) - baseline).alias("long"),
        F.array(*future_counts).alias("following"),
    )
    return (
        origins.where(F.col("weeks_known") == BASELINE_WEEKS)
        .select("*", F.posexplode("following").alias("ahead", "actual"))
        .where(F.isnotnull("actual"))
        .withColumn("week", F.col("origin") + F.col("ahead") + 1)
    )


def _fit_slopes(features: DataFrame) -> DataFrame:
    """Fit the ``short`` and ``long`` slopes for each step ``ahead``, excluding held-out weeks."""

    def moment(x: Column, y: Column) -> Column:
        # The variance of a count grows with its mean, so downweight high-volume languages.
        weighted = x * y / (F.col("baseline") + 1)
        return coalesce_zero(F.sum(F.when(F.col("week") <= 0, weighted)))

    short = F.col("short")
    long = F.col("long")
    residual = F.col("actual") - F.col("baseline")
    short_sum_sq, long_sum_sq = (moment(x, x) + RIDGE_PENALTY for x in (short, long))
    cross_moment = moment(short, long)
    short_xy = moment(short, residual)
    long_xy = moment(long, residual)
    determinant = short_sum_sq * long_sum_sq - cross_moment * cross_moment
    return features.groupBy("ahead").agg(
        ((short_xy * long_sum_sq - long_xy * cross_moment) / determinant).alias(
            "short_slope"
        ),
        ((long_xy * short_sum_sq - short_xy * cross_moment) / determinant).alias(
            "long_slope"
        ),
    )


def forecast_weekly_questions(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Backtest the weekly forecast for each mapped language, returning forecasts and actuals.

    The last ``horizon`` weeks of the question table are held out. ``baseline`` is the mean of the
    preceding eight weeks, which the forecast should beat. Earlier weeks are included only if they
    contain a question, so an outlier date adds a single week rather than years of empty ones.
    """
    questions = read_table(spark, data_dir, "stored_questions").where(
        F.isnotnull("creation_date")
    )
    language_tags = read_language_tags(spark, data_dir)
    active_weeks, latest = materialize_with_metrics(
        questions.select(week_start("creation_date").alias("week_start")).distinct(),
        day=F.max(F.unix_date("week_start")),
    )
    if latest["day"] is None:
        return create_empty_df(spark, _FORECAST_SCHEMA)

    # Index weeks so that the last training week is 0.
    origin_day = latest["day"] - 7 * horizon
    week = ((F.unix_date("week_start") - origin_day) / 7).cast("int").alias("week")
    weeks = active_weeks.select(week).union(
        spark.range(1 - BASELINE_WEEKS, horizon + 1)
    )
    counts = weekly_question_counts(questions, language_tags).select(
        "language", week, "question_count"
    )
    series = (
        language_tags.withColumn("weeks", weeks.agg(F.collect_set("week")).scalar())
        .select("language", F.explode("weeks").alias("week"))
        .join(counts, ["language", "week"], "left")
        .fillna({"question_count": 0})
    )
    features = _build_forecast_features(series, horizon)
    correction = F.col("short") * F.col("short_slope") + F.col("long") * F.col(
        "long_slope"
    )
    forecast = F.greatest(
        F.col("baseline") + CORRECTION_WEIGHT * correction, F.lit(0.0)
    )
    week_start_date = F.date_from_unix_date(
        (origin_day + 7 * F.col("week")).cast("int")
    )
    return (
        features.where(F.col("origin") == 0)
        .join(_fit_slopes(features), "ahead")
        .withColumns({"week_start": week_start_date, "forecast": F.round(forecast, 4)})
        .select(*_FORECAST_SCHEMA.names)
    )
