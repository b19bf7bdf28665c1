"""Ratios, means and scores that follow the stored tables' rounding and division-by-zero rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from devpulse.functions.columns import ColumnOrName, column, indicator
from devpulse.schemas import DECIMAL_2, DECIMAL_4

# Activity score weights.
COMMIT_WEIGHT = Decimal("0.6")
ISSUE_WEIGHT = Decimal("0.4")

# A repository is popular above this many stars.
POPULAR_STARS_THRESHOLD = 1000

WIDE_INTEGER = DecimalType(30, 0)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, dtype: DecimalType
) -> Column:
    """Divide two integers, rounding half away from zero to ``dtype``.

    Returns null on division by zero or overflow. The quotient is truncated to one digit beyond
    the target scale and then rounded once, which avoids the floating-point error that would
    round a value such as 1.005 incorrectly.
    """
    dividend = column(numerator).cast(WIDE_INTEGER)
    divisor = column(denominator).cast(WIDE_INTEGER)
    in_range = F.abs(dividend) < F.abs(divisor).cast("double") * 10.0**dtype.precision
    unscaled = F.call_function("div", dividend * 10 ** (dtype.scale + 1), divisor)
    return F.when(
        in_range,
        (unscaled * F.lit(Decimal(1).scaleb(-dtype.scale - 1))).try_cast(dtype),
    )


def ratio_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, dtype: DecimalType
) -> Column:
    """Return the rounded ratio if the denominator is positive, otherwise 0."""
    ratio = rounded_ratio(numerator, denominator, dtype)
    return F.when(column(denominator) > 0, ratio).otherwise(F.lit(0).cast(dtype))


def is_popular(min_stars: int = POPULAR_STARS_THRESHOLD) -> Column:
    """Check whether a repository has more than ``min_stars`` stars; null if ``stars`` is null."""
    return F.col("stars") > min_stars


def stars_forks_ratio(
    stars: ColumnOrName = "stars", forks: ColumnOrName = "forks"
) -> Column:
    """Return stars per fork. A repository without forks is treated as having one."""
    forks = column(forks)
    return rounded_ratio(stars, F.when(forks == 0, 1).otherwise(forks), DECIMAL_2)


def answers_per_view(
    answers: ColumnOrName = "answer_count", views: ColumnOrName = "view_count"
) -> Column:
    """Return a question's answers per view, or 0 if it has no views."""
    return ratio_or_zero(answers, views, DECIMAL_4)


def commits_per_star(total_commits: ColumnOrName, stars: ColumnOrName) -> Column:
    """Return a repository's commits in the past year per star, or 0 if it has no stars."""
    return ratio_or_zero(total_commits, stars, DECIMAL_4)


def activity_score(
    avg_weekly_commits: ColumnOrName, open_issues: ColumnOrName
) -> Column:
    """Return the weighted sum of weekly commits and open issues, or null on overflow."""
    weighted_commits = column(avg_weekly_commits) * F.lit(COMMIT_WEIGHT)
    return (weighted_commits + column(open_issues) * F.lit(ISSUE_WEIGHT)).try_cast(
        DECIMAL_2
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Compute a group's mean as a double, using an exact sum so row order cannot affect it."""
    return F.sum(value).cast("double") / F.count(value)


def fraction_true(condition: ColumnOrName) -> Column:
    """Compute the fraction of a group's rows where ``condition`` is true. Null counts as false."""
    return F.avg(indicator(condition))


def pearson_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation of two non-null columns; null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
