"""UTC date, week and hour functions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# The only timestamp format the code host sends, e.g. 2025-01-31T23:59:59Z.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse the code host's ISO 8601 timestamp format; null if missing or malformed."""
    text = column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(timestamp))


def is_on_utc_dates(timestamp: ColumnOrName, days: Collection[date]) -> Column:
    """Check whether a timestamp is on one of ``days``, using ranges for Parquet data skipping."""
    starts = {datetime.combine(day, time(), UTC) for day in days}
    # The symmetric difference drops shared boundaries, merging consecutive days into one range.
    bounds = sorted(starts ^ {start + timedelta(1) for start in starts})
    timestamp = column(timestamp)
    predicates = (
        (timestamp >= start) & (timestamp < end) for start, end in batched(bounds, 2)
    )
    return reduce(or_, predicates, F.lit(False))


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Sunday that starts a timestamp's UTC week."""
    return week_start(utc_date(timestamp))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_late_arrival() -> Column:
    """Check whether a snapshot landed more than 24 hours after it was fetched."""
    return micros_between("fetched_at", "landed_at") > MICROS_PER_DAY
