"""Timezone-naive date and timestamp arithmetic.

Tables store timestamps without a time zone, so a day always has 24 hours. Several of Spark's datetime
functions convert through the session time zone and shift at DST transitions; these helpers do not.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbook.functions.columns import as_column

TimestampLike = str | date | datetime


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def truncate_to_day(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp_col).cast("date")


def truncate_to_period(timestamp_col: Column | str, period: str) -> Column:
    """Return the start date of the 'day', 'week', 'month', 'quarter' or 'year' containing the timestamp."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown period {period!r}")
    return (
        truncate_to_day(timestamp_col)
        if period == "day"
        else F.trunc(truncate_to_day(timestamp_col), period)
    )


def truncate_to_month(timestamp_col: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return truncate_to_period(timestamp_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def seconds(count: int) -> Column:
    """Return a day-time interval of `count` seconds."""
    return F.make_dt_interval(secs=F.lit(count))


def interval_since_epoch(timestamp_col: Column) -> Column:
    """Return the interval since the Unix epoch, which unlike `timestamp_ntz` can be negated or cast to seconds."""
    return timestamp_col - timestamp_ntz_literal("1970-01-01")


def to_whole_days(duration: Column) -> Column:
    """Return the number of whole days in an interval."""
    return F.extract(F.lit("DAY"), duration).cast("long")


def to_fractional_days(duration: Column) -> Column:
    """Convert an interval to fractional days."""
    return duration.cast("decimal(20,6)").cast("double") / (24 * 60 * 60)


def is_before(timestamp_col: str, cutoff: TimestampLike) -> Column:
    """Check whether the timestamp is before `cutoff`. Nulls evaluate to false, so the negation includes them."""
    return F.col(timestamp_col).isNotNull() & (
        F.col(timestamp_col) < timestamp_ntz_literal(cutoff)
    )


def is_within(timestamp_col: str, start: TimestampLike, stop: TimestampLike) -> Column:
    """Check whether the timestamp is in the half-open range [`start`, `stop`). Nulls evaluate to false."""
    return is_before(timestamp_col, stop) & (
        F.col(timestamp_col) >= timestamp_ntz_literal(start)
    )
