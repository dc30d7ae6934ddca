"""Film and rental business rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_bucket(low: int = 60, high: int = 120) -> Column:
    """Bucket a film's `length` as 'short', 'medium' (`low` to `high`, inclusive) or 'long', preserving nulls."""
    length = F.col("length")
    return (
        F.when(length < low, "short")
        .when(length <= high, "medium")
        .when(length > high, "long")
    )


def is_unreturned_at(as_of: Column) -> Column:
    """Check whether a rental's `return_date` is null or strictly after `as_of`."""
    return F.col("return_date").isNull() | (F.col("return_date") > as_of)


def due_at() -> Column:
    """Return the due timestamp: `rental_date` plus the film's `rental_duration` in days."""
    return F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
