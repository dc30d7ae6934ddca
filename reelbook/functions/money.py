"""Exact monetary aggregations using decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none. Re-aggregating preserves the type."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def payment_totals() -> list[Column]:
    """Return sum expressions for `payments` and `revenue` that preserve the column names."""
    return [F.sum("payments").alias("payments"), money_sum("revenue").alias("revenue")]
