"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return sum expressions that preserve the column names, so results can be re-aggregated."""
    return [F.sum(name).alias(name) for name in names]


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))
