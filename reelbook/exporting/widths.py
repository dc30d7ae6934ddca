"""How wide a result's columns must be on a sheet or screen."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.concurrency import map_concurrently
from reelbook.functions.text import display_length
from reelbook.plans.standard import STANDARD_REPORTS
from reelbook.sources.tables import Source, open_tables


def compute_column_widths(
    rows: DataFrame, padding: int = 2, widest: int = 60
) -> DataFrame:
    """Per `column_name`, the `width` that fits its name and its longest value, from one pass over all rows."""
    values = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))

    def width(name: str, value: Column) -> Column:
        longest = F.greatest(F.max(display_length(value)), F.lit(len(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.least(longest + padding, F.lit(widest)).alias("width"),
        )

    widths = F.array(
        *(width(name, values[index]) for index, name in enumerate(rows.columns))
    )
    return values.agg(widths.alias("widths")).select(F.inline("widths"))


def report_column_widths(spark: SparkSession, source: Source) -> DataFrame:
    """The display width of every column of every standard report."""
    tables = open_tables(spark, source)

    def measure(report: Callable) -> DataFrame:
        return compute_column_widths(report(spark, tables)).select(
            F.lit(report.__name__).alias("report"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, measure, STANDARD_REPORTS)
    )
