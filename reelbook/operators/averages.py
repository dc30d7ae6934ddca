"""Filters that compare values against a mean without rounding error.

Spark rounds decimal averages, which can misclassify values close to the mean. These operators
compare `value * count` with the sum instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.sizing import reusable


def filter_above_mean(df: DataFrame, value_col: str) -> DataFrame:
    """Return rows where `value_col` is strictly above the mean of all non-null values."""
    totals = df.agg(
        F.struct(F.sum(value_col).alias("total"), F.count(value_col).alias("n"))
    ).scalar()
    return df.filter(F.col(value_col) * totals["n"] > totals["total"])


def filter_above_group_mean(
    df: DataFrame, group_col: str, value_col: str, mean: str
) -> DataFrame:
    """Return rows strictly above their group mean, added as the column named by `mean`. Null groups are dropped."""
    df = reusable(df.filter(F.col(value_col).isNotNull()))
    totals = df.groupBy(group_col).agg(
        F.sum(value_col).alias("_total"), F.count(value_col).alias("_n")
    )
    return (
        lookup(df, reusable(totals))
        .filter(F.col(value_col) * F.col("_n") > F.col("_total"))
        .select(*df.columns, (F.col("_total").cast("double") / F.col("_n")).alias(mean))
    )
