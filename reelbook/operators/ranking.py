"""Ranking and top-k operators that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.sizing import reusable

# Each log-scale band is about 1.6% wide, so roughly 11,000 bands cover the full decimal range.
_BANDS_PER_UNIT_LOG = 64


def with_ranks(
    df: DataFrame, value_col: str, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank rows by a non-null numeric column, descending. Ties share a rank and leave a gap: 1, 1, 3.

    `rank_specs` maps each output column to its grouping columns; an empty sequence ranks globally. Only
    distinct values are ranked, partitioned into narrow bands, and the ranks are then joined back to the rows.
    """
    df = reusable(df)
    tie_keys = {
        f"_tie_{name}": _tie_key(group_cols, value_col)
        for name, group_cols in rank_specs.items()
    }
    rank_tables = [
        _rank_ties_banded(_tie_sizes(df, tie_key)).toDF(key_col, name)
        for name, (key_col, tie_key) in zip(rank_specs, tie_keys.items())
    ]
    return lookup(df.withColumns(tie_keys), *map(reusable, rank_tables)).select(
        *df.columns, *rank_specs
    )


def with_count_ranks(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add the rank `rnk` by `count_col` within each group, like `with_ranks` but in fewer steps.

    Counts that sum to n have at most about sqrt(2n) distinct values, so banding is unnecessary.
    """
    df = reusable(df).withColumn("_tie", _tie_key(group_cols, count_col))
    return _join_ranks(df, _rank_ties_small(_tie_sizes(df, F.col("_tie"))))


def top_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Return rows whose rank `rnk` within their group is at most `limit`, including ties."""
    df = reusable(df).withColumn("_tie", _tie_key(group_cols, value_col))
    top_values = top_rows(
        _tie_sizes(df, F.col("_tie")), ["_tie.group"], [F.desc("_tie.value")], limit
    )
    return _join_ranks(df, _rank_ties_small(top_values).filter(F.col("rnk") <= limit))


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `position`.

    Spark applies the limit within each task before the shuffle, so hot groups are truncated map-side.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _tie_key(group_cols: Sequence[str], value_col: str) -> Column:
    """Build the (group, value) key shared by tied rows. Using a struct makes joins on it null-safe."""
    return F.struct(
        F.struct(F.lit(0).alias("_all"), *group_cols).alias("group"),
        F.col(value_col).alias("value"),
    )


def _tie_sizes(df: DataFrame, tie_key: Column) -> DataFrame:
    return df.groupBy(tie_key.alias("_tie")).agg(F.count("*").alias("_rows"))


def _join_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    return lookup(df, reusable(ranks)).drop("_tie")


def _rank_ties_small(tie_counts: DataFrame) -> DataFrame:
    preceding_count = _rows_before(
        Window.partitionBy("_tie.group").orderBy(F.desc("_tie.value"))
    )
    return tie_counts.select("_tie", (preceding_count + 1).alias("rnk"))


def _rank_ties_banded(tie_counts: DataFrame) -> DataFrame:
    value = F.col("_tie.value")
    band_idx = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_UNIT_LOG)
    banded_counts = tie_counts.withColumn(
        "_band", F.struct("_tie.group", band_idx.alias("level"))
    )
    band_window = Window.partitionBy("_band.group").orderBy(F.desc("_band.level"))
    offsets = (
        banded_counts.groupBy("_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select("_band", _rows_before(band_window).alias("_above_band"))
    )
    return (
        banded_counts.withColumn(
            "_above", _rows_before(Window.partitionBy("_band").orderBy(value.desc()))
        )
        .join(offsets, "_band")
        .select("_tie", F.col("_above_band") + F.col("_above") + 1)
    )


def _rows_before(window: WindowSpec) -> Column:
    return F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_rows")
