"""Running aggregates and lag/lead values over ordered groups of any size.

A window function sorts each group in a single task, so it is used directly only for non-skewed groups.
Hot groups are range-partitioned on the sort key, the same window runs within each range, and small
per-range summaries propagate the result across partition boundaries.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelbook.operators.sizing import shuffle_partitions
from reelbook.operators.skew import hot_key_predicate, sample_keys
from reelbook.scratch import stage


class RunningMeasure(NamedTuple):
    """A window function that can be computed per range partition and then merged.

    `scan` runs over both the rows of a range and the range summaries of a group. `summarise` aggregates
    a range to one value, and `merge` combines the result within a range with that of the other ranges.
    """

    column: str
    scan: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(column: str) -> RunningMeasure:
    """Return a measure for the sum over all preceding rows in the group, or 0 for the first row."""
    return RunningMeasure(
        column,
        scan=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        summarise=lambda name, sort_key: F.sum(name),
        merge=add,
    )


def min_before(column: str) -> RunningMeasure:
    """Return a measure for the minimum non-null value over all preceding rows in the group."""
    return RunningMeasure(
        column,
        scan=lambda name, window: F.min(name).over(_preceding_frame(window)),
        summarise=lambda name, sort_key: F.min(name),
        merge=F.least,
    )


def max_before(column: str) -> RunningMeasure:
    """Return a measure for the maximum non-null value over all preceding rows in the group."""
    return RunningMeasure(
        column,
        scan=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarise=lambda name, sort_key: F.max(name),
        merge=F.greatest,
    )


def previous(column: str) -> RunningMeasure:
    """Return a lag measure: the previous row's value, or null for the first row. `column` must have no nulls."""
    return RunningMeasure(
        column, lambda name, window: F.lag(name).over(window), F.max_by, F.coalesce
    )


def following(column: str) -> RunningMeasure:
    """Return a lead measure: the next row's value, or null for the last row. `column` must have no nulls."""
    return RunningMeasure(
        column, lambda name, window: F.lead(name).over(window), F.min_by, F.coalesce
    )


def with_running_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, RunningMeasure],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure. If `group_cols` is empty, all rows form one group.

    `order_by` sorts ascending with nulls first and must be unique within each group. If `df` is expensive
    to compute, pass a `sample` built with `sample_keys` from a cheaper DataFrame with the same groups.
    """
    if not group_cols:
        return _scan_by_range(df, group_cols, order_by, measures)
    is_hot = hot_key_predicate(
        sample_keys(df) if sample is None else sample, group_cols
    )
    if is_hot is None:
        return _scan_with_window(df, group_cols, order_by, measures)
    non_skewed_result = _scan_with_window(
        df.filter(~is_hot), group_cols, order_by, measures
    )
    return non_skewed_result.unionByName(
        _scan_by_range(df.filter(is_hot), group_cols, order_by, measures)
    )


def _scan_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, RunningMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumns(
        {
            name: measure.scan(measure.column, window)
            for name, measure in measures.items()
        }
    )


def _scan_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, RunningMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so stage the result to give both consumers below the same ranges.
    range_partitioned = stage(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": F.struct(F.lit(0).alias("_all"), *group_cols),
                "_range": F.spark_partition_id(),
            }
        )
    )
    range_summaries = range_partitioned.groupBy("_group", "_range").agg(
        *(
            measure.summarise(measure.column, F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_range_window = Window.partitionBy("_group").orderBy("_range")
    boundary_values = range_summaries.select(
        "_group",
        "_range",
        *(
            measure.scan(name, cross_range_window).alias(f"_{name}")
            for name, measure in measures.items()
        ),
    )
    # Hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned = range_partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    partial_results = _scan_with_window(
        repartitioned, ["_group", "_range"], order_by, measures
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per hot group.
    return partial_results.join(
        F.broadcast(boundary_values), ["_group", "_range"]
    ).select(
        *df.columns,
        *(
            measure.merge(F.col(name), F.col(f"_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
