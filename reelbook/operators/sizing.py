"""Size estimates from query plan statistics, used to skip skew handling and staging on small data."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.scratch import stage

# Sources of unknown size, such as a database, report Long.MaxValue or a fraction of it.
_UNKNOWN_SIZE_THRESHOLD = 2**56


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's broadcast threshold."""
    return _plan_size_in_bytes(_optimized_plan(rows)) <= _broadcast_threshold(
        rows.sparkSession
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows`, or all of its inputs combined, fit within the broadcast threshold."""
    size_bytes = estimate_size_in_bytes(rows)
    return size_bytes is not None and size_bytes <= _broadcast_threshold(
        rows.sparkSession
    )


def estimate_size_in_bytes(rows: DataFrame) -> int | None:
    """Estimate the size without running a job, or return None if the source size is unknown.

    Spark estimates a join's size as the product of its sides. Foreign key joins are no larger than their
    combined inputs, so this uses the smaller of the plan estimate and the total input size.
    """
    plan = _optimized_plan(rows)
    leaves = plan.collectLeaves()
    size_bytes = min(
        _plan_size_in_bytes(plan),
        sum(_plan_size_in_bytes(leaves.apply(index)) for index in range(leaves.size())),
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE_THRESHOLD else None


def reusable(rows: DataFrame) -> DataFrame:
    """Prepare `rows` for repeated reads or lookups. Large inputs are staged; small ones are recomputed.

    Staging also lets Spark detect when an aggregate of large tables is small enough to broadcast.
    """
    return rows if is_small(rows) else stage(rows)


def has_row_index(rows: DataFrame) -> bool:
    """Return whether `rows` is read directly from Parquet and therefore exposes `_metadata.row_index`."""
    metadata_cols = rows._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata_cols.size() == 1
        and "row_index" in metadata_cols.head().dataType().catalogString()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, row_cost: Column, cost_per_task: int) -> int:
    """Return the shuffle partition count, raised if the total `row_cost` per task would exceed `cost_per_task`."""
    total_cost = rows.agg(F.sum(row_cost)).first()[0] or 0
    return max(
        shuffle_partitions(rows.sparkSession), math.ceil(total_cost / cost_per_task)
    )


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _plan_size_in_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
