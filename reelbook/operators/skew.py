"""Utilities for detecting hot keys and mitigating data skew with salting.

Hot keys are detected from a sample. The sample only affects how rows are partitioned, so false
positives and false negatives do not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.sizing import (
    has_row_index,
    shuffle_partitions,
    estimate_size_in_bytes,
)

HOT_ROWS_SETTING = "spark.reelbook.hotKeyRows"
DEFAULT_HOT_ROWS = 25_000
# Caps the keys collected to the driver. Any key outside the top 2,000 has less than 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000
SALT_COLUMN = "_salt"

# Minimum number of occurrences in the sample for a key to count as hot.
_HOT_KEY_SAMPLE_HITS = 40
# Caps the sample size on large tables so that Spark can broadcast it.
_SAMPLE_BYTES = 8 * 1024 * 1024


def sample_keys(df: DataFrame) -> DataFrame:
    """Return a small sample for hot key detection. It can be joined to other tables to get downstream keys."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / _hot_key_threshold(df))
    if size_bytes := estimate_size_in_bytes(df):
        fraction = min(fraction, _SAMPLE_BYTES / size_bytes)
    return df.sample(fraction, seed=0)


def hot_key_predicate(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a `sample_keys` sample (nulls included), or None if none is hot."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hot_keys = (
        sample.groupBy(F.expr(hash_expr).alias("fingerprint"))
        .count()
        .filter(F.col("count") >= min(_HOT_KEY_SAMPLE_HITS, _hot_key_threshold(sample)))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    # A SQL string sends the IN list to Spark in one call instead of one per value.
    return F.expr(
        f"{hash_expr} IN ({', '.join(f'{row.fingerprint}L' for row in hot_keys)})"
    )


def add_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add a salt column that distributes hot key rows across all tasks and is 0 for other rows.

    The salt is a hash of the partition ID and the file row index, or the column values if there is no
    row index. It does not depend on randomness or arrival order, so exact duplicates are distributed
    too, and a retried task assigns every row the same salt.
    """
    if has_row_index(df):
        hash_columns = ["_metadata.row_index"]
    else:
        hash_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(_num_salts(df)))
    return df.withColumn(SALT_COLUMN, F.when(is_hot, salt).otherwise(0))


def replicate_hot_keys(df: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate hot key rows once per salt for the other side of a salted join. Other rows appear once."""
    salts = F.sequence(F.lit(0), F.when(is_hot, _num_salts(df) - 1).otherwise(0))
    return df.withColumn(SALT_COLUMN, F.explode(salts))


def _num_salts(df: DataFrame) -> int:
    # Salts are hash partitioned, so several per partition are needed to balance the load.
    return min(4 * shuffle_partitions(df.sparkSession), 4_096)


def _hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
