"""Skew-aware joins from a large table along a chain of foreign keys.

The join key is the single column that each parent table shares with the result so far. Parents must
have at most a few rows per key. Broadcast decisions are left to Spark's size estimates. For shuffle
joins, `roll_up` removes hot keys by pre-aggregating, while `lookup`, which must preserve every row,
salts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.operators.sizing import fits_broadcast, is_small
from reelbook.operators.skew import (
    SALT_COLUMN,
    hot_key_predicate,
    sample_keys,
    replicate_hot_keys,
    add_salt,
)
from reelbook.scratch import scratch_scope, stage


def lookup(df: DataFrame, *parents: DataFrame, how: str = "inner") -> DataFrame:
    """Join each parent to `df` in order. `how` is 'inner', or 'left' to keep unmatched rows."""
    large_joins = _find_large_shuffle_joins(df, parents)
    if how == "inner" and 0 in large_joins and fits_broadcast(df):
        return lookup(
            _join_small_input(df, parents[0], measure=len(large_joins) > 1),
            *parents[1:],
        )
    hot_predicates = _find_hot_keys_by_join(df, parents, large_joins, how)
    for join_idx, parent in enumerate(parents):
        join_key = _infer_join_key(df, parent)
        if join_idx in hot_predicates:
            df = (
                add_salt(df, hot_predicates[join_idx])
                .join(
                    replicate_hot_keys(parent, hot_predicates[join_idx]),
                    [join_key, SALT_COLUMN],
                    how,
                )
                .drop(SALT_COLUMN)
            )
        else:
            df = df.join(parent, join_key, how)
    return df


def roll_up(
    df: DataFrame, *parents: DataFrame, by: Sequence[str], add: Sequence[str]
) -> DataFrame:
    """Sum the `add` columns grouped by the last parent's `by` columns, dropping null or unmatched join keys.

    Rows are pre-aggregated by join key before each large shuffle join, so the join reuses that
    partitioning and has no hot keys.
    """
    large_joins = _find_large_shuffle_joins(df, parents)
    if 0 in large_joins and fits_broadcast(df):
        return roll_up(
            _join_small_input(df, parents[0], measure=len(large_joins) > 1),
            *parents[1:],
            by=by,
            add=add,
        )
    for join_idx, parent in enumerate(parents):
        join_key = _infer_join_key(df, parent)
        df = (
            df.groupBy(join_key).agg(*sum_columns(*add))
            if join_idx in large_joins
            else df
        ).join(parent, join_key)
    return df.groupBy(*by).agg(*sum_columns(*add))


def prune_to_key_range(parent: DataFrame, df: DataFrame) -> DataFrame:
    """Filter a large parent to the join key range of `df`, including null keys if `df` has any.

    The predicate is pushed down to the scan. When IDs increase over time, a batch of recent rows
    reads and shuffles only the parent's recent files.
    """
    if is_small(parent):
        return parent
    join_key = F.col(_infer_join_key(df, parent))
    min_key, max_key, null_count = df.agg(
        F.min(join_key), F.max(join_key), F.count_if(join_key.isNull())
    ).first()
    return parent.filter(
        join_key.between(min_key, max_key) | join_key.isNull()
        if null_count
        else join_key.between(min_key, max_key)
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of `keys` on all of its columns, using null-safe equality.

    Neither side may have hot keys, so deduplicate `keys` if it could contain many duplicates.
    """
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in `keys`, the complement of `semi_join`."""
    if not is_small(keys) and fits_broadcast(df):
        # An anti join cannot broadcast its left side, so first filter `keys` to those in the small input.
        keys = semi_join(keys, df.select(*keys.columns))
    return _filter_by_keys(df, keys, "left_anti")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_other_{name}" for name in keys.columns))
    return df.join(
        renamed_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns],
        how,
    )


def _find_large_shuffle_joins(df: DataFrame, parents: Sequence[DataFrame]) -> list[int]:
    """Return the indices of joins at risk of skew: those that need a shuffle and have a large side."""
    is_skew_safe = is_small if is_small(df) else fits_broadcast
    return [
        join_idx for join_idx, parent in enumerate(parents) if not is_skew_safe(parent)
    ]


def _join_small_input(df: DataFrame, parent: DataFrame, measure: bool) -> DataFrame:
    """Join a broadcastable input, such as a micro-batch, to a large parent without shuffling the parent.

    Spark cannot infer that the result is also small. With `measure`, it is staged to expose its actual
    size, so the next large join can avoid a shuffle too if the result fits the broadcast threshold.
    """
    joined = df.join(parent, _infer_join_key(df, parent))
    return stage(joined) if measure else joined


def _find_hot_keys_by_join(
    df: DataFrame, parents: Sequence[DataFrame], join_indices: Sequence[int], how: str
) -> dict[int, Column]:
    """Run a small sample through the joins and return a hot key predicate for each skewed join in `join_indices`.

    A key can be hot even if no upstream key is, such as a film with many copies. Staging the sample after
    each join tells Spark that it is small, so the parents are scanned but not shuffled.
    """
    hot_predicates = {}
    if not join_indices:
        return hot_predicates
    parents = parents[: join_indices[-1] + 1]
    sample = sample_keys(df.select(*_join_keys(parents, df)))
    with scratch_scope():
        for join_idx, parent in enumerate(parents):
            join_key, remaining_parents = (
                _infer_join_key(sample, parent),
                parents[join_idx + 1 :],
            )
            if remaining_parents:
                sample = stage(sample)
            if (
                join_idx in join_indices
                and (is_hot := hot_key_predicate(sample, [join_key])) is not None
            ):
                hot_predicates[join_idx] = is_hot
            if _join_keys(remaining_parents, parent):
                sample = sample.join(
                    (
                        parent
                        if how == "inner"
                        else parent.join(sample, join_key, "left_semi")
                    ),
                    join_key,
                    how,
                )
            sample = sample.select(*_join_keys(remaining_parents, sample))
    return hot_predicates


def _join_keys(parents: Sequence[DataFrame], df: DataFrame) -> list[str]:
    """Return the columns of `df` that are join keys for any of the parents."""
    return [
        name for name in df.columns if any(name in parent.columns for parent in parents)
    ]


def _infer_join_key(df: DataFrame, parent: DataFrame) -> str:
    left_dtypes = dict(df.dtypes)
    right_dtypes = dict(parent.dtypes)
    shared_cols = sorted(left_dtypes.keys() & right_dtypes.keys())
    if (
        len(shared_cols) != 1
        or left_dtypes[shared_cols[0]] != right_dtypes[shared_cols[0]]
    ):
        raise ValueError(
            f"Expected one shared column of one type, but {left_dtypes} and {right_dtypes} share {shared_cols}"
        )
    return shared_cols[0]
