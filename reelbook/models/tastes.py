"""Score how well each taste group explains each customer's rental history.

Every rental contributes to every group's score, which is far too much data to shuffle. As in blocked matrix
factorisation, customers are partitioned into blocks and films into shards (the `shelf` column). Each block
sends its per-group film counts to the shards, receives the global counts for those films, and sums the
evidence locally. A film's counts are therefore shuffled once per block, compressed, instead of once per rental.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup

# Pickle this module by value so it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rentals plus evidence sums per block. Longer histories are split across blocks.
BLOCK_SIZE = 1_000_000

# Blocks process one shard at a time, so even a single block needs several shards to limit memory use.
_MIN_SHARDS = 16
_COUNT_DTYPE = np.dtype("<u4")


def build_basket_blocks(
    history: DataFrame, customers: DataFrame, num_blocks: int
) -> DataFrame:
    """Collect each customer's films into a `rented` array in one `block`, splitting long histories across blocks."""
    block_offset = F.pmod(F.hash("film_id"), F.ceil(F.col("films") / BLOCK_SIZE))
    block = F.pmod(
        F.pmod(F.xxhash64("customer_id"), F.lit(num_blocks)) + block_offset,
        F.lit(num_blocks),
    ).cast("int")
    rentals = lookup(history.dropna(subset="film_id"), customers)
    return rentals.groupBy("customer_id", block.alias("block")).agg(
        F.collect_list("film_id").alias("rented")
    )


def compute_group_evidence(
    baskets: DataFrame,
    num_blocks: int,
    group_sizes: Sequence[int],
    odds: float,
    top_k: int,
) -> DataFrame:
    """Return the `evidence` for each customer's `top_k` candidate groups, one row per `option`.

    `baskets` must also include the customer's `group` and number of `films`. `group_sizes` is the rental count
    per group, and `odds` is the odds that a film follows its group's taste. A basket with a partial history
    returns evidence for all candidates, to be summed with that of the customer's other baskets.
    """
    dtypes = dict(baskets.dtypes)
    counts_schema = f"block int, shelf int, film_ids {dtypes['rented']}, counts binary"
    evidence_schema = f"customer_id {dtypes['customer_id']}, films bigint, group int, option int, evidence bigint"
    num_shards = max(num_blocks, _MIN_SHARDS)
    num_groups = len(group_sizes)

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(num_blocks, key).groupBy(key)

    def score_block(block: pa.Table, audiences: pa.Table) -> pa.Table:
        return _select_top_groups(
            block,
            *_score_baskets(block, audiences, num_shards, np.array(group_sizes), odds),
            top_k,
        )

    block_counts = repartition_and_group("block", baskets).applyInArrow(
        lambda block: _count_audiences_by_shard(block, num_shards, num_groups),
        counts_schema,
    )
    totals = repartition_and_group("shelf", block_counts).applyInArrow(
        lambda shard: _totals(shard, num_groups), counts_schema
    )
    return (
        repartition_and_group("block", baskets)
        .cogroup(repartition_and_group("block", totals))
        .applyInArrow(score_block, evidence_schema)
    )


def _count_audiences_by_shard(
    baskets: pa.Table, num_shards: int, num_groups: int
) -> pa.Table:
    """Return one row per shard with the block's sorted film IDs and their customer counts by group."""
    basket_groups = baskets["group"].to_numpy()
    rentals_by_shard = _split_rentals_by_shard(baskets, num_shards)
    film_ids, counts = [], []
    for basket_idx, films in rentals_by_shard.values():
        unique_films, film_idx = np.unique(films, return_inverse=True)
        film_ids.append(unique_films)
        counts.append(
            _compress_counts(
                np.bincount(
                    film_idx * num_groups + basket_groups[basket_idx],
                    minlength=len(unique_films) * num_groups,
                )
            )
        )
    return pa.table(
        {
            "block": pa.repeat(baskets["block"][0], len(rentals_by_shard)),
            "shelf": pa.array(list(rentals_by_shard), pa.int32()),
            "film_ids": pa.array(film_ids, pa.list_(baskets["rented"].type.value_type)),
            "counts": counts,
        }
    )


def _totals(block_counts: pa.Table, num_groups: int) -> pa.Table:
    """Replace each block's counts in a shard with the totals across all blocks."""
    films = np.unique(pc.list_flatten(block_counts["film_ids"]).to_numpy())
    film_idx_by_block = [
        np.searchsorted(films, ids) for ids in block_counts["film_ids"].to_numpy()
    ]
    totals = np.zeros((len(films), num_groups), _COUNT_DTYPE)
    for film_idx, counts in zip(film_idx_by_block, block_counts["counts"]):
        totals[film_idx] += _decompress_counts(counts, len(film_idx), num_groups)
    return block_counts.drop_columns("counts").append_column(
        "counts",
        pa.array(
            [_compress_counts(totals[film_idx]) for film_idx in film_idx_by_block]
        ),
    )


def _score_baskets(
    baskets: pa.Table,
    audiences: pa.Table,
    num_shards: int,
    group_sizes: np.ndarray,
    odds: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two basket-by-group matrices: the evidence, and whether the group rented any of the basket's films."""
    basket_groups = baskets["group"].to_numpy()
    rentals_by_shard = _split_rentals_by_shard(baskets, num_shards)
    evidence = np.zeros((len(baskets), len(group_sizes)), np.int64)
    is_candidate = np.zeros(evidence.shape, bool)
    for shard_id, compressed in zip(
        audiences["shelf"].to_pylist(), audiences["counts"]
    ):
        rental_basket_idx, films = rentals_by_shard[shard_id]
        unique_films, film_idx = np.unique(films, return_inverse=True)
        counts = _decompress_counts(compressed, len(unique_films), len(group_sizes))[
            film_idx
        ]
        rental_idx, group_idx = np.nonzero(counts)
        basket_idx = rental_basket_idx[rental_idx]
        leave_one_out_counts = counts[rental_idx, group_idx] - (
            group_idx == basket_groups[basket_idx]
        )
        lift = (
            leave_one_out_counts
            / counts.sum(axis=1)[rental_idx]
            * group_sizes.sum()
            / group_sizes[group_idx]
        )
        flat_idx = basket_idx * len(group_sizes) + group_idx
        # Use fixed-point integers so the result is deterministic regardless of summation order.
        np.add.at(
            evidence.ravel(),
            flat_idx,
            np.floor(np.log1p(odds * lift) * 1e6).astype(np.int64),
        )
        is_candidate.ravel()[flat_idx] = True
    return evidence, is_candidate


def _select_top_groups(
    baskets: pa.Table, evidence: np.ndarray, is_candidate: np.ndarray, top_k: int
) -> pa.Table:
    """Keep the `top_k` candidates for complete histories and all for partial ones. Ties go to the higher group ID."""
    sort_order = np.argsort(np.where(is_candidate, evidence, -1), axis=1, kind="stable")
    is_selected = np.zeros(evidence.shape, bool)
    np.put_along_axis(is_selected, sort_order[:, -top_k:], True, axis=1)
    is_selected[
        pc.list_value_length(baskets["rented"]).to_numpy() < baskets["films"].to_numpy()
    ] = True
    basket_idx, group_idx = np.nonzero(is_selected & is_candidate)
    customers = baskets.select(["customer_id", "films", "group"]).take(basket_idx)
    return customers.append_column(
        "option", [group_idx.astype(np.int32)]
    ).append_column("evidence", [evidence[basket_idx, group_idx]])


def _split_rentals_by_shard(
    baskets: pa.Table, num_shards: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each non-empty shard to the basket row indices and film IDs of its rentals."""
    films = pc.list_flatten(baskets["rented"]).to_numpy()
    basket_idx = np.repeat(
        np.arange(len(baskets)), pc.list_value_length(baskets["rented"]).to_numpy()
    )
    shard_ids = pd.util.hash_array(films, categorize=False) % num_shards
    sort_order = np.argsort(shard_ids, kind="stable")
    unique_shards, offsets = np.unique(shard_ids[sort_order], return_index=True)
    return {
        int(shard_id): (basket_idx[idx], films[idx])
        for shard_id, idx in zip(unique_shards, np.split(sort_order, offsets[1:]))
    }


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(
        counts.astype(_COUNT_DTYPE, copy=False).tobytes(), "zstd", asbytes=True
    )


def _decompress_counts(
    compressed: pa.BinaryScalar, num_films: int, num_groups: int
) -> np.ndarray:
    raw = pa.decompress(
        compressed.as_buffer(), num_films * num_groups * _COUNT_DTYPE.itemsize, "zstd"
    )
    return np.frombuffer(raw, _COUNT_DTYPE).reshape(num_films, num_groups)
