"""Exact top-k co-occurrences per item, robust to skew in basket size and item frequency.

Instead of shuffling one row per pair, each item receives lists of its co-occurring items (partners).
The receiving task counts them and emits only the top pairs (the "stripes" pattern of Lin and Dyer, 2010).

* Each pair is listed and counted once, under its less popular item, and the count is then mirrored. If one
  shared basket can qualify, as with giant baskets, this would emit too many counts, so both directions are listed.
* Each list covers one tile of a basket, which bounds its length. Nearly all baskets fit in a single tile.
* Hot items are salted across tasks, and their partial counts are then summed.
* Giant baskets, the largest of those exceeding one tile, produce no lists. Each item has a bitmask of the
  giant baskets containing it, and the popcount of two ANDed masks gives the number two items share.

Exact counting is inherently quadratic: in basket size for the lists, and in the number of distinct
masks for giant baskets, although the latter costs only a few CPU instructions per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.ranking import top_rows
from reelbook.operators.sizing import reusable, shuffle_partitions
from reelbook.operators.skew import (
    SALT_COLUMN,
    hot_key_predicate,
    sample_keys,
    add_salt,
)
from reelbook.scratch import stage, stage_split

# Number of usable bits in a bigint mask.
MAX_GIANT_BASKETS = 63

# Batches with more partners than this are split to bound task memory.
_PARTNERS_PER_CHUNK = 1_000_000


def top_cooccurrences(
    basket_items: DataFrame,
    limit: int,
    min_shared: int,
    tile_size: int = 1_000,
    max_giants: int = MAX_GIANT_BASKETS,
) -> DataFrame:
    """Return each item's top `limit` partners that share at least `min_shared` baskets with it.

    `basket_items` must have two non-null bigint columns, basket and item, and no duplicates. The result has
    `item`, `position`, `partner` and `shared`, ranked by `shared` descending and then by `partner`.
    """
    basket_items = stage(basket_items.toDF("basket", "item"))
    # Items in fewer than `min_shared` baskets cannot be part of a qualifying pair.
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_shared)
    )
    # Any fixed item ordering gives the same counts, so approximate popularity is sufficient.
    basket_items = stage(
        lookup(
            basket_items,
            stage(
                frequent_items.select(
                    "item", F.floor(F.log2("count")).alias("popularity")
                )
            ),
        )
    )
    oversized_baskets = reusable(_find_oversized_baskets(basket_items, tile_size))
    largest_baskets = oversized_baskets.orderBy(F.desc("size"), "basket").take(
        min(max_giants, MAX_GIANT_BASKETS)
    )
    if giant_basket_ids := [row.basket for row in largest_baskets]:
        in_giant_basket = F.col("basket").isin(giant_basket_ids)
        masks = stage(
            basket_items.filter(in_giant_basket)
            .withColumn(
                "bit",
                (F.array_position(F.lit(giant_basket_ids), F.col("basket")) - 1).cast(
                    "int"
                ),
            )
            .groupBy("item")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        )
        regular_basket_items = reusable(
            lookup(basket_items.filter(~in_giant_basket), masks, how="left").fillna(
                0, ["mask"]
            )
        )
        pairs = (
            _candidate_pairs(
                regular_basket_items,
                oversized_baskets,
                limit,
                min_shared,
                tile_size,
                one_way=False,
            )
            .unionByName(_giant_basket_candidates(masks, limit, min_shared, tile_size))
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    else:
        pairs = _candidate_pairs(
            _with_empty_mask(basket_items),
            oversized_baskets,
            limit,
            min_shared,
            tile_size,
            one_way=min_shared > 1,
        )
    return _top_partners(pairs, limit).select("item", "position", "partner", "shared")


def _candidate_pairs(
    basket_items: DataFrame,
    oversized_baskets: DataFrame,
    limit: int,
    min_shared: int,
    tile_size: int,
    one_way: bool,
) -> DataFrame:
    """Return a superset of each item's top `limit` partners in these baskets. `shared` includes giant baskets."""
    is_hot = hot_key_predicate(sample_keys(basket_items), ["item"])
    partner_lists = _build_partner_lists(
        basket_items, oversized_baskets, tile_size, one_way
    )
    partner_lists = partner_lists.withColumn(
        "is_spread", F.lit(False) if is_hot is None else is_hot
    )
    sorted_lists = (
        add_salt(partner_lists, F.col("is_spread"))
        .repartition("item", SALT_COLUMN)
        .sortWithinPartitions("item")
    )
    # Only partial counts need another shuffle to be aggregated.
    partial_counts, complete_counts = stage_split(
        _count_pairs_per_batch(sorted_lists, limit, min_shared, one_way),
        F.col("is_partial"),
    )
    return (
        partial_counts.groupBy("item", "partner")
        .agg(F.sum("baskets").alias("baskets"), F.max("giants").alias("giants"))
        .unionByName(complete_counts.drop("is_partial"))
        .select("item", "partner", (F.col("baskets") + F.col("giants")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def _giant_basket_candidates(
    masks: DataFrame, limit: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return each item's top partners, counting only giant baskets.

    Items with the same mask have the same partners, and only those with the lowest IDs can rank in
    any top list. Each mask is therefore reduced to one representative (`leader`), which keeps
    `limit + 1` partners because an item may appear in its own list.
    """
    masks = masks.filter(F.bit_count("mask") >= min_shared)
    representatives = stage(masks.groupBy("mask").agg(F.min("item").alias("leader")))
    mask_members = stage(lookup(masks, representatives).select("leader", "item"))
    top_overlaps = _top_partners(
        _top_mask_overlaps(representatives, limit + 1, min_shared, tile_size), limit + 1
    )
    lowest_id_members = top_rows(mask_members, ["leader"], ["item"], limit + 1).select(
        "leader", F.col("item").alias("partner")
    )
    candidates = lookup(
        stage(top_overlaps.select("item", F.col("partner").alias("leader"), "shared")),
        lowest_id_members,
    )
    top_candidates = _top_partners(candidates, limit + 1).select(
        F.col("item").alias("leader"), "partner", "shared"
    )
    return (
        lookup(mask_members, reusable(top_candidates))
        .filter(F.col("item") != F.col("partner"))
        .drop("leader")
    )


def _top_mask_overlaps(
    representatives: DataFrame, limit: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return a superset of each representative's top `limit` partners by mask overlap, including self-pairs.

    Representatives are hashed into tiles. Each pair of tiles is compared as a matrix, keeping each row's top entries.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_tile, partner_tile in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            items, masks, partners, partner_masks = map(
                np.asarray,
                [*item_tile.values.flatten(), *partner_tile.values.flatten()],
            )
            overlaps = np.bitwise_count(masks[:, None] & partner_masks)
            # Partners are sorted within each tile, so a stable sort breaks ties by ID.
            top_idx = np.argsort(~overlaps, axis=1, kind="stable")[:, :limit]
            counts = (
                np.take_along_axis(overlaps, top_idx, axis=1).ravel().astype(np.int64)
            )
            top_pairs = {
                "item": np.repeat(items, top_idx.shape[1]),
                "partner": partners[top_idx].ravel(),
                "shared": counts,
            }
            yield pa.record_batch(top_pairs).filter(counts >= min_shared)

    num_tiles = representatives.count() // tile_size + 1
    tiles = stage(
        representatives.groupBy(
            F.pmod(F.xxhash64("leader"), F.lit(num_tiles)).alias("tile")
        ).agg(F.sort_array(F.collect_list(F.struct("leader", "mask"))).alias("met"))
    )
    replicated_tiles = tiles.select(
        F.col("met").alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("tile"),
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small but costly to compare.
    tile_pairs = replicated_tiles.repartition(
        shuffle_partitions(representatives.sparkSession), "tile"
    ).join(tiles, "tile")
    return tile_pairs.select("own", "met").mapInArrow(
        compare_tiles, "item bigint, partner bigint, shared bigint"
    )


def _build_partner_lists(
    basket_items: DataFrame, oversized_baskets: DataFrame, tile_size: int, one_way: bool
) -> DataFrame:
    """Return `item`, `mask`, `partners` and `partner_masks` for each basket item and each tile of its basket.

    With `one_way`, include only partners that precede the item, ordered by popularity descending and then by ID.
    `partner_masks` is populated only when the item's own mask is non-zero.
    """
    num_tiles = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    tile_pair_window = Window.partitionBy("basket", "low", "high").orderBy(
        F.desc("popularity"), "item"
    )
    partner_frame = tile_pair_window.rowsBetween(
        Window.unboundedPreceding, -1 if one_way else Window.unboundedFollowing
    )

    def collect_partner_values(column: str) -> Column:
        in_low_tile = F.col("tile") == F.col("low")
        low_values, high_values = (
            F.collect_list(F.when(in_tile, F.col(column))).over(partner_frame)
            for in_tile in (in_low_tile, ~in_low_tile)
        )
        return F.when(F.col("other") == F.col("low"), low_values).otherwise(high_values)

    return (
        lookup(basket_items, oversized_baskets, how="left")
        .withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        # An explicit partition count stops AQE from coalescing these partitions, which grow once the lists are built.
        .repartition(
            shuffle_partitions(basket_items.sparkSession), "basket", "low", "high"
        )
        .withColumns(
            {
                "partners": collect_partner_values("item"),
                "partner_masks": F.when(
                    F.col("mask") != 0, collect_partner_values("mask")
                ),
            }
        )
        .filter(F.size("partners") > 0)
        .select("item", "mask", "partners", "partner_masks")
    )


def _count_pairs_per_batch(
    partner_lists: DataFrame, limit: int, min_shared: int, one_way: bool
) -> DataFrame:
    """Count pairs per Arrow batch, mirroring them if `one_way`. `partner_lists` must be sorted by item.

    If all of an item's lists are in one batch, a pair is kept only if it ranks in the top `limit` for either item.
    For items that are salted or may span a batch boundary, all partial counts are emitted for later aggregation.
    """

    def count_pairs(batch: pa.RecordBatch) -> pa.Table:
        row_idx = batch["partners"].value_parent_indices().to_numpy()
        items = batch["item"].to_numpy()
        masks = batch["mask"].to_numpy()[row_idx]
        masks[masks != 0] &= batch["partner_masks"].flatten().to_numpy()
        is_partial = (
            np.asarray(batch["is_spread"]) | (items == items[0]) | (items == items[-1])
        )
        pairs = {
            "item": items[row_idx],
            "partner": batch["partners"].flatten().to_numpy(),
            "giants": np.bitwise_count(masks).astype(np.int8),
            "is_partial": is_partial[row_idx],
        }
        non_self_pairs = pa.table(pairs).filter(pairs["item"] != pairs["partner"])
        counts = non_self_pairs.group_by(list(pairs), use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns({"count_all": "baskets"})

    def prune_pairs(counts: pa.Table) -> pa.Table:
        is_partial, items, partners = (
            counts[name].to_numpy() for name in ("is_partial", "item", "partner")
        )
        shared_counts = counts["baskets"].to_numpy() + counts["giants"].to_numpy()
        ranked_idx = np.flatnonzero(~is_partial & (shared_counts >= min_shared))
        ranked_idx = ranked_idx[
            np.lexsort(
                (partners[ranked_idx], -shared_counts[ranked_idx], items[ranked_idx])
            )
        ]
        ranks = np.arange(len(ranked_idx)) - np.searchsorted(
            items[ranked_idx], items[ranked_idx]
        )
        selected_idx = np.concatenate(
            [ranked_idx[ranks < limit], np.flatnonzero(is_partial)]
        )
        return counts.select(
            ["item", "partner", "baskets", "giants", "is_partial"]
        ).take(selected_idx)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_chunks = 1 + len(batch["partners"].values) // _PARTNERS_PER_CHUNK
            for chunk in pa.table(batch).to_batches(1 + len(batch) // num_chunks):
                counts = count_pairs(chunk)
                yield from prune_pairs(counts).to_batches()
                if one_way:
                    yield from prune_pairs(
                        counts.rename_columns({"item": "partner", "partner": "item"})
                    ).to_batches()

    # Spark converts empty arrays to Arrow much faster than long runs of null arrays.
    partner_lists = partner_lists.withColumn(
        "partner_masks", F.coalesce("partner_masks", F.array())
    )
    return partner_lists.mapInArrow(
        process_partition,
        "item bigint, partner bigint, baskets bigint, giants tinyint, is_partial boolean",
    )


def _find_oversized_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )


def _with_empty_mask(basket_items: DataFrame) -> DataFrame:
    return basket_items.withColumn("mask", F.lit(0).cast("tinyint"))


def _top_partners(pairs: DataFrame, limit: int) -> DataFrame:
    return top_rows(pairs, ["item"], [F.desc("shared"), "partner"], limit)
