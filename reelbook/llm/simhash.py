"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Exact duplicates share a fingerprint and are searched once. Fingerprints within Hamming distance r match
in at least two of r + 2 blocks, so each is assigned to one bucket per block pair and compared only within
those buckets. Each bucket is indexed by a BK-tree, and a shard stores the trees of many buckets in one
row. Batches of probes are joined to their shard's trees, using a broadcast join if the trees' stored size
is within the broadcast threshold and a shuffle join otherwise.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import iter_python_values
from reelbook.llm.bk_trees import BKForest, build_forest, search
from reelbook.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    stage_and_release_shuffles,
    unnest_document,
    to_utf8_bytes,
    nest_document,
)
from reelbook.llm.shingles import iter_shingle_hashes
from reelbook.operators.components import connected_components
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import top_rows
from reelbook.operators.sizing import fits_broadcast

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 10_000

_PAIRS_PER_BATCH = 100_000


def simhash(column: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """Return a bigint SimHash with the bits set in over half of the shingle hashes, or 0 for text without words."""

    def compute_fingerprint(text: bytes) -> bytes:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in iter_shingle_hashes(text, words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, iter_python_values(texts))), np.int64
            )
        )

    return fingerprints(to_utf8_bytes(column))


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    `component_id` is null only if every id in the group is null. Other columns are not read, and empty
    input returns an empty result.
    """
    members = _assign_duplicate_groups(docs, words, max_distance, shard_size)
    component_ids = stage_and_release_shuffles(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(members, component_ids).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`: the one with the smallest id."""
    members = _assign_duplicate_groups(docs, words, max_distance, shard_size)
    canonical_keys = stage_and_release_shuffles(
        members.groupBy("group")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("keeper"))
        .select("keeper.*")
    )
    # Rows with the same document key may still differ in their other columns.
    tie_breaker = F.to_json(F.col("document").dropFields("text"))
    distinct_docs = top_rows(
        nest_document(docs, *key_columns()), DOCUMENT_KEY, [tie_breaker], 1
    )
    return unnest_document(
        distinct_docs.join(canonical_keys, DOCUMENT_KEY, "left_semi")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all pairs (`low` < `high`) of distinct `fingerprint` values within `max_distance`. Pairs may repeat."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        forest = build_forest(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        arrays = {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in forest._asdict().items()
        }
        return pa.table(
            {"shard": shard["shard"][:1], "part": shard["part"][:1], **arrays}
        )

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_buffer, match_count = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, values, *forest_arrays = (
                    cell.values.to_numpy() for cell in row
                )
                for probes, matches in search(
                    BKForest(*forest_arrays), buckets, values, max_distance
                ):
                    pair_buffer.append(
                        np.sort([probes, matches], axis=0)[:, probes != matches]
                    )
                    match_count += len(probes)
                    if match_count >= _PAIRS_PER_BATCH:
                        yield pa.record_batch(
                            list(np.hstack(pair_buffer)), ["low", "high"]
                        )
                        pair_buffer, match_count = [], 0
        if pair_buffer:
            yield pa.record_batch(list(np.hstack(pair_buffer)), ["low", "high"])

    schema = ", ".join(
        [
            "shard bigint, part bigint",
            *(f"{name} array<bigint>" for name in BKForest._fields),
        ]
    )
    shards = _shard_fingerprints(fingerprints, max_distance, shard_size).groupBy(
        "shard", "part"
    )
    trees = stage_and_release_shuffles(shards.applyInArrow(build_shard_index, schema))
    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
        F.col("buckets").alias("probe_buckets"),
        F.col("values").alias("probe_values"),
    )
    probes_with_trees = probes.join(
        F.broadcast(trees) if fits_broadcast(trees) else trees, ["shard", "part"]
    )
    return probes_with_trees.select(
        "probe_buckets", "probe_values", *BKForest._fields
    ).mapInArrow(probe_trees, "low bigint, high bigint")


def _assign_duplicate_groups(
    docs: DataFrame, words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and `group`, the smallest fingerprint in its connected component."""
    fingerprint = simhash(words=words).alias("fingerprint")
    doc_fingerprints = stage_and_release_shuffles(
        docs.select(*key_columns(), F.col("doc_id").cast("bigint"), fingerprint)
    )
    roots = connected_components(
        find_near_duplicate_pairs(doc_fingerprints, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    return stage_and_release_shuffles(
        lookup(doc_fingerprints, roots, how="left")
        .withColumn("group", F.coalesce("root", "fingerprint"))
        .drop("root")
    )


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and non-singleton `bucket`, with its assigned `shard` and `part`.

    A bucket too large for one tree gets its own shard and is split into parts, each probed by itself and
    all later parts. This limits each task to roughly `shard_size` values without missing any pair.
    """
    masks = _block_pair_masks(max_distance)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    distinct_fingerprints = stage_and_release_shuffles(
        fingerprints.select("fingerprint").distinct()
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets = stage_and_release_shuffles(
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    num_shards = (
        candidate_buckets.agg(F.sum("size")).first()[0] or 0
    ) // shard_size + 1
    num_parts = F.ceil(F.col("size") / shard_size)
    shard = F.when(num_parts > 1, F.col("bucket")).otherwise(
        F.pmod("bucket", F.lit(num_shards))
    )
    part = F.pmod(F.xxhash64("fingerprint"), num_parts)
    return lookup(bucketed, candidate_buckets).select(
        "fingerprint", "bucket", shard.alias("shard"), part.alias("part")
    )


def _block_pair_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of blocks. Block b of n contains every nth bit starting at bit b."""
    num_blocks = max_distance + 2
    masks = (
        sum(1 << bit for bit in range(64) if bit % num_blocks in pair)
        for pair in combinations(range(num_blocks), 2)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]
