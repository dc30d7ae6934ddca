"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first by
greedy matching. Smaller pieces are then placed using best-fit decreasing. Pieces are hash-partitioned
into shards that are packed independently. All shards have the same length distribution, so each wastes
little more than its last sequence.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batch_by_bytes,
)
from reelbook.llm.documents import (
    broadcast_with_code,
    stage_and_release_shuffles,
    text_or_empty,
    unnest_document,
    to_valid_utf8_bytes,
    nest_document,
)
from reelbook.llm.encoding import SLICE_BYTES, Encoder

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 50_000

# sequence_id = shard * _IDS_PER_SHARD + the sequence's index within the shard.
_IDS_PER_SHARD = 2**32


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens. Only the first piece may be shorter.

    Returns one row per piece: `doc_id`, the `piece` index, its `start` offset in the document, its `length`,
    and the token `ids` as little-endian uint32. Null or empty text encodes to just `end_id`. Duplicate rows,
    such as copies in a mix, each produce their own pieces. Null ids pass through and other columns are not read.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in split_batch_by_bytes(batch, "text", SLICE_BYTES)
        ):
            token_ids, offsets = encoder.value.encode(batch_slice["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch_slice)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                np.diff(offsets)[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False),
                        lengths_to_offsets(ends - starts),
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        to_valid_utf8_bytes(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` based only on its `length`, packing contiguously from 0.

    All other columns are shuffled with the row, so drop `ids` first if only the layout is needed. Empty
    input returns an empty result. A length that is null or exceeds the capacity cannot be packed and raises an error.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same layout regardless of input order.
        shard = shard.sort_by("row")
        bin_ids, offsets = pack_into_bins(shard["length"].to_pylist(), capacity)
        sequence_ids = shard["shard"].to_numpy() * _IDS_PER_SHARD + np.array(
            bin_ids, np.int64
        )
        return pa.table(
            {
                "document": shard["document"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    staged_pieces = stage_and_release_shuffles(
        nest_document(pieces, F.col("length").cast("bigint"))
    )
    # Hash each row's position in the staged files so that identical pieces are also distributed evenly.
    row_hash = F.xxhash64(
        F.regexp_extract("_metadata.file_name", r"\d+", 0), "_metadata.row_index"
    )
    num_shards = max(1, -(-staged_pieces.count() // pieces_per_shard))
    sharded_pieces = staged_pieces.withColumns(
        {"row": row_hash, "shard": F.pmod(row_hash, F.lit(num_shards))}
    )
    schema = (
        staged_pieces.select("document")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_pieces = sharded_pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return unnest_document(
        packed_pieces, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's token `ids` as little-endian uint32, with the `doc_ids` and `offsets` of its pieces.

    The offsets are needed to build attention masks. Group size is bounded by the sequence capacity.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_into_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin id and offset within that bin. Items of equal length are placed in input order."""
    if not all(length is not None and 0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must lie between 0 and {capacity}")
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    sorted_items = sorted(reversed(range(len(lengths))), key=lengths.__getitem__)
    first_large_index = bisect_right(
        sorted_items, capacity // 3, key=lengths.__getitem__
    )
    large_items = _SizeIndex()
    bins_by_free_space = _SizeIndex()
    for item in sorted_items[first_large_index:]:
        large_items.add(lengths[item], item)
    while (item := large_items.pop_at_most(capacity)) is not None:
        bin_id = len(bin_loads)
        assign_to_bin(item, bin_id)
        if (
            paired_item := large_items.pop_at_most(capacity - bin_loads[bin_id])
        ) is not None:
            assign_to_bin(paired_item, bin_id)
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    for item in reversed(sorted_items[:first_large_index]):
        bin_id = bins_by_free_space.pop_at_least(lengths[item])
        bin_id = len(bin_loads) if bin_id is None else bin_id
        assign_to_bin(item, bin_id)
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    return bin_ids, offsets


class _SizeIndex:
    """A sorted multimap from size to integer values, supporting removal by nearest size."""

    def __init__(self):
        self._sizes: list[int] = []
        self._filed: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, value: int) -> None:
        if not self._filed[size]:
            insort(self._sizes, size)
        self._filed[size].append(value)

    def pop_at_most(self, size: int) -> int | None:
        return self._pop(bisect_right(self._sizes, size) - 1)

    def pop_at_least(self, size: int) -> int | None:
        return self._pop(bisect_left(self._sizes, size))

    def _pop(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        values = self._filed[self._sizes[index]]
        if len(values) == 1:
            del self._sizes[index]
        return values.pop()
