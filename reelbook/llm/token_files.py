"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own. A dictionary trained on the corpus's token id arrays improves
the compression ratio while still allowing each document to be decompressed independently::

    <path>/dictionary/     Parquet, one row: the dictionary
    <path>/blocks/         Parquet, in ascending doc_id order: concatenated frames with an offset index
    <path>/manifest.json   the dictionary's SHA-256, the token id dtype, and each partition's token offset

The manifest is written last, so a directory without one is incomplete and cannot be opened.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.files import Location
from reelbook.llm.arrays import (
    to_binary_array,
    iter_python_values,
    lengths_to_offsets,
    split_batch_by_bytes,
    iter_slices_by_size,
)
from reelbook.llm.documents import (
    DOCUMENT_KEY,
    broadcast_with_code,
    key_columns,
    deterministic_uniform,
    text_or_empty,
    to_valid_utf8_bytes,
)
from reelbook.llm.encoding import SLICE_BYTES, Encoder

DICTIONARY_BYTES = 110 << 10
# Dictionary training limits: the maximum number of documents, and of characters per document.
DICTIONARY_SAMPLES = 2_000
SAMPLE_CHARS = 8_000
BLOCK_BYTES = 256 << 10

_BLOCK_SCHEMA = "frames binary, index array<struct<doc_id: bigint, start: bigint, n_tokens: bigint, offset: bigint, size: bigint>>"
# Small row groups let a lookup by doc_id skip nearly all of a file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#frames": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    level: int = 3,
    dictionary_samples: int = DICTIONARY_SAMPLES,
) -> "TokenFiles":
    """Tokenize each text in full, append `end_id` and write the token ids to the new directory `path`.

    A null or empty text encodes to just `end_id`. Every row is written, including duplicates; null ids sort last
    and texts with the same id are ordered by hash. Other columns are not read. The dictionary is empty if
    there are too few documents to train on. Empty input produces files that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, local_encoder := Encoder(tokenizer))
    id_type = "<u2" if max(local_encoder.greatest_id, end_id) < 2**16 else "<u4"
    dictionary = _train_dictionary(
        docs, encoder, end_id, id_type, level, dictionary_samples
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.range(1, numPartitions=1).select(
        F.lit(dictionary).alias("dictionary")
    ).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, _loaded(dictionary), write_checksum=True, write_dict_id=False
        )
        token_offset = 0
        for rows in (
            rows
            for batch in batches
            for rows in split_batch_by_bytes(batch, "text", SLICE_BYTES)
        ):
            ids, offsets = encoder.value.encode(rows["text"], end_id)
            ids = ids.astype(id_type)
            frames = [
                compressor.compress(ids[start:end]) for start, end in pairwise(offsets)
            ]
            yield _build_blocks(rows["doc_id"], token_offset + offsets, frames)
            token_offset += len(ids)

    # The source partition id acts as a salt, so range partitioning can split even heavily duplicated rows.
    source_partition = F.spark_partition_id().alias("origin")
    text = to_valid_utf8_bytes(text_or_empty()).alias("text")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text, *key_columns(), source_partition
    )
    sorted_texts = (
        texts.repartitionByRange(*DOCUMENT_KEY, "origin")
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select("doc_id", "text")
    )
    blocks = sorted_texts.mapInArrow(compress, _BLOCK_SCHEMA)
    metadata_columns = {
        "part": F.spark_partition_id(),
        "first_id": F.array_min("index.doc_id"),
        "last_id": F.array_max("index.doc_id"),
        "dictionary_sha256": F.lit(digest),
    }
    blocks.withColumns(metadata_columns).write.options(**_PARQUET_OPTIONS).parquet(
        f"{path}/blocks"
    )
    manifest = {
        "dictionary_sha256": digest,
        "id_type": id_type,
        "part_starts": _compute_part_offsets(spark, path),
    }
    (Location(spark, path) / "manifest.json").create_text(json.dumps(manifest))
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for a directory completed by `write_token_files`. Raises ValueError on a dictionary checksum mismatch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.manifest = json.loads(
            (Location(spark, path) / "manifest.json").read_text()
        )
        self.dictionary = bytes(
            spark.read.schema("dictionary binary")
            .parquet(f"{path}/dictionary")
            .first()[0]
        )
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {path} is not the one that its ids were compressed with"
            )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

        If `doc_ids` is given, only blocks that may contain them are read, and only their frames are decompressed.
        """
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(_loaded(dictionary))
            for rows in (
                rows
                for batch in batches
                for rows in split_batch_by_bytes(batch, "frame", SLICE_BYTES)
            ):
                arrays = (
                    np.frombuffer(decompressor.decompress(frame), id_type)
                    for frame in iter_python_values(rows["frame"])
                )
                ids = pa.array(
                    [array.astype("<u4").tobytes() for array in arrays], pa.binary()
                )
                yield rows.drop_columns("frame").append_column("ids", ids)

        blocks = self.spark.read.parquet(f"{self.path}/blocks")
        index = F.col("index")
        if doc_ids is not None:
            min_id = min(doc_ids, default=0)
            max_id = max(doc_ids, default=0)
            blocks = blocks.filter(
                (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
            )
            index = F.filter(index, lambda entry: entry.doc_id.isin(list(doc_ids)))
        partition_offset = F.get(
            F.from_json(
                F.lit(json.dumps(self.manifest["part_starts"])), "array<bigint>"
            ),
            "part",
        )

        def extract_frames(block: Column) -> Column:
            return F.transform(
                index,
                lambda entry: F.struct(
                    entry.doc_id.alias("doc_id"),
                    (partition_offset + entry.start).alias("start"),
                    entry.n_tokens.alias("n_tokens"),
                    F.substring(
                        block, (entry.offset + 1).cast("int"), entry["size"].cast("int")
                    ).alias("frame"),
                ),
            )

        # Passing the block as a lambda argument copies it out of its row once instead of once per document.
        frames = blocks.select(
            F.inline(F.flatten(F.transform(F.array("frames"), extract_frames)))
        )
        return frames.mapInArrow(
            decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def _train_dictionary(
    docs: DataFrame,
    encoder: Broadcast,
    end_id: int,
    id_type: str,
    level: int,
    max_samples: int,
) -> bytes:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "ids": to_binary_array(ids.astype(id_type), offsets),
                }
            )

    truncated_text = to_valid_utf8_bytes(F.substring(text_or_empty(), 1, SAMPLE_CHARS))
    candidates = docs.filter(F.isnotnull("text")).select(
        deterministic_uniform(0).alias("draw"), truncated_text.alias("text")
    )
    sample = candidates.filter(F.col("draw") * docs.count() < max_samples).mapInArrow(
        serialise, "draw double, ids binary"
    )
    training_samples = [
        bytes(row.ids) for row in sample.orderBy("draw").take(max_samples)
    ]
    try:
        # Fixing the segment and d-mer sizes skips the trainer's parameter search.
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, training_samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _build_blocks(
    doc_ids: pa.Array, token_offsets: np.ndarray, frames: list[bytes]
) -> pa.RecordBatch:
    """Pack consecutive frames into blocks. `start` counts tokens in the partition; `offset` counts bytes in the block."""
    sizes = np.array([len(frame) for frame in frames])
    block_slices = list(iter_slices_by_size(sizes, BLOCK_BYTES))
    entries = {
        "doc_id": doc_ids,
        "start": token_offsets[:-1],
        "n_tokens": np.diff(token_offsets),
        "offset": np.concatenate(
            [
                lengths_to_offsets(sizes[block_slice])[:-1]
                for block_slice in block_slices
            ]
        ),
        "size": sizes,
    }
    index = pa.ListArray.from_arrays(
        [0, *(block_slice.stop for block_slice in block_slices)],
        pa.record_batch(entries).to_struct_array(),
    )
    return pa.record_batch(
        {
            "frames": [b"".join(frames[block_slice]) for block_slice in block_slices],
            "index": index,
        }
    )


def _compute_part_offsets(spark: SparkSession, path: str) -> list[int]:
    """Return the starting token offset of each partition. There is one partition per write task."""
    entries = spark.read.parquet(f"{path}/blocks").select(
        "part", F.explode("index.n_tokens").alias("n_tokens")
    )
    token_counts = dict(entries.groupBy("part").sum("n_tokens").collect())
    return list(
        accumulate(
            (
                token_counts.get(partition_id, 0)
                for partition_id in range(max(token_counts, default=0))
            ),
            initial=0,
        )
    )
