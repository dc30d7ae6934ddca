"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct shingle hashes of a text, as an ascending `array<bigint>`. This is
a uniform sample of its shingles. All sketches use the same hash function, so they can be merged and
compared (Broder, "On the resemblance and containment of documents", 1997). With fewer than k shingles,
all estimates are exact. Sketches that are used together must share `k` and `words`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import iter_python_values, find_run_starts
from reelbook.llm.documents import to_utf8_bytes
from reelbook.llm.shingles import iter_shingle_hashes
from reelbook.operators.ranking import top_rows

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Hashes are truncated to 63 bits so that signed and unsigned sort orders match.
_HASH_RANGE = 2**63


def sketch(
    column: str = "text", k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of each text. Null, empty and blank texts produce an empty sketch.

    Long texts are processed in chunks and merged incrementally to keep memory usage bounded.
    """

    def compute_sketch(text: bytes) -> np.ndarray:
        smallest_hashes = np.empty(0, np.int64)
        for hashes in iter_shingle_hashes(text, words):
            merged = np.sort(
                np.concatenate([smallest_hashes, (hashes >> 1).view(np.int64)])
            )
            smallest_hashes = merged[find_run_starts(merged)[:k]]
        return smallest_hashes

    @F.arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_sketch(text) for text in iter_python_values(texts)],
            pa.list_(pa.int64()),
        )

    return bottom_k(to_utf8_bytes(column))


def sketch_union(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Return one merged sketch per group, such as the pages of a book or all the documents of a source.

    Each task emits at most k hashes per group, so groups can be arbitrarily large. A null key forms its
    own group, and null sketches are treated as empty.
    """
    hashes = df.select(
        F.struct(*group_columns).alias("group"), F.explode_outer(column).alias("hash")
    ).distinct()
    smallest_hashes = top_rows(hashes, ["group"], [F.asc_nulls_last("hash")], k)
    sketches = smallest_hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return sketches.select("group.*", F.col("hashes").alias(column))


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1/sqrt(k)."""
    sampling_fraction = (F.try_element_at(hashes, F.lit(k)).cast("double") + 1) / float(
        _HASH_RANGE
    )
    return F.coalesce((k - 1) / sampling_fraction, F.size(hashes).cast("double"))


def estimate_jaccard_similarity(
    left: Column, right: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both texts are empty."""
    intersection_size = _intersection_size(left, right)
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`. Returns 1 if `query` is empty.

    Returns null if `reference` is so much larger that no hash of `query` falls within its sketch's range.
    """
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(
            _intersection_size(query, reference),
            _count_comparable_hashes(query, reference, k),
        )
    )


def compare_texts(
    df: DataFrame,
    text_column: str,
    other_columns: Sequence[str],
    k: int = SKETCH_SIZE,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Sketch the given text columns and compare `text_column` with each of `other_columns`.

    Adds `<column>_sketch` for each of them and `distinct_shingles` for `text_column`. For each other column,
    adds `<column>_resemblance` (Jaccard similarity) and `<column>_containment` (of `text_column` in that
    column). Rows are processed independently, so duplicate rows get the same result and empty input returns
    an empty result. Null texts are treated as empty.
    """
    text_sketch = F.col(f"{text_column}_sketch")
    metrics = {}
    for other in other_columns:
        metrics[f"{other}_resemblance"] = estimate_jaccard_similarity(
            text_sketch, F.col(f"{other}_sketch"), k
        )
        metrics[f"{other}_containment"] = estimate_containment(
            text_sketch, F.col(f"{other}_sketch"), k
        )
    with_sketches = df.withColumns(
        {
            f"{column}_sketch": sketch(column, k, words)
            for column in (text_column, *other_columns)
        }
    )
    return with_sketches.withColumns(
        metrics | {"distinct_shingles": distinct_shingles(text_sketch, k)}
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes at or below the kth hash of `other`, or all of them if `other` has fewer than k."""
    threshold = F.coalesce(F.try_element_at(other, F.lit(k)), F.lit(_HASH_RANGE - 1))
    return F.size(F.filter(hashes, lambda value: value <= threshold))
