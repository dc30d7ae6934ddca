"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned by content: all windows with
the same anchor (see `anchors`) go to one task, which sorts them by bucket-pointer refinement. A first pass
over the anchors alone filters out excerpts with a unique anchor, so only candidate duplicate text is
shuffled. Hashes are used only for partitioning; equality is always checked on the bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.anchors import Excerpts, split_into_excerpts
from reelbook.llm.arrays import (
    iter_python_values,
    to_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
    split_batch_by_bytes,
    iter_slices_by_size,
)
from reelbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    key_columns,
    stage_and_release_shuffles,
    unnest_document,
    to_utf8_bytes,
    nest_document,
)
from reelbook.llm.suffix_array import sort_suffixes

WINDOW_BYTES = 100
# Approximate number of distinct excerpts at which an anchor is hot. Estimated from a sample; does not affect results.
HOT_ANCHOR_THRESHOLD = 2_000
# Caps the broadcast list of hot anchors at 8 MB. Any other anchor has less than a millionth of the excerpts.
MAX_HOT_ANCHORS = 1_000_000

_EXPECTED_SAMPLE_HITS = 20
_SLICE_BYTES = 4 << 20
_SORT_BATCH_BYTES = 1 << 17
_POSITION_SENTINEL = np.iinfo(np.int64).max
_EXCERPT_LOCATION_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, anchor bigint, recurs boolean"
)
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    crowded_from: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `spans` (maximal `start` to `end` byte ranges that duplicate earlier text) and `kept` (the remaining bytes).

    A byte is removed if it is in a substring of `window` UTF-8 bytes that also starts in an earlier document or
    earlier in the same one, including overlaps. Substrings never cross documents and are matched against the
    original input. A span can end mid-character, so `kept` is binary.

    Null and empty texts produce an empty `kept`. Duplicate rows count as one document and get the same result,
    null ids sort last, and different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("A window must have at least two bytes")

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(_remove_spans, iter_python_values(texts), iter_python_values(spans))
            ),
            pa.binary(),
        )

    texts = docs.select(*key_columns(), to_utf8_bytes().alias("text"))
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, window, crowded_from)
    )
    singletons = stage_and_release_shuffles(
        _find_singleton_excerpts(texts, window, hot_anchors)
    )
    excerpts = _find_candidate_excerpts(
        texts.join(singletons, DOCUMENT_KEY, "left"), window, hot_anchors
    )
    spans = stage_and_release_shuffles(
        _merge_spans(_find_duplicate_spans(excerpts, window))
    )

    docs_with_spans = (
        nest_document(docs, *key_columns())
        .join(spans, DOCUMENT_KEY, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )
    return unnest_document(
        docs_with_spans,
        {
            "spans": F.col("spans"),
            "kept": remove_spans_udf(to_utf8_bytes("document.text"), "spans"),
        },
    )


def _find_hot_anchors(texts: DataFrame, window: int, crowded_from: int) -> np.ndarray:
    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, excerpts in _iter_excerpt_batches(
            batches, window, np.empty(0, np.int64)
        ):
            yield pa.record_batch(
                {
                    "anchor": excerpts.anchor,
                    "bytes": _extract_excerpt_bytes(rows["text"], excerpts, window),
                }
            )

    sample = texts.filter(
        F.pmod("version", F.lit(crowded_from)) < _EXPECTED_SAMPLE_HITS
    )
    excerpts = sample.mapInArrow(extract_excerpts, "anchor bigint, bytes binary")
    anchor_counts = excerpts.groupBy("anchor").agg(
        F.count_distinct(F.hash("bytes")).alias("size")
    )
    hot_anchors = anchor_counts.filter(
        F.col("size") >= min(_EXPECTED_SAMPLE_HITS, crowded_from)
    )
    return np.sort(
        hot_anchors.orderBy(F.desc("size"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _find_singleton_excerpts(
    texts: DataFrame, window: int, hot_anchors: Broadcast
) -> DataFrame:
    """Return, per document, the start offsets of excerpts whose anchor occurs only once in the corpus."""

    def extract_locations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, excerpts in _iter_excerpt_batches(batches, window, hot_anchors.value):
            yield _build_location_batch(rows, excerpts)

    occurrences = F.sum(F.col("recurs").cast("int") + 1).alias("times")
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
    singletons = (
        texts.mapInArrow(extract_locations, _EXCERPT_LOCATION_SCHEMA)
        .groupBy("anchor")
        .agg(occurrences, *location_aggs)
        .filter(F.col("times") == 1)
    )
    return singletons.groupBy(*DOCUMENT_KEY).agg(F.collect_list("start").alias("lone"))


def _find_candidate_excerpts(
    texts: DataFrame, window: int, hot_anchors: Broadcast
) -> DataFrame:
    """Return non-singleton excerpts, deduplicated map-side so that only the earliest occurrence carries its bytes.

    Later occurrences are full duplicates. They are partitioned by document to avoid skew on a single anchor.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_originals = []
        for rows, excerpts in _iter_excerpt_batches(batches, window, hot_anchors.value):
            singleton_positions = (
                rows["lone"].value_parent_indices().to_numpy() << 32
            ) + rows["lone"].flatten().to_numpy()
            excerpts = excerpts.take(
                ~np.isin(
                    (excerpts.row << 32) + excerpts.start,
                    singleton_positions,
                    assume_unique=True,
                )
            )
            candidates = (
                _build_location_batch(rows, excerpts)
                .append_column(
                    "end",
                    pa.array(
                        excerpts.start + excerpts.windows + window - 1, pa.int32()
                    ),
                )
                .append_column(
                    "bytes", _extract_excerpt_bytes(rows["text"], excerpts, window)
                )
            )
            combined = pa.concat_batches([*cached_originals, candidates])
            first_indices, is_duplicate = _find_first_occurrences(combined)
            is_new = np.arange(len(combined)) >= len(combined) - len(candidates)
            yield combined.filter(is_new & (first_indices == np.arange(len(combined))))
            duplicates = combined.filter(is_new & is_duplicate)
            overrides = {
                "anchor": duplicates["version"],
                "bytes": pa.nulls(len(duplicates), pa.binary()),
            }
            yield pa.record_batch(
                dict(zip(duplicates.column_names, duplicates.columns)) | overrides
            )
            cached_originals = [combined.take(np.unique(first_indices[is_duplicate]))]

    return texts.mapInArrow(
        extract_candidates, f"{_EXCERPT_LOCATION_SCHEMA}, end int, bytes binary"
    )


def _find_duplicate_spans(excerpts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null()).select(_SPAN_COLUMNS)
            rows = pa.concat_batches([*carryover, batch.drop_null()])
            first_indices, is_duplicate = _find_first_occurrences(rows)
            yield rows.filter(is_duplicate).select(_SPAN_COLUMNS)
            rows = rows.filter(first_indices == np.arange(len(rows)))
            # The last anchor group may continue in the next batch.
            last_group_start = find_run_starts(rows["anchor"].to_numpy()).max(initial=0)
            yield from _find_duplicates_by_anchor(rows[:last_group_start], window)
            carryover = [rows[last_group_start:]]
        for rows in carryover:
            yield from _find_duplicates_by_anchor(rows, window)

    by_anchor = excerpts.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        find_spans, f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
    )


def _find_duplicates_by_anchor(
    excerpts: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort distinct excerpts in batches of whole anchor groups, skipping groups with nothing to compare."""
    group_sizes = np.diff(
        find_run_starts(excerpts["anchor"].to_numpy()), append=len(excerpts)
    )
    excerpts = excerpts.filter(
        np.repeat(group_sizes > 1, group_sizes)
        | excerpts["recurs"].to_numpy(zero_copy_only=False)
    )
    group_offsets = np.append(
        find_run_starts(excerpts["anchor"].to_numpy()), len(excerpts)
    )
    for group_slice in iter_slices_by_size(
        np.diff(to_bytes_and_offsets(excerpts["bytes"])[1][group_offsets]),
        _SORT_BATCH_BYTES,
    ):
        yield _find_duplicate_windows(
            excerpts[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ],
            window,
        )


def _find_duplicate_windows(excerpts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return spans of consecutive windows that are not the earliest occurrence in their suffix array bucket."""
    data, offsets = to_bytes_and_offsets(excerpts["bytes"])
    suffixes, pointers = sort_suffixes(data, window)
    window_counts = np.diff(offsets) - window + 1
    # A suffix whose window extends past its excerpt has no valid corpus position.
    positions = np.full(len(data), _POSITION_SENTINEL)
    positions[concat_ranges(offsets[:-1], window_counts)] = concat_ranges(
        _compute_excerpt_positions(excerpts), window_counts
    )
    bucket_starts = find_run_starts(pointers[suffixes])
    min_positions = np.empty(len(data), np.int64)
    min_positions[bucket_starts] = np.minimum.reduceat(
        positions[suffixes], bucket_starts
    )
    is_duplicate = (positions > min_positions[pointers]) & (
        positions != _POSITION_SENTINEL
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    span_starts = (
        excerpts["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
    )
    spans = (
        excerpts.select(DOCUMENT_KEY)
        .take(row_indices)
        .append_column("start", pa.array(span_starts, pa.int32()))
    )
    return spans.append_column(
        "end", pa.array(span_starts + run_ends - run_starts + window - 1, pa.int32())
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document. Document length bounds the array size."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    runs = gaps.withColumn(
        "run",
        F.count_if("after_gap").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    merged = runs.groupBy(*DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _iter_excerpt_batches(
    batches: Iterator[pa.RecordBatch], window: int, hot_anchors: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, Excerpts]]:
    for batch in batches:
        for rows in split_batch_by_bytes(batch, "text", _SLICE_BYTES):
            yield rows, split_into_excerpts(rows["text"], window, hot_anchors)


def _build_location_batch(rows: pa.RecordBatch, excerpts: Excerpts) -> pa.RecordBatch:
    keys = {name: rows[name].take(excerpts.row) for name in DOCUMENT_KEY}
    return pa.record_batch(
        keys
        | {
            "start": excerpts.start.astype(np.int32),
            "anchor": excerpts.anchor,
            "recurs": excerpts.recurs,
        }
    )


def _extract_excerpt_bytes(
    texts: pa.Array, excerpts: Excerpts, window: int
) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    data, starts = data.tobytes(), offsets[excerpts.row] + excerpts.start
    ends = starts + excerpts.windows + window - 1
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _compute_excerpt_positions(excerpts: pa.RecordBatch) -> np.ndarray:
    """Return a sortable position per excerpt, packing its document's rank in the batch with its byte offset."""
    ids, versions = (excerpts[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((versions, ids))
    doc_starts = find_run_starts(ids[order], versions[order])
    doc_ranks = np.empty(len(order), np.int64)
    doc_ranks[order] = np.repeat(doc_starts, np.diff(doc_starts, append=len(order)))
    return (doc_ranks << 32) + excerpts["start"].to_numpy()


def _find_first_occurrences(excerpts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, per excerpt, the row index of the earliest excerpt with the same bytes, and a duplicate flag.

    Each position is flagged at most once, even if duplicate input rows repeat it.
    """
    content_ids = excerpts["bytes"].dictionary_encode().indices.to_numpy()
    positions = _compute_excerpt_positions(excerpts)
    order = np.lexsort((positions, content_ids))
    first_indices = order[find_run_starts(content_ids[order])][content_ids]
    unique_indices = order[find_run_starts(positions[order])]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[unique_indices] = (
        positions[first_indices[unique_indices]] < positions[unique_indices]
    )
    return first_indices, is_duplicate


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
