"""Deduplicate lines that appear in many documents, such as boilerplate and licence notices.

The corpus is added to a set of sorted runs in batches of descending id. A line is owned by the first
document to add it, which is therefore the highest id that contains it. This step shuffles only hashes;
document text is shuffled at most once, to join it with the line numbers to drop.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import iter_python_values, split_batch_by_bytes
from reelbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    key_columns,
    stage_and_release_shuffles,
    unnest_document,
    to_utf8_bytes,
    nest_document,
)
from reelbook.llm.sorted_runs import SortedRuns
from reelbook.operators.joins import lookup
from reelbook.scratch import create_scratch_folder

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_SLICE_BYTES = 4 << 20


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    runs: SortedRuns | None = None,
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are normalized by stripping leading and trailing ASCII whitespace and lowercasing A-Z. A normalized
    line of at least `min_chars` code points that appears in at least `min_documents` input documents is
    dropped everywhere except under the id that owns it. Pass the `runs` from an earlier call to process a
    corpus incrementally: lines already in them keep their owner.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as one document
    and get the same result. A null id is treated as the highest id, and empty input produces empty output.
    """
    runs = runs or SortedRuns(
        docs.sparkSession, str(create_scratch_folder(docs.sparkSession, "line-runs"))
    )
    lines_df = stage_and_release_shuffles(_hash_long_lines(docs, min_chars))
    for batch_df in _iter_batches_by_id_desc(lines_df, batches):
        runs.add(batch_df.groupBy("line").agg(F.max("id").alias("owner")))
    doc_counts_df = lines_df.groupBy("line").agg(
        F.count_distinct(*DOCUMENT_KEY).alias("documents")
    )
    common_lines_df = stage_and_release_shuffles(
        runs.read().join(
            doc_counts_df.filter(F.col("documents") >= min_documents),
            "line",
            "left_semi",
        )
    )
    duplicates_df = (
        lookup(lines_df, common_lines_df)
        .filter(F.col("id") != F.col("owner"))
        .select(*DOCUMENT_KEY, F.explode("numbers").alias("n"))
    )
    lines_to_drop_df = stage_and_release_shuffles(
        duplicates_df.groupBy(*DOCUMENT_KEY).agg(F.collect_set("n").alias("dropped"))
    )

    joined_df = nest_document(docs, *key_columns()).join(
        lines_to_drop_df, DOCUMENT_KEY, "left"
    )
    text = F.col("document.text")
    split_df = joined_df.withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(
            retained_line_numbers, lambda line_number: F.get("lines", line_number)
        ),
        "\n",
    )
    output_columns = {
        "text": F.when(F.isnull("dropped"), text).otherwise(deduplicated_text),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    return unnest_document(split_df, output_columns)


def _hash_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct normalized line of at least `min_chars` code points.

    `line` is the 128-bit hash of the normalized line, and `numbers` lists the line numbers where it occurs.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_batch_by_bytes(batch, "text", _SLICE_BYTES)
        ):
            line_numbers = defaultdict(list)
            for row_idx, text in enumerate(iter_python_values(chunk["text"])):
                for line_number, line in enumerate(text.lower().split(b"\n")):
                    normalized_line = line.strip()
                    if (
                        len(normalized_line) >= min_chars
                        and len(normalized_line.decode(errors="replace")) >= min_chars
                    ):
                        line_numbers[
                            row_idx, xxhash.xxh3_128_digest(normalized_line)
                        ].append(line_number)
            yield (
                chunk.select(DOCUMENT_KEY)
                .take(pa.array([row_idx for row_idx, _ in line_numbers], pa.int64()))
                .append_column(
                    "line",
                    pa.array([line_hash for _, line_hash in line_numbers], pa.binary()),
                )
                .append_column(
                    "numbers", pa.array(line_numbers.values(), pa.list_(pa.int32()))
                )
            )

    texts_df = docs.select(*key_columns(), to_utf8_bytes().alias("text"))
    return texts_df.mapInArrow(
        hash_lines, f"{DOCUMENT_KEY_SCHEMA}, line binary, numbers array<int>"
    )


def _iter_batches_by_id_desc(lines_df: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield roughly equal batches of lines by id range, highest ids first. An id never spans two batches."""
    quantiles = [idx / batches for idx in range(1, batches)]
    boundaries = (
        quantiles
        and lines_df.agg(F.percentile_approx("id", quantiles)).first()[0]
        or []
    )
    for boundary in sorted(set(boundaries), reverse=True):
        yield lines_df.filter(F.col("id") > boundary)
        lines_df = lines_df.filter(F.col("id") <= boundary)
    yield lines_df
