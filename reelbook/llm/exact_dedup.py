"""Exact deduplication of incoming documents with a stateful streaming query.

State is stored in RocksDB and never expires. For each digest it holds the id of the first document
seen and its locator (file path and row index), but not its text. When a later document has the same
digest, both texts are read from the source and compared in full, so a hash collision never causes
different texts to be treated as duplicates.
"""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.llm.documents import stage_and_release_shuffles, text_or_empty
from reelbook.operators.joins import lookup
from reelbook.scratch import scratch_scope, stage
from reelbook.session import session_settings
from reelbook.storage.tables import Batch, StoredTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes, and share one small memory budget across an executor's state stores.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every state store preallocates megabytes of disk space, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_DECISION_SCHEMA = "doc_id bigint, digest binary, first_id bigint, is_copy boolean, colliding_text string"
_GLOB_CHARACTER = re.compile(r"[*?\[\]{},\\]")


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    # The pattern skips single spaces, which are by far the most common run and need no replacement.
    return F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDedupStream:
    """Detects duplicate documents in the Parquet files at `source` as they arrive.

    `source` is a file or a non-empty directory of immutable files. State and deduplication decisions are
    stored in `output`. Restarting with the same `output` resumes from the checkpoint, and replaying a
    batch is idempotent. Texts are compared by `normalised_text`, with null treated as empty. Every row
    gets a decision, so repeats of an identical row are also marked as duplicates.
    Only the `doc_id` and `text` columns are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.output = output
        self.digest = digest
        self._schema = (
            spark.read.parquet(self._pattern()).select("doc_id", "text").schema
        )
        self._decisions = StoredTable(
            spark, f"{output}/decisions", schema=_DECISION_SCHEMA
        )

    def start(
        self, every: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or process available files and stop."""
        reader = self.spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        ingestion_columns = {
            "file": F.col("locator.file"),
            "seen": F.current_timestamp(),
        }
        digests = self._sightings(reader.parquet(self._pattern())).withColumns(
            ingestion_columns
        )
        # Order by batch timestamp first so that later batches never replace a digest's first document.
        sort_key = F.struct(
            "seen", F.isnull("doc_id").alias("last"), "doc_id", "locator"
        )
        # Partial aggregation reduces duplicates before the shuffle. The rows keyed by file list each batch's files.
        state = digests.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            F.min(sort_key).alias("first")
        )
        with session_settings(self.spark, STATE_STORE_CONF):
            return (
                state.writeStream.outputMode("update")
                .foreachBatch(self._decide)
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .start()
            )

    def decisions(self) -> DataFrame:
        """Return each processed row's `digest`, the `first_id` seen with that digest, and its `is_copy` flag.

        On a hash collision with the first document, `is_copy` is false and the text is stored in `colliding_text`.
        """
        return self._decisions.read()

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per processed row, regardless of arrival order.

        Each group of equal texts keeps its smallest id, or null if it has no other. `group_size` counts rows,
        and every row whose id equals `keep_id` is marked as kept. Empty input gives an empty result.
        """
        rows = self.decisions().select(
            "doc_id", F.struct("digest", "colliding_text").alias("group")
        )
        groups = stage(
            rows.groupBy("group").agg(
                F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return lookup(rows, groups).select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "group.digest"
        )

    def _decide(self, state_updates: DataFrame, batch_id: int) -> None:
        """Record a decision for each row of a micro-batch, given the state rows that the batch updated."""
        with scratch_scope():
            state_updates = stage(state_updates)
            first_docs = state_updates.filter(F.isnotnull("digest")).select(
                "digest",
                F.col("first.doc_id").alias("first_id"),
                F.col("first.locator").alias("original"),
            )
            batch_digests = self._sightings(
                self._read(_collect_distinct_files(state_updates, "file"))
            )
            # Every row has a match, but an inner join would add a null check that computes each digest twice.
            joined = stage_and_release_shuffles(
                lookup(batch_digests, first_docs, how="left")
            )
            is_candidate = F.col("locator") != F.col("original")
            new_docs = joined.filter(~is_candidate).select(
                "doc_id", "digest", "first_id", F.lit(False).alias("is_copy")
            )
            decisions = new_docs.unionByName(
                self._verified(joined.filter(is_candidate)), allowMissingColumns=True
            )
            self._decisions.append(decisions, Batch("stream", batch_id))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compare the full text of each candidate duplicate with that of the first document with the same digest."""
        locators = candidates.select(
            F.explode(F.array("locator", "original")).alias("locator")
        )
        source_texts = self._read(
            _collect_distinct_files(locators, "locator.file")
        ).select(_row_locator(), "text")
        # Join on hashes: file names compress so well that Spark would underestimate and broadcast too many locators.
        locator_hashes = stage(
            locators.select(F.xxhash64("locator").alias("wanted")).distinct()
        )
        matched_texts = source_texts.join(
            locator_hashes, F.xxhash64("locator") == F.col("wanted"), "left_semi"
        )
        texts = stage_and_release_shuffles(
            matched_texts.select("locator", normalised_text().alias("text"))
        )
        is_duplicate = F.col("text") == F.col("original_text")
        return lookup(
            candidates.join(texts, "locator"), texts.toDF("original", "original_text")
        ).select(
            "doc_id",
            "digest",
            "first_id",
            is_duplicate.alias("is_copy"),
            F.when(~is_duplicate, F.col("text")).alias("colliding_text"),
        )

    def _sightings(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("bigint"),
            self.digest(normalised_text()).alias("digest"),
            _row_locator(),
        )

    def _read(self, files: Sequence[str]) -> DataFrame:
        paths = [_escape_glob(unquote(file)) for file in files]
        reader = self.spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else reader.parquet(self._pattern()).filter(F.lit(False))
        )

    def _pattern(self) -> str:
        """Return the source as a glob pattern, so that `readStream` accepts a single file as well as a directory."""
        parent, slash, name = self.source.rpartition("/")
        return f"{_escape_glob(parent)}{slash}{{{_escape_glob(name)}}}"


def _row_locator() -> Column:
    file = F.col("_metadata.file_path").alias("file")
    row = F.col("_metadata.row_index").alias("row")
    return F.struct(file, row).alias("locator")


def _collect_distinct_files(df: DataFrame, column: str) -> list[str]:
    """Collect distinct file names to the driver. This is safe because the stream's file listing is already as large."""
    return [row[0] for row in df.select(column).dropna().distinct().collect()]


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)
