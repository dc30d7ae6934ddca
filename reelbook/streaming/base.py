"""Base class for file-based streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.functions.times import truncate_to_period
from reelbook.scratch import scratch_scope
from reelbook.sources.schemas import table_schema
from reelbook.sources.tables import Source, Tables, open_tables
from reelbook.storage.commits import CommitLog
from reelbook.storage.tables import Batch


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in the `output` directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Each table tracks the
    IDs it has applied, so every batch takes effect exactly once. A job with two tables must write the
    one it computes from last, so that a replay produces the same result.

    `source` provides the static tables. `period` is the partition granularity for large state tables,
    a day or longer. Shorter periods reduce reads per batch. It must not change for a given `output`.
    """

    # Maps each streaming input table to its required columns.
    feeds: Mapping[str, Sequence[str]]

    def __init__(
        self, spark: SparkSession, source: Source, output: str, period: str = "month"
    ):
        self.spark = spark
        self.source = source
        self.output = output
        self.period = period

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def prepare(self) -> None:
        """Initialize state before the first micro-batch. Does nothing by default."""

    def start(
        self, landing: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in `<landing>/<feed>`.

        If `every` is a trigger interval such as '5 minutes', the query runs until stopped. Otherwise it
        processes all available files and terminates.
        """
        self._claim_output()
        self.prepare()
        streams = (
            self._arriving(landing, feed, files_per_batch) for feed in self.feeds
        )
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                streams,
            )
            .writeStream.foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def tables(self) -> Tables:
        """Reopen the static tables so that each micro-batch picks up newly added files."""
        return open_tables(self.spark, self.source).reopened()

    def periods(self, df: DataFrame, *time_cols: Column | str) -> list[date]:
        """Collect the distinct periods in `time_cols`. The result is bounded by the number of calendar periods."""
        periods_df = df.select(
            F.explode(
                F.array(*(truncate_to_period(c, self.period) for c in time_cols))
            ).alias("period")
        )
        return [row.period for row in periods_df.dropna().distinct().collect()]

    def _claim_output(self) -> None:
        """Record the job and period in `output`. Reject state from another job or period, which would be misread."""
        commit_log = CommitLog(self.spark, self.output)
        job_metadata = {"job": type(self).__name__, "period": self.period}
        if not (latest_commit := commit_log.latest()).details:
            commit_log.publish(latest_commit, [], **job_metadata)
        elif latest_commit.details != job_metadata:
            raise ValueError(
                f"{self.output} holds the state of {latest_commit.details}, not of {job_metadata}"
            )

    def _arriving(
        self, landing: str, feed: str, files_per_batch: int | None
    ) -> DataFrame:
        """Read a table as a stream with its declared schema, adding the table name as a `feed` column."""
        reader = self.spark.readStream.schema(table_schema(feed, *self.feeds[feed]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing}/{feed}").withColumn("feed", F.lit(feed))

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, Batch("stream", batch_id))
