"""Parquet tables with atomic commits and idempotent batch writes."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.storage.commits import CommitLog

Partitions = Collection[date | int | None]

# Compact a partition once it has more than this many delta directories on top of its base (oldest) directory.
MAX_ADDED_FOLDERS = 12
# Merge deltas into the base only when their total size reaches this fraction of the base size.
FOLD_SHARE = 0.25

# Approximate number of write tasks per large partition. Adaptive query execution may split them further.
_WRITERS_PER_PARTITION = 16
# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Identifies an input batch. Within a feed, batches are applied in ascending order of number."""

    feed: str
    number: int = 0


class StoredTable:
    """A Parquet table at `path`, optionally partitioned by a date or integer column.

    Writes that specify a batch are idempotent: the batch ID is committed together with the data and
    repeated writes are skipped, which makes restarts and replays safe. If `schema` is given, reading
    before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.partition_by = partition_by
        self._declared_schema = schema

    def exists(self) -> bool:
        return "schema" in self.log.latest().details

    def applied_batches(self) -> dict[str, int]:
        """Return the last applied batch number for each feed."""
        return self.log.latest().details.get("applied", {})

    def has_applied(self, batch: Batch) -> bool:
        return self.applied_batches().get(batch.feed, -1) >= batch.number

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest committed data. If `partitions` is given, others are pruned before file listing."""
        return self._scan(self._folders(partitions))

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, batch, replaced=self._folders())

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` in a new directory, then compact if needed."""
        self._write(self._conformed(df), batch, replaced=[])
        self._compact()

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, batch: Batch | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all other files in place."""
        self._write(self._conformed(df), batch, replaced=self._folders(partitions))

    def drop(self) -> None:
        """Logically drop the table, if it exists, by publishing an empty commit."""
        if self.exists():
            self.log.publish(self.log.latest(), [])

    def _schema(self) -> StructType:
        if self.exists():
            return StructType.fromJson(self.log.latest().details["schema"])
        if self._declared_schema is None:
            raise FileNotFoundError(f"No table is stored at {self.log.root}")
        return StructType.fromDDL(self._declared_schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Enforce the stored schema and column order. Mismatched names or types would break reads of existing files."""
        if not self.exists():
            return df
        stored_types = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != stored_types:
            raise ValueError(
                f"{self.log.root} has columns {stored_types}, but the new rows have {dict(df.dtypes)}"
            )
        return df.select(*stored_types)

    def _folders(self, partitions: Partitions | None = None) -> list[str]:
        """List the active data directories, oldest first, optionally filtered by partition."""
        dirs = self.log.latest().folders
        if partitions is None:
            return dirs
        if self.partition_by is None:
            raise ValueError(f"{self.log.root} was opened without a partition column")
        partition_names = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            directory
            for directory in dirs
            if _partition_name(directory) in partition_names
        ]

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        schema = self._schema()
        if not dirs:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        # Partitions span multiple version directories, which Spark's partition discovery rejects by default.
        reader = self.spark.read.schema(schema).options(
            basePath=str(self.log.root), ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(
            *(f"{self.log.root}/{directory}" for directory in dirs)
        ).select(*schema.names)

    def _write(
        self, df: DataFrame, batch: Batch | None, replaced: Collection[str]
    ) -> None:
        """Write `df` as a new version and commit it in place of the `replaced` directories."""
        if batch is not None and self.has_applied(batch):
            return
        parent_commit = self.log.latest()
        applied_batches = self.applied_batches() | (
            {} if batch is None else {batch.feed: batch.number}
        )
        version_dir = self.log.new_version(parent_commit)
        if self.partition_by is None:
            df.write.parquet(str(version_dir))
            new_dirs = [version_dir.name]
        else:
            # Salt and rebalance to coalesce small partitions into few files and spread large ones across tasks.
            salted_df = df.withColumn(
                "_writer", F.spark_partition_id() % _WRITERS_PER_PARTITION
            )
            rebalanced_df = salted_df.hint(
                "rebalance", self.partition_by, "_writer"
            ).drop("_writer")
            rebalanced_df.write.partitionBy(self.partition_by).parquet(str(version_dir))
            new_dirs = [
                f"{version_dir.name}/{name}"
                for name in version_dir.names()
                if "=" in name
            ]
        replaced_dirs = set(replaced)
        active_dirs = [
            directory
            for directory in parent_commit.folders
            if directory not in replaced_dirs
        ] + new_dirs
        self.log.publish(
            parent_commit,
            active_dirs,
            schema=df.schema.jsonValue(),
            applied=applied_batches,
        )

    def _compact(self) -> None:
        """Compact delta directories to keep reads fast, without rewriting a large base for small deltas."""
        major_compaction_dirs = []
        minor_compaction_dirs = []
        for base_dir, *delta_dirs in group_by_partition(self._folders()):
            if len(delta_dirs) <= MAX_ADDED_FOLDERS:
                continue
            if self._size(delta_dirs) >= FOLD_SHARE * self._size([base_dir]):
                major_compaction_dirs += [base_dir, *delta_dirs]
            else:
                minor_compaction_dirs += delta_dirs
        if major_compaction_dirs:
            self._write(
                self._merged(major_compaction_dirs, whole=True),
                None,
                replaced=major_compaction_dirs,
            )
        if minor_compaction_dirs:
            self._write(
                self._merged(minor_compaction_dirs, whole=False),
                None,
                replaced=minor_compaction_dirs,
            )

    def _merged(self, dirs: Sequence[str], whole: bool) -> DataFrame:
        """Merge the rows in `dirs` for compaction. `whole` indicates that `dirs` covers entire partitions."""
        return self._scan(dirs)

    def _size(self, dirs: Sequence[str]) -> int:
        return sum((self.log.root / directory).size() for directory in dirs)


def group_by_partition(dirs: Sequence[str]) -> list[list[str]]:
    """Group data directories by partition, preserving their order."""
    groups = defaultdict(list)
    for directory in dirs:
        groups[_partition_name(directory)].append(directory)
    return list(groups.values())


def _partition_name(directory: str) -> str:
    """Return the 'column=value' segment of a data directory, or an empty string if unpartitioned."""
    return directory.partition("/")[2]
