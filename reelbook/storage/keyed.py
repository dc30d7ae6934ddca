"""Upserts and deletes on Parquet, with write cost proportional to batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import prune_to_key_range, semi_join, anti_join
from reelbook.operators.ranking import top_rows
from reelbook.scratch import stage
from reelbook.storage.tables import Batch, Partitions, StoredTable, group_by_partition

_METADATA_COLUMNS = ("_commit", "_removed")


class KeyedTable(StoredTable):
    """A merge-on-read table with at most one row per key, using null-safe key equality.

    The oldest directory in each partition is its base. Upserts append delta directories, and reads
    merge the latest change per key with the base. The partition column is part of the key, so moving
    a row between partitions requires deleting it from one and inserting it into the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            partition_by=partition_by,
            schema=schema and f"{schema}, _commit int, _removed boolean",
        )
        self.keys = (
            list(keys) if partition_by in (None, *keys) else [*keys, partition_by]
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        return self._current(self._folders(partitions)).drop(*_METADATA_COLUMNS)

    def matching(
        self,
        lookup_df: DataFrame,
        partitions: Partitions | None = None,
        bounds_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return rows matching the distinct values in the single-column `lookup_df`, using null-safe equality.

        Rows are filtered before deltas are merged. If `lookup_df` is staged and small, the table is scanned
        only within its value range and is not shuffled. To avoid reading all of `lookup_df` to find that
        range, pass a small `bounds_df` with the same minimum and maximum, plus null if present.
        """
        history_df = self._scan(self._folders(partitions))
        matched_df = semi_join(
            prune_to_key_range(
                history_df, lookup_df if bounds_df is None else bounds_df
            ),
            lookup_df,
        )
        if lookup_df.columns[0] in self.keys:
            latest_df = self._newest(matched_df)
        else:
            latest_df = semi_join(
                self._newest(
                    semi_join(history_df, stage(matched_df.select(*self.keys)))
                ),
                lookup_df,
            )
        return latest_df.filter(~F.col("_removed")).drop(*_METADATA_COLUMNS)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        super().replace(self._stamped(df), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, batch: Batch | None = None
    ) -> None:
        super().replace_partitions(self._stamped(df), partitions, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.upsert(df, batch)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, *, remove_if: str | None = None
    ) -> None:
        """Insert or update rows by key. `df` must contain at most one row per key.

        `remove_if` names a boolean column that flags keys for deletion. That column is not stored.
        """
        super().append(self._stamped(df, remove_if), batch)
        self._compact()

    def newer_than_stored(self, df: DataFrame, sequence_col: str) -> DataFrame:
        """Return the latest row per key by `sequence_col`, unless the stored row is at least as recent.

        Upserting only these rows safely handles late and duplicate records. A stored row with a null
        sequence is treated as older than any incoming row.
        """
        stored_df = self.matching(stage(df.select(self.keys[0]).distinct())).filter(
            F.col(sequence_col).isNotNull()
        )
        candidates_df = df.withColumn("_stored", F.lit(False)).unionByName(
            stored_df.select(*self.keys, sequence_col, F.lit(True).alias("_stored")),
            allowMissingColumns=True,
        )
        latest_df = top_rows(
            candidates_df, self.keys, [F.desc(sequence_col), F.desc("_stored")], 1
        )
        return latest_df.filter(~F.col("_stored")).select(*df.columns)

    def _stamped(self, df: DataFrame, remove_if: str | None = None) -> DataFrame:
        versioned_df = df.withColumn("_commit", F.lit(self.log.latest().number + 1))
        if remove_if is None:
            return versioned_df.withColumn("_removed", F.lit(False))
        return versioned_df.withColumn(
            "_removed", F.coalesce(remove_if, F.lit(False))
        ).drop(remove_if)

    def _current(self, dirs: Sequence[str]) -> DataFrame:
        partition_groups = group_by_partition(dirs)
        df = self._scan([base_dir for base_dir, *_ in partition_groups])
        if delta_dirs := [
            directory for _, *deltas in partition_groups for directory in deltas
        ]:
            changes_df = self._scan(delta_dirs)
            df = anti_join(df, changes_df.select(*self.keys)).unionByName(
                self._newest(changes_df)
            )
        return df.filter(~F.col("_removed"))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return top_rows(changes_df, self.keys, [F.desc("_commit")], 1).drop("position")

    def _merged(self, dirs: Sequence[str], whole: bool) -> DataFrame:
        """Merge rows for compaction. Tombstones must be retained while the base still contains the deleted rows."""
        return self._current(dirs) if whole else self._newest(self._scan(dirs))
