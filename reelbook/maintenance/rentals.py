"""Change data capture (CDC) for rentals: maintain the current state and the full version history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.times import (
    TimestampLike,
    is_before,
    is_within,
    timestamp_ntz_literal,
)
from reelbook.maintenance.marks import from_watermark, to_watermark
from reelbook.operators.joins import semi_join, anti_join
from reelbook.operators.ranking import top_rows
from reelbook.operators.running import following, with_running_measures, sum_before
from reelbook.operators.sizing import reusable
from reelbook.operators.skew import sample_keys
from reelbook.scratch import resolve_output_folder
from reelbook.sources.schemas import COLUMN_TYPES
from reelbook.sources.tables import Source, open_tables
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch, StoredTable

RENTAL_COLUMNS = tuple(COLUMN_TYPES["rental"])
VERSIONED_COLUMNS = ("inventory_id", "customer_id", "rental_date", "return_date")


class RentalReplica:
    """A stored replica of the rental table in which each rental reflects its highest `change_id`.

    Each row stores the id of its last applied change, and deleted rentals are kept as tombstones, so an
    older change that arrives late can neither overwrite a newer one nor restore a deleted rental.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["rental_id"])

    def start_from(self, rentals: DataFrame) -> None:
        """Initialize the replica from a snapshot, unless it already exists."""
        if not self._table.exists():
            cdc_defaults = {
                "change_id": F.lit(None).cast("long"),
                "deleted": F.lit(False),
            }
            self._table.replace(
                rentals.select(*RENTAL_COLUMNS).withColumns(cdc_defaults)
            )

    def new_states(self, changes: DataFrame) -> DataFrame:
        """Return the new state of each rental that the changes would modify, with a `deleted` flag."""
        states = changes.select(
            *RENTAL_COLUMNS, "change_id", (F.col("op") == "delete").alias("deleted")
        )
        return self._table.newer_than_stored(states, "change_id")

    def store(self, states: DataFrame, batch: Batch | None = None) -> None:
        """Upsert the rows returned by `new_states`."""
        self._table.upsert(states, batch)

    def catch_up(self, feed: DataFrame, batches: int = 3) -> None:
        """Merge the feed in `received_at` order, split into `batches` intervals of equal duration.

        A restart or later run resumes from the start of the last merged batch. Replaying that batch is
        idempotent and picks up late-arriving changes.
        """
        watermark = self._table.applied_batches().get("received_at", 0)
        pending = feed.filter(~is_before("received_at", from_watermark(watermark)))
        min_received_at, max_received_at = pending.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        if min_received_at is None:
            return
        step = (
            to_watermark(max_received_at) - to_watermark(min_received_at)
        ) // batches + 1
        for start, stop in pairwise(
            to_watermark(min_received_at) + step * index for index in range(batches + 1)
        ):
            changes = feed.filter(
                is_within("received_at", from_watermark(start), from_watermark(stop))
            )
            self.store(
                self.new_states(changes),
                Batch("received_at", start) if start > watermark else None,
            )

    def read(self) -> DataFrame:
        """Return the current rentals, excluding tombstones."""
        return self._table.read().filter(~F.col("deleted")).select(*RENTAL_COLUMNS)

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rentals that match a row of `lookup_keys` on all of its columns."""
        return (
            self._table.matching(lookup_keys)
            .filter(~F.col("deleted"))
            .select(*RENTAL_COLUMNS)
        )


def rental_change_merge(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into the rental replica at `output`, and return the current rentals."""
    tables = open_tables(spark, source)
    replica = RentalReplica(spark, resolve_output_folder(spark, output, "rental-copy"))
    replica.start_from(tables.read("rental", *RENTAL_COLUMNS))
    replica.catch_up(
        tables.read("rental_change", "change_id", "op", "received_at", *RENTAL_COLUMNS),
        batches,
    )
    return replica.read()


def build_rental_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 rental history: one row per version, numbered from 1, with its validity interval.

    `valid_from` is null for the initial snapshot row and `valid_to` is null for the current version.
    A delete closes the previous version and has no row of its own.
    """
    tables = open_tables(spark, source)
    snapshot = tables.read("rental", "rental_id", *VERSIONED_COLUMNS)
    feed = tables.read(
        "rental_change",
        "rental_id",
        *VERSIONED_COLUMNS,
        "change_id",
        "changed_at",
        "op",
    )
    changed_ids = feed.select("rental_id").distinct()
    events = (
        semi_join(snapshot, changed_ids)
        .unionByName(feed.distinct(), allowMissingColumns=True)
        .withColumns(
            {
                "is_version": (~F.col("op").eqNullSafe("delete")).cast("int"),
                "entry": F.struct("changed_at"),
            }
        )
    )
    measures = {"earlier": sum_before("is_version"), "next": following("entry")}
    versions = (
        with_running_measures(
            events, ["rental_id"], ["change_id"], measures, sample=sample_keys(feed)
        )
        .filter(F.col("is_version") == 1)
        .select(
            "rental_id",
            (F.col("earlier") + 1).alias("version"),
            *VERSIONED_COLUMNS,
            F.col("entry.changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            F.col("next").isNull().alias("is_current"),
        )
    )
    # Most rentals never change, so they can skip the sort.
    unchanged = anti_join(snapshot, changed_ids).withColumns(
        {"version": F.lit(1), "is_current": F.lit(True)}
    )
    return versions.unionByName(unchanged, allowMissingColumns=True)


def rental_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the rental version history to `output`, and return the stored table."""
    history = StoredTable(spark, resolve_output_folder(spark, output, "rental-history"))
    history.replace(build_rental_history(spark, source))
    return history.read()


def rentals_as_of(
    spark: SparkSession, source: Source, moment: TimestampLike = "2025-01-15"
) -> DataFrame:
    """Return a point-in-time snapshot of the rental table, usable in place of `rental` in any job.

    Each rental reflects its highest `change_id` at or before `moment`, falling back to the initial snapshot.
    """
    tables = open_tables(spark, source)
    feed = tables.read(
        "rental_change", *RENTAL_COLUMNS, "change_id", "changed_at", "op"
    )
    changes_as_of = feed.filter(F.col("changed_at") <= timestamp_ntz_literal(moment))
    latest_changes = reusable(
        top_rows(changes_as_of, ["rental_id"], [F.desc("change_id")], 1)
    )
    upserts = latest_changes.filter(~F.col("op").eqNullSafe("delete")).select(
        *RENTAL_COLUMNS
    )
    return anti_join(
        tables.read("rental", *RENTAL_COLUMNS), latest_changes.select("rental_id")
    ).unionByName(upserts)
