"""Open rental counts per customer, updated incrementally from the rental change feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.maintenance.rentals import RENTAL_COLUMNS, RentalReplica
from reelbook.operators.joins import anti_join
from reelbook.scratch import stage
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch
from reelbook.streaming.base import StreamJob


class OpenRentals(StreamJob):
    """Maintain the open rental count and oldest open rental date per customer, including null customer IDs.

    A return can close a customer's oldest rental, which a running aggregate cannot retract. Customers
    affected by a batch are therefore recomputed from the stored rental state. This scans the state
    table, but shuffles only those customers' rentals.
    """

    feeds = {"rental_change": ("change_id", "op", *RENTAL_COLUMNS)}

    @cached_property
    def _rentals(self) -> RentalReplica:
        return RentalReplica(self.spark, f"{self.output}/rentals")

    @cached_property
    def _customers(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/customers", ["customer_id"])

    def prepare(self) -> None:
        """Bootstrap from the extract's open rentals. Changes carry the full row, so closed rentals are not needed."""
        if not self._customers.exists():
            self._rentals.start_from(
                _open(self.tables().read("rental", *RENTAL_COLUMNS))
            )
            self._customers.replace(_aggregate_by_customer(self._rentals.read()))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        changes_df = stage(self._rentals.new_states(batch_df))
        changed_ids_df = changes_df.select("rental_id")
        open_changes_df = _open(changes_df.filter(~F.col("deleted"))).select(
            *RENTAL_COLUMNS
        )
        customer_ids_df = stage(
            _open(self._rentals.matching(changed_ids_df))
            .unionByName(open_changes_df)
            .select("customer_id")
            .distinct()
        )
        open_df = anti_join(
            _open(self._rentals.matching(customer_ids_df)), changed_ids_df
        ).unionByName(open_changes_df)
        counts_df = _aggregate_by_customer(open_df).withColumnRenamed(
            "customer_id", "holder"
        )
        customer_updates_df = (
            customer_ids_df.join(
                counts_df, F.col("customer_id").eqNullSafe(F.col("holder")), "left"
            )
            .withColumn("has_none", F.col("open_rentals").isNull())
            .drop("holder")
        )
        self._customers.upsert(customer_updates_df, batch, remove_if="has_none")
        self._rentals.store(changes_df, batch)

    def result(self) -> DataFrame:
        return self._customers.read()


def _open(rentals_df: DataFrame) -> DataFrame:
    return rentals_df.filter(F.col("return_date").isNull())


def _aggregate_by_customer(rentals_df: DataFrame) -> DataFrame:
    return rentals_df.groupBy("customer_id").agg(
        F.count("*").alias("open_rentals"),
        F.min("rental_date").alias("oldest_rental_date"),
    )
