"""Revenue aggregates, updated incrementally from the payment stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.money import money_sum, payment_totals
from reelbook.functions.times import truncate_to_day, truncate_to_period
from reelbook.operators.joins import anti_join
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.storage.tables import Batch, StoredTable
from reelbook.streaming.base import StreamJob

_TOTALS_SCHEMA = "payments bigint, revenue decimal(22,2)"


class CategoryRevenue(StreamJob):
    """Maintain payment counts and revenue per category name. As in the batch report, rows are not deduplicated."""

    feeds = {"payment": ("rental_id", "amount")}

    @cached_property
    def _totals(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.output}/totals",
            schema=f"category string, {_TOTALS_SCHEMA}",
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        increments_df = chains.revenue_per_category(
            chains.for_payment_batch(self.tables(), batch_df)
        )
        self._totals.replace(
            self.result()
            .unionByName(increments_df)
            .groupBy("category")
            .agg(*payment_totals()),
            batch,
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyStoreRevenue(StreamJob):
    """Maintain revenue per store and payment day, counting late or duplicate payments exactly once.

    Duplicates share a payment date, so deduplication reads only the period partitions present in the batch.
    """

    feeds = {"payment": ("payment_id", "staff_id", "amount", "payment_date")}

    @cached_property
    def _totals(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.output}/totals",
            schema=f"day date, store_id bigint, {_TOTALS_SCHEMA}",
        )

    @cached_property
    def _counted(self) -> StoredTable:
        schema = "payment_id bigint, period date"
        return StoredTable(
            self.spark, f"{self.output}/counted", partition_by="period", schema=schema
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        dated_df = batch_df.filter(F.col("payment_date").isNotNull())
        payments_df = dated_df.select(
            "payment_id",
            "staff_id",
            "amount",
            truncate_to_day("payment_date").alias("day"),
        )
        processed_ids_df = self._counted.read(self.periods(payments_df, "day")).select(
            "payment_id"
        )
        new_df = stage(anti_join(payments_df.distinct(), processed_ids_df))
        increments_df = (
            new_df.groupBy("day", "staff_id")
            .agg(F.count("*").alias("payments"), money_sum("amount").alias("revenue"))
            .join(
                self.tables().read("staff", "staff_id", "store_id"), "staff_id", "left"
            )
            .drop("staff_id")
        )
        totals_df = (
            self.result()
            .unionByName(increments_df)
            .groupBy("day", "store_id")
            .agg(*payment_totals())
        )
        self._totals.replace(totals_df, batch)
        self._counted.append(
            new_df.select(
                "payment_id", truncate_to_period("day", self.period).alias("period")
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._totals.read()
