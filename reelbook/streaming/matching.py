"""Incremental interval join of the rental and payment streams to identify promptly paid rentals."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.money import MONEY, money_sum
from reelbook.functions.times import truncate_to_period, seconds
from reelbook.operators.joins import lookup, prune_to_key_range, semi_join
from reelbook.scratch import stage, stage_split
from reelbook.sources.schemas import table_schema
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch, StoredTable
from reelbook.streaming.base import StreamJob

_RENTAL_COLUMNS = ("rental_id", "rental_date")
_PAYMENT_COLUMNS = ("payment_id", "rental_id", "amount", "payment_date")


class RentalPaymentMatch(StreamJob):
    """Aggregate the deduplicated payments made within an hour after each rental with a non-null date.

    Spark's stream-stream join emits unmatched rows only after the watermark passes, and drops late
    data. This job instead stores payments partitioned by period and recomputes only the rentals
    referenced in each batch, so either side can arrive first, with any delay.
    """

    feeds = {"rental": _RENTAL_COLUMNS, "payment": _PAYMENT_COLUMNS}
    within_seconds = 60 * 60

    @cached_property
    def _payments(self) -> StoredTable:
        schema = f"{table_schema('payment', *_PAYMENT_COLUMNS)}, period date"
        return StoredTable(
            self.spark, f"{self.output}/payments", partition_by="period", schema=schema
        )

    @cached_property
    def _rentals(self) -> KeyedTable:
        metrics_schema = f"payments bigint, paid {MONEY}, first_paid_at timestamp_ntz"
        schema = (
            f"{table_schema('rental', *_RENTAL_COLUMNS)}, {metrics_schema}, period date"
        )
        return KeyedTable(
            self.spark,
            f"{self.output}/rentals",
            ["rental_id"],
            partition_by="period",
            schema=schema,
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        rented_at = F.col("rental_date")
        paid_at = F.col("payment_date")
        interval = seconds(self.within_seconds)
        # Each action on a micro-batch scans both feeds in full, so process rentals and payments in one pass.
        incoming_df = batch_df.drop("feed").filter(
            F.isnotnull("rental_id") & (rented_at.isNotNull() | paid_at.isNotNull())
        )
        events_df = incoming_df.withColumn("is_new", F.lit(True))
        if self._payments.exists():
            events_df = events_df.unionByName(
                self._stored_for(incoming_df).withColumn("is_new", F.lit(False))
            )
        deduplicated_df = events_df.groupBy(*incoming_df.columns).agg(
            F.every("is_new").alias("is_new")
        )
        staged_rentals_df, staged_payments_df = stage_split(
            deduplicated_df, rented_at.isNotNull()
        )

        rentals_df = staged_rentals_df.select(*_RENTAL_COLUMNS)
        payments_df = staged_payments_df.select(*_PAYMENT_COLUMNS)
        metrics_df = (
            lookup(payments_df, rentals_df)
            .filter(paid_at.between(rented_at, rented_at + interval))
            .unionByName(rentals_df, allowMissingColumns=True)
            .groupBy(*_RENTAL_COLUMNS)
            .agg(F.count(paid_at), money_sum("amount"), F.min(paid_at))
            .toDF(*_RENTAL_COLUMNS, "payments", "paid", "first_paid_at")
        )
        new_payments_df = staged_payments_df.filter("is_new").select(*_PAYMENT_COLUMNS)
        self._payments.append(
            new_payments_df.withColumn(
                "period", truncate_to_period(paid_at, self.period)
            ),
            batch,
        )
        self._rentals.upsert(
            metrics_df.withColumn("period", truncate_to_period(rented_at, self.period)),
            batch,
        )

    def result(self) -> DataFrame:
        return self._rentals.read().drop("rental_date", "period")

    def _stored_for(self, incoming_df: DataFrame) -> DataFrame:
        """Read stored rentals and payments for the incoming rental IDs, from periods overlapping the join window."""
        ts = F.coalesce("rental_date", "payment_date")
        interval = seconds(self.within_seconds)
        window_periods = F.array(
            *(
                truncate_to_period(c, self.period)
                for c in (ts - interval, ts, ts + interval)
            )
        )
        keys_df = stage(
            incoming_df.select(
                "rental_id", F.explode(window_periods).alias("period")
            ).distinct()
        )
        # Use the min and max rental ID per period to prune the scans of both tables.
        bounds_df = stage(
            keys_df.groupBy("period").agg(
                F.array(F.min("rental_id"), F.max("rental_id")).alias("ids")
            )
        )
        periods = self.periods(bounds_df, "period")
        ids_df = keys_df.select("rental_id")
        id_bounds_df = bounds_df.select(F.explode("ids").alias("rental_id"))

        rentals_df = self._rentals.matching(ids_df, periods, id_bounds_df).select(
            *_RENTAL_COLUMNS
        )
        # Skip rentals whose window ends in an unread period: the batch cannot affect them, and they would lose payments.
        rentals_df = rentals_df.filter(
            truncate_to_period(F.col("rental_date") + interval, self.period).isin(
                periods
            )
        )
        payments_df = semi_join(
            prune_to_key_range(self._payments.read(periods), id_bounds_df), ids_df
        ).select(*_PAYMENT_COLUMNS)
        # Stage the result so the task filtering a hot key's payments does not also buffer them for deduplication.
        return stage(rentals_df.unionByName(payments_df, allowMissingColumns=True))
