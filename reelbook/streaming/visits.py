"""Incremental sessionization of the rental stream into customer visits."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.times import truncate_to_period, seconds, interval_since_epoch
from reelbook.operators.joins import semi_join
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch
from reelbook.streaming.base import StreamJob


class CustomerVisits(StreamJob):
    """Sessionize each customer's rentals into visits, with at most 30 minutes between consecutive rentals.

    A late-arriving rental extends or merges stored visits, and the superseded rows are deleted.
    Visits are partitioned by period. The few that cross a period boundary go in the null partition,
    which every batch reads.
    """

    feeds = {"rental": ("customer_id", "rental_date")}
    gap_seconds = 30 * 60

    @cached_property
    def _visits(self) -> KeyedTable:
        schema = "customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, rentals bigint, period date"
        keys = ["customer_id", "started_at"]
        return KeyedTable(
            self.spark,
            f"{self.output}/visits",
            keys,
            partition_by="period",
            schema=schema,
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        rentals = df.select("customer_id", "rental_date").dropna()
        event_time = F.col("rental_date")
        gap = seconds(self.gap_seconds)
        candidate_visits = self._visits.read(
            [
                *self.periods(rentals, event_time - gap, event_time, event_time + gap),
                None,
            ]
        )
        stored_visits = (
            semi_join(candidate_visits, rentals.select("customer_id").distinct())
            .withColumn("stored_as", F.struct("started_at", "period"))
            .drop("period")
        )
        spans = self._spans(rentals).unionByName(
            stored_visits, allowMissingColumns=True
        )
        self._visits.upsert(
            self._changes(self._united(spans)), batch, remove_if="superseded"
        )

    def result(self) -> DataFrame:
        return self._visits.read().drop("period")

    def _spans(self, rentals: DataFrame) -> DataFrame:
        """Pre-aggregate each customer's rentals into time buckets as wide as the session gap.

        Rentals in the same bucket always belong to the same visit. This limits each customer to one
        row per bucket, even for a hot key such as the walk-in account.
        """
        time_bucket = F.floor(
            interval_since_epoch(F.col("rental_date")).cast("decimal(20,6)")
            / self.gap_seconds
        )
        return (
            rentals.groupBy("customer_id", time_bucket.alias("slot"))
            .agg(
                F.min("rental_date").alias("started_at"),
                F.max("rental_date").alias("ended_at"),
                F.count("*").alias("rentals"),
            )
            .drop("slot")
        )

    def _united(self, spans: DataFrame) -> DataFrame:
        """Merge spans into visits and return those that contain a new span.

        The `absorbs` column lists the keys of the stored visits merged into each one.
        """
        customer_window = Window.partitionBy("customer_id").orderBy("started_at")
        session_cutoff = F.max("ended_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + seconds(self.gap_seconds)
        return (
            spans.withColumn("after_pause", F.col("started_at") > session_cutoff)
            .withColumn("visit", F.count_if("after_pause").over(customer_window))
            .groupBy("customer_id", "visit")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("rentals").alias("rentals"),
                F.collect_list("stored_as").alias("absorbs"),
                F.bool_or(F.col("stored_as").isNull()).alias("has_news"),
            )
            .filter("has_news")
        )

    def _changes(self, visits: DataFrame) -> DataFrame:
        """Return an upsert row for each visit, plus a `superseded` delete marker for every other key merged into it."""
        start_period = truncate_to_period("started_at", self.period)
        end_period = truncate_to_period("ended_at", self.period)
        return (
            visits.withColumn(
                "own",
                F.struct(
                    "started_at",
                    F.when(start_period == end_period, start_period).alias("period"),
                ),
            )
            .withColumn(
                "key",
                F.explode(
                    F.array_append(
                        F.array_remove("absorbs", F.col("own")), F.col("own")
                    )
                ),
            )
            .select(
                "customer_id",
                "key.started_at",
                "ended_at",
                "rentals",
                "key.period",
                (F.col("key") != F.col("own")).alias("superseded"),
            )
        )
