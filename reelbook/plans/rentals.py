"""Rental exception reports: underpaid, overdue and overlapping rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.money import MONEY, money_or_zero, money_sum
from reelbook.functions.rentals import due_at, is_unreturned_at
from reelbook.functions.times import (
    TimestampLike,
    to_fractional_days,
    truncate_to_month,
    interval_since_epoch,
    timestamp_ntz_literal,
    to_whole_days,
)
from reelbook.operators.joins import lookup
from reelbook.operators.running import min_before, with_running_measures, sum_before
from reelbook.operators.sizing import reusable
from reelbook.operators.skew import sample_keys
from reelbook.plans import chains
from reelbook.sources.tables import Source, open_tables


def underpaid_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals whose deduplicated payments, net of refunds, total less than the film's rental rate."""
    tables = open_tables(spark, source)
    payment_totals = (
        tables.read("payment", "payment_id", "rental_id", "amount")
        .distinct()
        .groupBy("rental_id")
        .agg(money_sum("amount").alias("paid"))
    )
    rentals_with_rates = lookup(
        tables.read("rental", "rental_id", "customer_id", "inventory_id"),
        chains.copy_films(tables),
        tables.read("film", "film_id", "rental_rate"),
    )
    return (
        rentals_with_rates.join(payment_totals, "rental_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "rental_rate",
            money_or_zero("paid").alias("paid"),
        )
        .withColumn("shortfall", (F.col("rental_rate") - F.col("paid")).cast(MONEY))
        .filter(F.col("shortfall") > 0)
    )


def overdue_rentals(
    spark: SparkSession, source: Source, moment: TimestampLike = "2024-12-01"
) -> DataFrame:
    """Return rentals that were past due and unreturned as of `moment`, with the customer's email if available."""
    tables = open_tables(spark, source)
    as_of = timestamp_ntz_literal(moment)
    rentals = tables.read(
        "rental",
        "rental_id",
        "customer_id",
        "inventory_id",
        "rental_date",
        "return_date",
    )
    unreturned = rentals.filter(is_unreturned_at(as_of))
    overdue = (
        lookup(
            unreturned,
            chains.copy_films(tables),
            tables.read("film", "film_id", "title", "rental_duration"),
        )
        .select("rental_id", "customer_id", "title", due_at().alias("due_at"))
        .filter(F.col("due_at") < as_of)
    )
    contacts = lookup(
        reusable(overdue),
        tables.read("rental_customer", "customer_id", "email"),
        how="left",
    )
    return contacts.select(
        "rental_id",
        "customer_id",
        "email",
        "title",
        "due_at",
        to_whole_days(as_of - F.col("due_at")).alias("days_overdue"),
    )


def return_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Count on-time, late and unreturned rentals per store and rental month, with the mean delay of late returns.

    Rentals are attributed to the store that owns the copy. Rentals with an unknown due date are excluded.
    """
    tables = open_tables(spark, source)
    rentals = lookup(
        tables.read("rental", "inventory_id", "rental_date", "return_date").filter(
            F.col("rental_date").isNotNull()
        ),
        tables.read("inventory", "inventory_id", "film_id", "store_id"),
        tables.read("film", "film_id", "rental_duration").dropna(),
    )
    is_late = F.col("return_date") > due_at()
    return rentals.groupBy(
        "store_id", truncate_to_month("rental_date").alias("month")
    ).agg(
        F.count_if(~is_late).alias("on_time"),
        F.count_if(is_late).alias("late"),
        F.count_if(F.col("return_date").isNull()).alias("not_back"),
        F.avg(
            F.when(is_late, to_fractional_days(F.col("return_date") - due_at()))
        ).alias("mean_days_late"),
    )


def overlapping_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals that overlap earlier rentals of the same copy, with the blocker count and first blocker.

    Uses a sweep line instead of a self-join. Each copy's events are scanned once in reverse time order:
    a return opens an interval and the rental's start closes it, so the intervals open at a start are
    exactly its blockers. The first blocker is the earliest rental opened so far, as it is the last to close.
    """
    rentals = (
        open_tables(spark, source)
        .read("rental", "rental_id", "inventory_id", "rental_date", "return_date")
        .filter(F.col("inventory_id").isNotNull() & F.col("rental_date").isNotNull())
    )
    is_return = F.col("is_return")
    can_block = is_unreturned_at(F.col("rental_date"))
    events = (
        rentals.withColumn("is_return", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(can_block | ~is_return)
        .select(
            "inventory_id",
            "rental_id",
            "is_return",
            F.when(is_return, F.col("return_date"))
            .otherwise(F.col("rental_date"))
            .alias("at"),
            F.when(is_return, 1).when(can_block, -1).otherwise(0).alias("step"),
            F.when(is_return, F.struct("rental_date", "rental_id")).alias("opened"),
        )
    )
    # Null return dates sort first. On ties, starts precede returns, since a returned rental no longer blocks.
    reverse_time_order = [
        -interval_since_epoch(F.col("at")),
        "is_return",
        F.bitwise_not("rental_id"),
    ]
    measures = {"open": sum_before("step"), "earliest": min_before("opened")}
    return (
        with_running_measures(
            events,
            ["inventory_id"],
            reverse_time_order,
            measures,
            sample=sample_keys(rentals),
        )
        .withColumn("blockers", F.col("open") + F.col("step"))
        .filter(~is_return & (F.col("blockers") > 0))
        .select(
            "rental_id",
            "inventory_id",
            "blockers",
            F.col("earliest.rental_id").alias("first_blocker_id"),
        )
    )
