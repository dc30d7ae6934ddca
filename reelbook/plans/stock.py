"""Inventory availability and utilization reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.rentals import is_unreturned_at
from reelbook.functions.times import (
    TimestampLike,
    to_fractional_days,
    timestamp_ntz_literal,
)
from reelbook.operators.running import max_before, with_running_measures
from reelbook.sources.tables import Source, open_tables


def films_in_stock(
    spark: SparkSession, source: Source, moment: TimestampLike = "2024-12-01"
) -> DataFrame:
    """Count total copies and copies available as of `moment`, per store and film.

    A copy is unavailable if any of its rentals had started by then and was not yet returned. Copies
    with an unknown store or film are grouped under null.
    """
    tables = open_tables(spark, source)
    as_of = timestamp_ntz_literal(moment)
    rented_copies = (
        tables.read("rental", "inventory_id", "rental_date", "return_date")
        .filter((F.col("rental_date") <= as_of) & is_unreturned_at(as_of))
        .select("inventory_id")
        .distinct()
        .withColumn("is_out", F.lit(True))
    )
    return (
        tables.read("inventory", "inventory_id", "store_id", "film_id")
        .join(rented_copies, "inventory_id", "left")
        .groupBy("store_id", "film_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("is_out").isNull()).alias("on_shelf"),
        )
    )


def copy_utilization(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2024-01-01",
    stop: TimestampLike = "2025-01-01",
) -> DataFrame:
    """Return each copy's rental count, days rented and fraction of time rented between `start` and `stop`.

    Time covered by overlapping rentals is counted once, so `utilization` never exceeds 1.
    """
    tables = open_tables(spark, source)
    period_start = timestamp_ntz_literal(start)
    period_end = timestamp_ntz_literal(stop)
    intervals = (
        tables.read("rental", "rental_id", "inventory_id", "rental_date", "return_date")
        .dropna(subset=["inventory_id", "rental_date"])
        .withColumns(
            {
                "since": F.greatest("rental_date", period_start),
                "until": F.least("return_date", period_end),
            }
        )
        .filter(F.col("since") < F.col("until"))
        .drop("rental_date", "return_date")
    )
    # Each rental contributes only the time not already covered by earlier rentals.
    added_duration = F.greatest("until", "covered") - F.greatest("since", "covered")
    usage_per_copy = (
        with_running_measures(
            intervals,
            ["inventory_id"],
            ["since", "rental_id"],
            {"covered": max_before("until")},
        )
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("rentals"),
            to_fractional_days(F.sum(added_duration)).alias("days_out"),
        )
    )
    return (
        tables.read("inventory", "inventory_id", "store_id", "film_id")
        .join(usage_per_copy, "inventory_id", "left")
        .fillna(0, ["rentals", "days_out"])
        .withColumn(
            "utilization",
            F.col("days_out") / to_fractional_days(period_end - period_start),
        )
    )
