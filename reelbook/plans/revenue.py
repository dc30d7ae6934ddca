"""Revenue reports by film, category, store and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.money import MONEY, money_or_zero, money_sum
from reelbook.functions.rentals import length_bucket
from reelbook.functions.times import truncate_to_day, truncate_to_month
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import top_ranks
from reelbook.operators.running import with_running_measures, sum_before
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables

# Bit set in the `rolled_up` grouping ID when each dimension of the revenue cube is rolled up.
CUBE_DIMENSIONS = {"store_id": 4, "rating": 2, "length_bucket": 1}


def top_earning_films_per_category(
    spark: SparkSession, source: Source, limit: int = 3
) -> DataFrame:
    """Return each category's top films by revenue, with their rank. Ties are kept, even beyond `limit`."""
    tables = open_tables(spark, source)
    films = chains.revenue_per_film(tables).join(
        tables.read("film", "film_id", "title"), "film_id"
    )
    ranked = top_ranks(
        films.join(chains.named_category_links(tables), "film_id"),
        ["category_id"],
        "revenue",
        limit,
    )
    return ranked.select(
        "category_id", "film_id", "category", "title", "revenue", "rnk"
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments, distinct customers and revenue by store, rating and length bucket, with all subtotals.

    Rolled-up dimensions are null; the `rolled_up` bitmask distinguishes them from nulls in the data.
    """
    tables = open_tables(spark, source)
    payments = lookup(
        tables.read("payment", "rental_id", "customer_id", "amount"),
        chains.rental_copies(tables),
        tables.read("inventory", "inventory_id", "film_id", "store_id"),
        tables.read("film", "film_id", "rating", "length"),
    ).withColumn("length_bucket", length_bucket())
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    # Repartition by customer (few rows each) to expand and re-aggregate the eight grouping sets within
    # a partition. `cube` would shuffle the expanded rows to count distinct customers.
    per_customer = (
        payments.groupBy("customer_id", *CUBE_DIMENSIONS)
        .agg(F.count("*").alias("payments"), *sum_columns("amount"))
        .repartition("customer_id")
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_DIMENSIONS.values())))),
        )
        .withColumns(masked_dimensions)
        .groupBy("customer_id", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_columns("payments", "amount"))
    )
    return per_customer.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *sum_columns("payments"),
        F.count("customer_id").alias("customers"),
        money_sum("amount").alias("revenue")
    )


def monthly_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category, with its running total, month-over-month change and monthly rank."""
    tables = open_tables(spark, source)
    payments = tables.read("payment", "rental_id", "amount", "payment_date")
    valid_payments = payments.filter(
        F.col("amount").isNotNull() & F.col("payment_date").isNotNull()
    ).select("rental_id", "amount", truncate_to_month("payment_date").alias("month"))
    monthly = (
        lookup(valid_payments, *chains.payment_to_category(tables))
        .groupBy("category_id", "month")
        .agg(money_sum("amount").alias("revenue"))
    )
    # Window partitions stay small: one row per category and month, regardless of payment volume.
    category_window = Window.partitionBy("category_id").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(category_window), 1) == F.col(
        "month"
    )
    return monthly.withColumns(
        {
            "running_revenue": F.sum("revenue").over(category_window).cast(MONEY),
            "change": F.when(
                is_consecutive,
                F.col("revenue") - F.lag("revenue").over(category_window),
            ).cast(MONEY),
            "rnk": F.rank()
            .over(Window.partitionBy("month").orderBy(F.desc("revenue")))
            .cast("long"),
        }
    )


def store_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's daily and rolling 7-day revenue for every day from its first payment to its last.

    Payments are attributed to the store of the employee who processed them. Days without payments have 0 revenue.
    """
    tables = open_tables(spark, source)
    per_employee = (
        tables.read("payment", "staff_id", "payment_date", "amount")
        .filter(F.col("payment_date").isNotNull())
        .groupBy("staff_id", truncate_to_day("payment_date").alias("paid_on"))
        .agg(*sum_columns("amount"))
    )
    staff = tables.read("staff", "staff_id", "store_id").filter(
        F.col("store_id").isNotNull()
    )
    daily = (
        per_employee.join(staff, "staff_id")
        .groupBy("store_id", "paid_on")
        .agg(*sum_columns("amount"))
    )
    # Fill date gaps by expanding each payment date up to the next one. Windows hold one row per day.
    next_paid_on = F.lead("paid_on").over(
        Window.partitionBy("store_id").orderBy("paid_on")
    )
    gap_filled = (
        daily.withColumn("until", F.coalesce(F.date_sub(next_paid_on, 1), "paid_on"))
        .withColumn("day", F.explode(F.sequence("paid_on", "until")))
        .withColumn(
            "revenue",
            money_or_zero(F.when(F.col("day") == F.col("paid_on"), F.col("amount"))),
        )
    )
    window_7d = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return gap_filled.select(
        "store_id",
        "day",
        "revenue",
        F.sum("revenue").over(window_7d).cast(MONEY).alias("revenue_7d"),
    )


def film_revenue_concentration(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify films into ABC tiers using a running total in descending revenue order.

    Tier 'A' holds the films needed to reach `a_percent` of total revenue, 'B' the additional films
    needed to reach `b_percent`, and 'C' the rest. Films without positive revenue are excluded.
    """
    tables = open_tables(spark, source)
    films_with_revenue = chains.revenue_per_film(tables).filter(F.col("revenue") > 0)
    films = stage(films_with_revenue.join(tables.read("film", "film_id"), "film_id"))
    total_revenue = films.agg(money_sum("revenue")).scalar()
    preceding_revenue = F.col("before").cast(MONEY)
    return with_running_measures(
        films, [], [-F.col("revenue"), "film_id"], {"before": sum_before("revenue")}
    ).select(
        "film_id",
        "revenue",
        (preceding_revenue + F.col("revenue")).cast(MONEY).alias("running_revenue"),
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("tier"),
    )
