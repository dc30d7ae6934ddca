"""Reports on customer attributes and behaviour."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.money import money_sum
from reelbook.functions.text import normalise_name, email_domain, trim_and_lower_ascii
from reelbook.functions.times import month_index, truncate_to_month
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import with_ranks
from reelbook.operators.sizing import reusable
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables


def customer_spend_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank paying customers by total spend, overall and within their home store, and assign deciles.

    Ties share the same rank and decile. Decile 1 holds the highest spenders.
    """
    totals = stage(chains.customer_totals(open_tables(spark, source), "store_id"))
    customer_count = totals.agg(F.count("*")).scalar()
    return (
        with_ranks(totals, "total", {"rnk": [], "store_rnk": ["store_id"]})
        .withColumn("customers", customer_count)
        .withColumn("decile", F.expr("1 + 10 * (rnk - 1) DIV customers").cast("int"))
        .select("customer_id", "store_id", "total", "rnk", "store_rnk", "decile")
    )


def email_domain_spending(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers, paying customers and revenue by email domain. Invalid addresses get a null domain."""
    tables = open_tables(spark, source)
    customer_totals = (
        tables.read("payment", "customer_id", "amount")
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("total"), F.lit(True).alias("has_paid"))
    )
    return (
        tables.read("rental_customer", "customer_id", "email")
        .select(
            "customer_id",
            F.nullif(trim_and_lower_ascii(email_domain("email")), F.lit("")).alias(
                "domain"
            ),
        )
        .join(customer_totals, "customer_id", "left")
        .groupBy("domain")
        .agg(
            F.count("*").alias("customers"),
            F.count("has_paid").alias("paying_customers"),
            money_sum("total").alias("revenue"),
        )
    )


def customer_favorite_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most rented category and its share of their rentals, breaking ties by lowest ID."""
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "customer_id", "inventory_id").filter(
        F.col("customer_id").isNotNull()
    )
    film_categories = (
        chains.named_category_links(tables)
        .groupBy("film_id")
        .agg(F.collect_list("category_id").alias("categories"))
    )
    # A rental counts in each of its film's categories, but only once (at position 0) in the customer's total.
    category_counts = (
        lookup(rentals, chains.copy_films(tables), reusable(film_categories))
        .select("customer_id", F.posexplode("categories").alias("place", "category_id"))
        .groupBy("customer_id", "category_id")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.col("place") == 0).alias("counted"),
        )
    )
    top_categories = category_counts.groupBy("customer_id").agg(
        F.min(F.struct(-F.col("rentals"), "category_id"))["category_id"].alias(
            "category_id"
        ),
        F.max("rentals").alias("rentals"),
        (F.max("rentals") / F.sum("counted")).alias("share"),
    )
    with_names = lookup(top_categories, chains.category_names(tables))
    return with_names.select(
        "customer_id", "category_id", "category", "rentals", "share"
    )


def shared_names_across_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Find names that occur in at least two of the actor, staff and customer tables, ignoring case."""
    tables = open_tables(spark, source)
    roles = {
        "actors": "actor",
        "staff_members": "staff",
        "customers": "rental_customer",
    }
    name_columns = ("first_name", "last_name")
    role_dfs = (
        tables.read(table, *name_columns).withColumn("role", F.lit(role))
        for role, table in roles.items()
    )
    return (
        reduce(DataFrame.unionByName, role_dfs)
        .withColumns({column: normalise_name(column) for column in name_columns})
        .dropna()
        .groupBy(*name_columns)
        .agg(*(F.count_if(F.col("role") == role).alias(role) for role in roles))
        .filter(sum((F.col(role) > 0).cast("int") for role in roles) >= 2)
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first rental."""
    rentals = (
        open_tables(spark, source).read("rental", "customer_id", "rental_date").dropna()
    )
    # The collected set is bounded by the number of calendar months, regardless of rental volume.
    active_counts = (
        rentals.groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("rental_date")).alias("months"))
        .withColumn("cohort", F.array_min("months"))
        .select("cohort", F.explode("months").alias("month"))
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(F.count("*").alias("active"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active") / F.col("cohort_size")
    )
