"""Join paths and aggregations shared by multiple reports.

Arrows show many-to-one relationships::

    rental_customer <- payment -> rental -> inventory -> film <- film_category -> category

Rows with a null or unmatched join key are dropped. Payment rows are not deduplicated,
and a film counts in full in each of its categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.money import MONEY, money_sum
from reelbook.operators.joins import lookup, prune_to_key_range, roll_up
from reelbook.sources.tables import Tables


def rental_copies(tables: Tables) -> DataFrame:
    """Return the mapping from `rental_id` to `inventory_id`."""
    return tables.read("rental", "rental_id", "inventory_id")


def copy_films(tables: Tables) -> DataFrame:
    """Return the mapping from `inventory_id` to `film_id`."""
    return tables.read("inventory", "inventory_id", "film_id")


def category_links(tables: Tables) -> DataFrame:
    """Return all film-category pairs, including those with no match in the category table."""
    return tables.read("film_category", "film_id", "category_id")


def category_names(tables: Tables) -> DataFrame:
    """Return each `category_id` with its name as `category`."""
    return tables.read("category", "category_id", "name").withColumnRenamed(
        "name", "category"
    )


def named_category_links(tables: Tables) -> DataFrame:
    """Return `film_id`, `category_id` and `category` for film-category pairs whose category exists."""
    return lookup(category_links(tables), category_names(tables))


def rental_to_category(tables: Tables) -> list[DataFrame]:
    """Return the lookup tables on the join path from `inventory_id` to categories."""
    return [copy_films(tables), category_links(tables), category_names(tables)]


def payment_to_category(tables: Tables) -> list[DataFrame]:
    """Return the lookup tables on the join path from `rental_id` to categories."""
    return [rental_copies(tables), *rental_to_category(tables)]


def for_payment_batch(tables: Tables, payments: DataFrame) -> Tables:
    """Return the tables with `payment` replaced by a batch and `rental` pruned to the batch's `rental_id` range."""
    rentals = prune_to_key_range(
        tables.read("rental"), payments.select("rental_id").dropna()
    )
    return tables.replacing(payment=payments, rental=rentals)


def categorised_films(tables: Tables, *film_columns: str) -> DataFrame:
    """Return one row per film-category pair whose film and category both exist, including `film_columns`."""
    return lookup(
        category_links(tables),
        category_names(tables),
        tables.read("film", "film_id", *film_columns),
    )


def rentals_per_film(tables: Tables) -> DataFrame:
    """Count `rentals` per `film_id`, omitting films with no rentals."""
    rentals = tables.read("rental", "inventory_id").withColumn("rentals", F.lit(1))
    return roll_up(
        rentals,
        copy_films(tables).filter(F.col("film_id").isNotNull()),
        by=["film_id"],
        add=["rentals"],
    )


def rentals_per_title(tables: Tables) -> DataFrame:
    """Count `rentals` per rented `title`, combining films with the same title."""
    titles = tables.read("film", "film_id", "title")
    return (
        rentals_per_film(tables)
        .join(titles, "film_id")
        .groupBy("title")
        .agg(*sum_columns("rentals"))
    )


def revenue_per_film(tables: Tables) -> DataFrame:
    """Return `revenue` for each `film_id` with at least one non-null payment amount."""
    payments = tables.read("payment", "rental_id", "amount")
    totals = roll_up(
        payments,
        rental_copies(tables),
        copy_films(tables),
        by=["film_id"],
        add=["amount"],
    )
    return totals.dropna().select(
        "film_id", F.col("amount").cast(MONEY).alias("revenue")
    )


def revenue_per_category(tables: Tables) -> DataFrame:
    """Return `payments` and `revenue` for each `category` with payments, combining categories with the same name."""
    payments = tables.read("payment", "rental_id", "amount").withColumn(
        "payments", F.lit(1)
    )
    totals = roll_up(
        payments,
        *payment_to_category(tables),
        by=["category"],
        add=["payments", "amount"]
    )
    return totals.select(
        "category", "payments", F.col("amount").cast(MONEY).alias("revenue")
    )


def customer_totals(tables: Tables, *customer_columns: str) -> DataFrame:
    """Return the `total` paid and `customer_columns` for each existing customer with a non-null payment amount."""
    totals = (
        tables.read("payment", "customer_id", "amount")
        .filter(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("total"))
    )
    return totals.join(
        tables.read("rental_customer", "customer_id", *customer_columns), "customer_id"
    )


def personal_customer_films(tables: Tables) -> DataFrame:
    """Return distinct (`customer_id`, `film_id`) pairs for personal accounts; others represent multiple people."""
    customers = tables.read("rental_customer", "customer_id", "account_type")
    personal_accounts = customers.filter(F.col("account_type") == "personal").select(
        "customer_id"
    )
    film_rentals = lookup(
        tables.read("rental", "customer_id", "inventory_id"),
        personal_accounts,
        copy_films(tables),
    )
    return film_rentals.select("customer_id", "film_id").dropna().distinct()
