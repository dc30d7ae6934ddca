"""Reports on films, inventory and actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.money import MONEY, money_sum
from reelbook.functions.rentals import is_unreturned_at
from reelbook.functions.text import full_name
from reelbook.operators.averages import filter_above_group_mean
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import with_count_ranks
from reelbook.operators.running import with_running_measures, sum_before
from reelbook.operators.skew import sample_keys
from reelbook.plans import chains
from reelbook.sources.tables import Source, open_tables

# Age ratings that get their own column in the crosstab, keyed by column name.
RATING_COLUMNS = {"g": "G", "pg": "PG", "pg_13": "PG-13", "r": "R", "nc_17": "NC-17"}


def above_category_average_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per film and category where the film's rental rate exceeds the category average."""
    films = chains.categorised_films(open_tables(spark, source), "title", "rental_rate")
    prices = films.select("category_id", "film_id", "title", "rental_rate")
    return filter_above_group_mean(
        prices, "category_id", "rental_rate", mean="category_mean"
    )


def unrented_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return films that were never rented, with their copy count and total replacement cost."""
    tables = open_tables(spark, source)
    rented_copies = (
        tables.read("rental", "inventory_id").distinct().withColumn("lent", F.lit(True))
    )
    film_inventory = (
        chains.copy_films(tables)
        .join(rented_copies, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"), F.max("lent").alias("lent"))
    )
    copy_count = F.zeroifnull("copies")
    stock_value = (copy_count * F.col("replacement_cost")).cast(MONEY)
    return (
        tables.read("film", "film_id", "title", "replacement_cost")
        .join(film_inventory, "film_id", "left")
        .filter(F.col("lent").isNull())
        .select(
            "film_id",
            "title",
            copy_count.alias("copies"),
            stock_value.alias("stock_value"),
        )
    )


def actor_rental_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's film count, total rentals of those films, and rank by rentals."""
    tables = open_tables(spark, source)
    actor_stats = (
        lookup(
            tables.read("film_actor", "actor_id", "film_id"),
            chains.rentals_per_film(tables),
            how="left",
        )
        .groupBy("actor_id")
        .agg(F.count("*").alias("films"), F.sum("rentals").alias("rentals"))
    )
    actors = (
        tables.read("actor", "actor_id", "first_name", "last_name")
        .select("actor_id", full_name().alias("actor_name"))
        .join(actor_stats, "actor_id", "left")
        .fillna(0, ["films", "rentals"])
    )
    return with_count_ranks(actors, [], "rentals")


def film_fact_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per film with its categories, cast size, copies, rentals, last rental date and revenue.

    Each metric is aggregated to one row per film before the final joins to avoid fan-out.
    """
    tables = open_tables(spark, source)
    rental_totals = (
        tables.read("payment", "rental_id", "amount")
        .groupBy("rental_id")
        .agg(*sum_columns("amount"))
    )
    copy_stats = (
        tables.read("rental", "rental_id", "inventory_id", "rental_date")
        .join(rental_totals, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("rentals"),
            F.max("rental_date").alias("last_rented"),
            *sum_columns("amount")
        )
    )
    film_stats = (
        chains.copy_films(tables)
        .join(copy_stats, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("copies"),
            F.sum("rentals").alias("rentals"),
            F.max("last_rented").alias("last_rented"),
            money_sum("amount").alias("revenue"),
        )
    )
    categories = (
        chains.named_category_links(tables)
        .filter(F.col("category").isNotNull())
        .groupBy("film_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("category")), "|").alias(
                "categories"
            )
        )
    )
    cast_sizes = (
        tables.read("film_actor", "film_id")
        .groupBy("film_id")
        .agg(F.count("*").alias("cast_size"))
    )
    return (
        tables.read("film", "film_id", "title")
        .join(categories, "film_id", "left")
        .join(cast_sizes, "film_id", "left")
        .join(film_stats, "film_id", "left")
        .fillna(0, ["cast_size", "copies", "rentals"])
    )


def category_rating_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals per category name, pivoted by age rating. Null or unknown ratings count as `other`."""
    tables = open_tables(spark, source)
    rental_counts = (
        chains.rentals_per_film(tables)
        .join(tables.read("film", "film_id", "rating"), "film_id")
        .join(chains.category_links(tables), "film_id")
        .groupBy(
            "category_id",
            F.when(
                F.col("rating").isin(*RATING_COLUMNS.values()), F.col("rating")
            ).alias("rating"),
        )
        .agg(F.sum("rentals").alias("rentals"))
    )
    conditions = {
        name: F.col("rating") == rating for name, rating in RATING_COLUMNS.items()
    }
    conditions |= {"other": F.col("rating").isNull(), "total": F.lit(True)}
    return (
        chains.category_names(tables)
        .join(rental_counts, "category_id", "left")
        .groupBy("category")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(cond, F.col("rentals")))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def film_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rented film's copy count, peak concurrent rentals, and the time that peak was first reached.

    A rental is active over [`rental_date`, `return_date`), or indefinitely if it has no return date.
    A return and a rental at the same timestamp do not overlap.
    """
    tables = open_tables(spark, source)
    copies = chains.copy_films(tables).filter(F.col("film_id").isNotNull())
    rentals = tables.read(
        "rental", "rental_id", "inventory_id", "rental_date", "return_date"
    ).filter(F.col("rental_date").isNotNull() & is_unreturned_at(F.col("rental_date")))
    events = (
        lookup(rentals, copies)
        .select(
            "film_id",
            "rental_id",
            F.stack(F.lit(2), "rental_date", F.lit(1), "return_date", F.lit(-1)).alias(
                "at", "step"
            ),
        )
        .filter(F.col("at").isNotNull())
    )
    running_counts = with_running_measures(
        events,
        ["film_id"],
        ["at", "step", "rental_id"],
        {"out_before": sum_before("step")},
        sample=sample_keys(rentals).join(copies, "inventory_id"),
    )
    peak_sort_key = F.struct((-F.col("out_before") - 1).alias("negated_out"), "at")
    peaks = (
        running_counts.filter(F.col("step") == 1)
        .groupBy("film_id")
        .agg(F.min(peak_sort_key).alias("peak"))
    )
    return peaks.join(
        copies.groupBy("film_id").agg(F.count("*").alias("copies")), "film_id"
    ).select(
        "film_id",
        "copies",
        (-F.col("peak.negated_out")).alias("peak_out"),
        F.col("peak.at").alias("peak_at"),
    )
