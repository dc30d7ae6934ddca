"""The fourteen standard reports on the film catalog, customers and revenue.

Sorting follows the relational database convention of treating null as the greatest value. An ID is
appended to low-cardinality sort keys to avoid skew: Spark never splits equal keys across partitions,
so a single task would otherwise sort every row with the most common price or length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.rentals import length_bucket
from reelbook.functions.text import email_domain, full_name
from reelbook.operators.averages import filter_above_mean
from reelbook.operators.joins import roll_up
from reelbook.operators.ranking import with_count_ranks
from reelbook.operators.sizing import reusable
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder
from reelbook.sources.tables import Source, open_tables
from reelbook.storage import datasets

# SQL definition of the `film_catalog` view, persisted for later runs.
FILM_CATALOG = """
    SELECT films.title, categories.name AS category, films.rental_rate, films.length
    FROM {film_category} AS links
    JOIN {category} AS categories USING (category_id)
    JOIN {film} AS films USING (film_id)
"""


def price_list(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the first `limit` films by title, with their daily price. Ties are broken by lowest price."""
    films = open_tables(spark, source).read("film", "title", "rental_rate")
    first_films = films.orderBy(
        F.asc_nulls_last("title"), F.asc_nulls_last("rental_rate")
    ).limit(limit)
    return first_films.toDF("Film Title", "Daily Price")


def title_search(
    spark: SparkSession,
    source: Source,
    prefix: str = "A",
    low: int = 60,
    high: int = 120,
) -> DataFrame:
    """Return films of `low` to `high` minutes whose title starts with `prefix` (case-sensitive), shortest first."""
    films = open_tables(spark, source).read("film", "film_id", "title", "length")
    matches = films.filter(
        F.col("title").startswith(prefix) & F.col("length").between(low, high)
    )
    return matches.orderBy("length", "film_id").select("title", "length")


def rating_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count films per age rating, highest count first. Nulls are not counted, so the null rating shows 0."""
    films = open_tables(spark, source).read("film", "rating")
    return (
        films.groupBy("rating")
        .agg(F.count("rating").alias("film_count"))
        .orderBy(F.desc("film_count"), "rating")
    )


def large_categories(
    spark: SparkSession, source: Source, more_than: int = 65
) -> DataFrame:
    """Return category names whose `film_category` row count exceeds `more_than`, largest first."""
    tables = open_tables(spark, source)
    links = tables.read("film_category", "category_id").withColumn(
        "film_count", F.lit(1)
    )
    counts = roll_up(
        links, chains.category_names(tables), by=["category"], add=["film_count"]
    )
    return counts.filter(F.col("film_count") > more_than).orderBy(
        F.desc("film_count"), "category"
    )


def film_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per film and category, sorted by category and title."""
    films = chains.categorised_films(open_tables(spark, source), "title")
    return films.orderBy(
        F.asc_nulls_last("category"), F.asc_nulls_last("title"), "film_id"
    ).select("title", "category")


def customer_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's uppercase full name and their email domain."""
    customers = open_tables(spark, source).read(
        "rental_customer", "first_name", "last_name", "email"
    )
    return customers.select(
        F.upper(full_name()).alias("customer_name"),
        email_domain("email").alias("email_domain"),
    )


def people_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return sorted actor and staff names, deduplicated within each role. A name in both roles appears twice."""
    tables = open_tables(spark, source)
    actors, staff = (
        tables.read(role, "first_name", "last_name").withColumn("type", F.lit(role))
        for role in ("actor", "staff")
    )
    return (
        actors.unionByName(staff)
        .distinct()
        .orderBy(F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name"))
    )


def length_buckets(
    spark: SparkSession, source: Source, low: int = 60, high: int = 120
) -> DataFrame:
    """Count films per length bucket: short, medium (`low` to `high` minutes), long or unknown."""
    films = open_tables(spark, source).read("film", "length")
    return films.groupBy(length_bucket(low, high).alias("length_bucket")).agg(
        F.count("*").alias("films")
    )


def above_average_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who spent more than the average paying customer, highest first. Totals are per customer ID."""
    totals = reusable(
        chains.customer_totals(open_tables(spark, source), "first_name", "last_name")
    )
    spenders = filter_above_mean(totals, "total").orderBy(
        F.desc("total"), "customer_id"
    )
    return spenders.select(full_name().alias("customer_name"), "total")


def above_average_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return films with an above-average rental rate, most expensive first."""
    films = open_tables(spark, source).read("film", "film_id", "title", "rental_rate")
    return (
        filter_above_mean(films, "rental_rate")
        .orderBy(F.desc("rental_rate"), "film_id")
        .select("title", "rental_rate")
    )


def category_rental_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every rented film by rental count within each of its categories.

    Grouping is by ID, so films with the same title and categories with the same name are not merged.
    """
    tables = open_tables(spark, source)
    films = chains.rentals_per_film(tables).join(
        tables.read("film", "film_id", "title"), "film_id"
    )
    ranked = with_count_ranks(
        films.join(chains.named_category_links(tables), "film_id"),
        ["category_id"],
        "rentals",
    )
    return ranked.select("category", "title", "rentals", "rnk")


def film_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return title, category, rental rate and length, with one row per film and category."""
    films = chains.categorised_films(
        open_tables(spark, source), "title", "rental_rate", "length"
    )
    return films.select("title", "category", "rental_rate", "length")


def catalog_by_category(
    spark: SparkSession,
    source: Source,
    category: str = "Comedy",
    store: str | None = None,
) -> DataFrame:
    """Publish the full `film_catalog` view and return one category's films, sorted by title.

    The view is persisted to the `store` folder, if given. For a catalog source, it is also created in that catalog.
    """
    tables = open_tables(spark, source)
    base_tables = ("film", "film_category", "category")
    datasets.publish_view(film_catalog(spark, tables), "film_catalog")
    if store:
        datasets.store_view(
            spark,
            FILM_CATALOG.format(**{name: name for name in base_tables}),
            "film_catalog",
            store,
        )
    if tables.in_catalog:
        query = FILM_CATALOG.format(
            **{name: tables.in_catalog(name) for name in base_tables}
        )
        datasets.publish_catalog_view(spark, query, tables.in_catalog("film_catalog"))
    films = (
        spark.table("film_catalog")
        .filter(F.col("category") == category)
        .drop("category")
    )
    # The view has no ID column, so use the partition ID as the sort tiebreaker for duplicate rows.
    with_partition_id = films.withColumn("task", F.spark_partition_id())
    return with_partition_id.orderBy(
        *map(F.asc_nulls_last, with_partition_id.columns)
    ).drop("task")


def top_category_revenue(
    spark: SparkSession, source: Source, limit: int = 5, store: str | None = None
) -> DataFrame:
    """Rebuild `category_revenue` for all categories in the `store` folder and return the top `limit` by revenue.

    A category whose payment amounts are all null has null revenue, which sorts first. For a catalog
    source, the materialized result is also registered as a table in that catalog.
    """
    tables = open_tables(spark, source)
    store = resolve_output_folder(spark, store, "stored")
    revenue = chains.revenue_per_category(tables).select("category", "revenue")
    materialized = datasets.rebuild_materialized(revenue, "category_revenue", store)
    if tables.in_catalog:
        datasets.publish_catalog_table(
            spark, "category_revenue", store, tables.in_catalog("category_revenue")
        )
    return materialized.orderBy(
        F.desc_nulls_first("revenue"), F.asc_nulls_last("category")
    ).limit(limit)


def most_rented_titles(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Snapshot the most rented titles as the session-scoped table `temp_rent` and return it.

    Films with the same title are aggregated together. Ties at the limit are broken by ascending title.
    """
    titles = chains.rentals_per_title(open_tables(spark, source))
    datasets.drop_snapshot(spark, "temp_rent")
    datasets.take_snapshot(
        titles.orderBy(F.desc("rentals"), F.asc_nulls_last("title")).limit(limit),
        "temp_rent",
    )
    return spark.table("temp_rent")


STANDARD_REPORTS = (
    price_list,
    title_search,
    rating_counts,
    large_categories,
    film_categories,
    customer_contacts,
    people_directory,
    length_buckets,
    above_average_spenders,
    above_average_prices,
    category_rental_ranks,
    catalog_by_category,
    top_category_revenue,
    most_rented_titles,
)
