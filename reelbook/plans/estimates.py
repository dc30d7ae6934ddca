"""Approximate reports that trade a known error for much lower memory or compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.money import money_or_zero
from reelbook.functions.times import truncate_to_month
from reelbook.operators.joins import lookup, roll_up
from reelbook.operators.sizing import has_row_index
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder
from reelbook.sources.tables import Source, open_tables
from reelbook.storage.tables import StoredTable

# A HyperLogLog sketch with 2^14 registers takes about 8 kB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A frequent items sketch with m counters has a maximum error of 3.5 / m of the total count.
COUNTERS_PER_SHARE = 16


def renter_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact `rentals` count and a bounded-size HLL `sketch` of customers per category and month."""
    tables = open_tables(spark, source)
    rentals = tables.read(
        "rental", "inventory_id", "customer_id", "rental_date"
    ).dropna()
    monthly = rentals.select(
        "inventory_id", "customer_id", truncate_to_month("rental_date").alias("month")
    )
    return (
        lookup(monthly, *chains.rental_to_category(tables))
        .groupBy("category_id", "month")
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def combine_renter_sketches(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Roll up rental counts and distinct customer estimates to a coarser grain without rereading rentals."""
    return sketches.groupBy(*group_columns).agg(
        F.sum("rentals").alias("rentals"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def approx_distinct_renters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category to within 5%, both monthly and overall (null `month`).

    The monthly sketches are written to `output`, and all results are derived from the stored sketches.
    """
    table = StoredTable(spark, resolve_output_folder(spark, output, "renter-sketches"))
    table.replace(renter_sketches(spark, source))
    sketches = table.read()
    monthly = sketches.select(
        "category_id",
        "month",
        "rentals",
        F.hll_sketch_estimate("sketch").alias("customers"),
    )
    return monthly.unionByName(
        combine_renter_sketches(sketches, "category_id"), allowMissingColumns=True
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    percents: tuple[int, ...] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate customer spend percentiles per home store. Each value is an actual total at an approximate rank."""
    quantiles = [percent / 100 for percent in percents]
    return (
        chains.customer_totals(open_tables(spark, source), "store_id")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("total", quantiles, PERCENTILE_ACCURACY).alias("spend"),
        )
        .withColumn("percent", F.lit(list(percents)))
        .select("store_id", "customers", F.inline(F.arrays_zip("percent", "spend")))
        .select("store_id", "percent", "customers", "spend")
    )


def approx_popular_titles(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find titles with at least 1 / `one_in` of all rentals, without counting every title.

    A single pass builds a mergeable frequent items sketch and counts the total. The error is under a quarter
    of the threshold, so all qualifying titles are returned and none below half the threshold is.
    """
    tables = open_tables(spark, source)
    films = tables.read("film", "film_id", "title").filter(F.col("title").isNotNull())
    film_rentals = lookup(
        tables.read("rental", "inventory_id"), chains.copy_films(tables), films
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("title"),
        F.lit(2 * one_in),
        F.lit(COUNTERS_PER_SHARE * one_in),
    )
    sketch = film_rentals.agg(
        top_k.alias("titles"), F.count("*").alias("total_rentals")
    )
    titles = sketch.select(
        F.inline("titles").alias("title", "rentals"), "total_rentals"
    )
    return titles.filter(F.col("rentals") * one_in >= 0.75 * F.col("total_rentals"))


def sampled_category_revenue(
    spark: SparkSession, source: Source, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate revenue per category by scaling up a random 1 / `one_in` sample of payment rows."""
    tables = open_tables(spark, source)
    payments = _sample_payments(
        tables.read("payment", "payment_id", "rental_id", "amount"), one_in, seed
    )
    sample_totals = roll_up(
        payments.filter(F.col("amount").isNotNull()).select(
            "rental_id", "amount", F.lit(1).alias("sampled")
        ),
        chains.rental_copies(tables),
        chains.copy_films(tables),
        chains.category_links(tables),
        by=["category_id"],
        add=["sampled", "amount"],
    )
    return (
        tables.read("category", "category_id")
        .join(sample_totals, "category_id", "left")
        .fillna(0, ["sampled"])
        .select(
            "category_id",
            "sampled",
            money_or_zero(F.col("amount") * one_in).alias("revenue"),
        )
    )


def _sample_payments(payments: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Return a deterministic Bernoulli sample in which duplicate rows are also sampled independently.

    The Parquet row index distinguishes duplicates and does not depend on how the cluster splits
    the files. Other sources have no row index, so their duplicates are counted and numbered first.
    """
    if has_row_index(payments):
        indexed = payments
        hash_columns = ["payment_id", "_metadata.file_name", "_metadata.row_index"]
    else:
        indexed = (
            payments.groupBy(payments.columns)
            .count()
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        )
        hash_columns = [*payments.columns, "copy"]
    return indexed.filter(
        F.pmod(F.xxhash64(F.lit(seed), *hash_columns), F.lit(one_in)) == 0
    ).select(*payments.columns)
