"""Market basket analysis of customer rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.cooccurrence import top_cooccurrences
from reelbook.operators.joins import lookup
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables


def also_rented_films(
    spark: SparkSession, source: Source, limit: int = 5, min_customers: int = 2
) -> DataFrame:
    """Return the top co-rented films for each film, with the exact number of shared customers.

    Only personal accounts are included, since other account types represent multiple people.
    """
    film_pairs = top_cooccurrences(
        chains.personal_customer_films(open_tables(spark, source)), limit, min_customers
    )
    return film_pairs.toDF("film_id", "position", "other_film_id", "customers")


def category_association_rules(
    spark: SparkSession,
    source: Source,
    support_percent: int = 5,
    confidence_percent: int = 50,
) -> DataFrame:
    """Mine category association rules with antecedent `if_id` (and optionally `and_id`) and consequent `then_id`.

    `confidence` is P(consequent | antecedent) over customers, and `lift` is confidence / P(consequent). A rule
    must cover at least `support_percent` of all customers and reach `confidence_percent`.
    """
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "customer_id", "inventory_id").dropna()
    # Basket size is bounded by the number of categories, and identical baskets are processed once.
    baskets = stage(
        lookup(rentals, chains.copy_films(tables), chains.category_links(tables))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("category_id")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )
    total_customers = baskets.agg(F.sum("customers")).first()[0] or 0
    itemsets = stage(
        _frequent_itemsets(baskets, least=-(-total_customers * support_percent // 100))
    )
    rules = (
        itemsets.filter(F.size("categories") > 1)
        .withColumn("then_id", F.explode("categories"))
        .withColumns(
            {
                "given": F.array_remove("categories", F.col("then_id")),
                "then": F.array("then_id"),
            }
        )
        .join(itemsets.toDF("given", "with_given"), "given")
        .join(itemsets.toDF("then", "with_then"), "then")
        .filter(F.col("customers") * 100 >= F.col("with_given") * confidence_percent)
    )
    confidence = F.col("customers") / F.col("with_given")
    return rules.select(
        F.get("given", 0).alias("if_id"),
        F.get("given", 1).alias("and_id"),
        "then_id",
        "customers",
        confidence.alias("confidence"),
        (confidence * total_customers / F.col("with_then")).alias("lift"),
    )


def _frequent_itemsets(baskets: DataFrame, least: int) -> DataFrame:
    """Return sorted itemsets of one to three `categories` with a support count (`customers`) of `least` or more.

    Infrequent categories are pruned first, since no itemset containing them can be frequent.
    """
    support = F.sum("customers").alias("customers")
    is_frequent = F.col("customers") >= least
    items = (
        baskets.select(F.explode("basket").alias("a"), "customers")
        .groupBy("a")
        .agg(support)
        .filter(is_frequent)
    )
    optional_item = F.explode(F.array_append("basket", F.lit(None).cast("long")))
    return (
        baskets.withColumn(
            "basket",
            F.array_intersect("basket", items.agg(F.collect_list("a")).scalar()),
        )
        .withColumn("a", F.explode("basket"))
        .withColumn("b", optional_item)
        .filter(F.col("b").isNull() | (F.col("a") < F.col("b")))
        .withColumn("c", optional_item)
        .filter(F.col("c").isNull() | (F.col("b") < F.col("c")))
        .groupBy("a", "b", "c")
        .agg(support)
        .filter(is_frequent)
        .select(
            F.array_compact(F.array("a", "b", "c")).alias("categories"), "customers"
        )
    )
