"""Data quality audits for the source tables that the reports depend on."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.money import MONEY, money_or_zero
from reelbook.functions.times import seconds
from reelbook.operators.joins import lookup
from reelbook.operators.running import previous, with_running_measures
from reelbook.operators.skew import sample_keys
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.schemas import REPORT_COLUMNS
from reelbook.sources.tables import Source, Tables, open_tables

# Foreign keys that the reports join on, as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("payment", "customer_id", "rental_customer"),
    ("payment", "rental_id", "rental"),
    ("rental", "inventory_id", "inventory"),
    ("inventory", "film_id", "film"),
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
)


def source_table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and exact distinct counts for every column that the standard reports require.

    A table missing a required column raises an error; extra columns are ignored.
    """
    tables = open_tables(spark, source)
    profiles = (
        _profile_table(table, tables.read(table, *columns))
        for table, columns in REPORT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def join_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows an inner join drops on each side and the maximum rows per key."""
    tables = open_tables(spark, source)
    return reduce(
        DataFrame.unionByName,
        (_audit_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile category revenue with payments received.

    Payments are grouped by the outcome of joining them to categories. `paid` is the amount received and
    `reported` is the amount in the category reports: zero if unmatched, otherwise counted once per category.
    """
    tables = open_tables(spark, source)
    category_counts = (
        chains.named_category_links(tables)
        .groupBy("film_id")
        .agg(F.count("*").alias("links"))
    )
    join_steps = {
        "no_rental": ("rental_id", chains.rental_copies(tables)),
        "no_copy": ("inventory_id", chains.copy_films(tables)),
        "no_category": ("film_id", category_counts),
    }
    # Pre-aggregate by key before each join. Measures of unmatched rows move to per-outcome columns.
    df = tables.read("payment", "rental_id", "amount").withColumn("payments", F.lit(1))
    measures = ["payments", "amount"]
    unmatched_columns = []
    is_unmatched = F.col("found").isNull()
    for outcome, (key, parent) in join_steps.items():
        unmatched_measures = {
            f"{outcome}_{name}": F.when(is_unmatched, F.col(name)) for name in measures
        }
        df = (
            df.groupBy(key)
            .agg(*sum_columns(*measures, *unmatched_columns))
            .join(parent.withColumn("found", F.lit(True)), key, "left")
            .withColumns(
                unmatched_measures
                | {name: F.when(~is_unmatched, F.col(name)) for name in measures}
            )
            .drop("found")
        )
        unmatched_columns += unmatched_measures

    def to_struct(outcome: Column, prefix: str = "") -> Column:
        return F.struct(
            outcome.alias("outcome"),
            *(F.col(prefix + name).alias(name) for name in measures),
        )

    matched = to_struct(
        F.when(F.col("links") == 1, "one_category").otherwise("several_categories")
    )
    return (
        df.select(
            "links",
            F.inline(
                F.array(
                    matched,
                    *(to_struct(F.lit(name), f"{name}_") for name in join_steps),
                )
            ),
        )
        .filter(F.col("payments").isNotNull())
        .groupBy("outcome")
        .agg(
            *sum_columns("payments"),
            money_or_zero(F.sum("amount")).alias("paid"),
            money_or_zero(F.sum(F.col("amount") * F.col("links"))).alias("reported"),
        )
    )


def duplicate_payment_audit(
    spark: SparkSession, source: Source, within_seconds: int = 300
) -> DataFrame:
    """Find payments that inflate revenue: exact duplicate rows and double charges.

    A double charge follows the previous payment with the same customer, rental and amount by at most
    `within_seconds`. `duplicate_of` holds the ID of that earlier payment.
    """
    charge_keys = ["customer_id", "rental_id", "amount"]
    raw_payments = open_tables(spark, source).read(
        "payment", "payment_id", *charge_keys, "payment_date"
    )
    # A payment with a null field cannot be a double charge, so it gets its own window partition.
    is_complete = reduce(
        lambda acc, name: acc & F.col(name).isNotNull(),
        [*charge_keys, "payment_date"],
        F.lit(True),
    )
    incomplete_payment_id = F.when(~is_complete, F.col("payment_id"))
    payments = (
        raw_payments.groupBy(*raw_payments.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "alone": incomplete_payment_id,
                "this": F.struct("payment_date", "payment_id"),
            }
        )
    )
    with_previous = with_running_measures(
        payments,
        [*charge_keys, "alone"],
        ["this.payment_date", "payment_id"],
        {"before": previous("this")},
        sample=sample_keys(raw_payments).withColumn("alone", incomplete_payment_id),
    )
    is_double_charge = F.col("this.payment_date") - F.col(
        "before.payment_date"
    ) <= seconds(within_seconds)
    return with_previous.select(
        "payment_id",
        "copies",
        F.when(is_double_charge, F.col("before.payment_id")).alias("duplicate_of"),
        "amount",
    ).filter((F.col("copies") > 1) | F.col("duplicate_of").isNotNull())


def slipped_decimal_audit(
    spark: SparkSession, source: Source, times_rarer: int = 20
) -> DataFrame:
    """Find payments that were probably entered without a decimal point, with the likely intended amount.

    An amount is flagged if 1/100 of it occurs at least `times_rarer` times as often (e.g. 2.99 versus
    299.00). This needs no price list and avoids flagging rare but legitimate large amounts.
    """
    payments = (
        open_tables(spark, source)
        .read("payment", "payment_id", "amount")
        .filter(F.col("amount") != 0)
    )
    counts = stage(payments.groupBy("amount").agg(F.count("*").alias("seen")))
    pairs = counts.join(
        counts.toDF("likely_amount", "meant_seen"),
        F.col("amount") == F.col("likely_amount") * 100,
    )
    suspect_amounts = pairs.filter(
        F.col("seen") * times_rarer <= F.col("meant_seen")
    ).select("amount", "likely_amount")
    flagged_payments = lookup(payments, stage(suspect_amounts)).distinct()
    return flagged_payments.select(
        "payment_id", F.col("amount").cast(MONEY), F.col("likely_amount").cast(MONEY)
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile all columns of a table in a single scan."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _audit_foreign_key(tables: Tables, child: str, key: str, parent: str) -> DataFrame:
    key_counts = tables.read(child, key).groupBy(key).agg(F.count("*").alias("uses"))
    joined = key_counts.join(
        tables.read(parent, key).withColumn("known", F.lit(True)), key, "full"
    )
    has_key = F.col(key).isNotNull()
    metrics = {
        "child_rows": F.sum("uses"),
        "null_keys": F.sum(F.when(~has_key, F.col("uses"))),
        "orphan_rows": F.sum(F.when(has_key & F.col("known").isNull(), F.col("uses"))),
        "unused_parents": F.count_if(F.col("uses").isNull()),
        "max_rows_per_key": F.max(F.when(has_key, F.col("uses"))),
    }
    return joined.agg(
        F.lit(f"{child}.{key}").alias("link"),
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()),
    )
