"""Stored revenue tables that are refreshed incrementally rather than rebuilt."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.columns import sum_columns
from reelbook.functions.money import MONEY, payment_totals
from reelbook.functions.times import (
    TimestampLike,
    is_before,
    is_within,
    truncate_to_month,
)
from reelbook.maintenance.marks import from_watermark, to_watermark
from reelbook.operators.joins import lookup
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder, scratch_scope, stage, stage_split
from reelbook.sources.schemas import table_schema
from reelbook.sources.tables import Source, Tables, open_tables
from reelbook.storage.tables import Batch, StoredTable

_PAYMENT_COLUMNS = ("rental_id", "amount", "payment_date", "recorded_at")


class MonthlyRevenue:
    """Payment count and revenue per category name and month, refreshed from newly recorded payments only.

    The table stores a watermark with its rows; payments recorded before it are never read again. Only the
    caller advances the watermark, so a mistyped or tied `recorded_at` cannot cause later rows to be skipped.
    Payments at or after the watermark, or with a null `recorded_at`, remain open: the table tracks which of
    them it has counted, and joins only the rest to their categories.
    """

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = f"category string, month date, payments bigint, revenue {MONEY}"
        self._table = StoredTable(
            spark,
            path,
            schema=f"{totals_schema}, {table_schema('payment', *_PAYMENT_COLUMNS)}, copies bigint",
        )

    def refresh(self, tables: Tables, cutoff: TimestampLike | None = None) -> None:
        """Add new payments recorded before `cutoff` and advance the watermark to it. If None, add all new payments.

        A late-arriving payment updates the month in which it was paid. A cutoff at or before the watermark is
        a no-op, so no further payments may arrive with a `recorded_at` before `cutoff`.
        """
        watermark = self._table.applied_batches().get("recorded_at", 0)
        if cutoff is not None and to_watermark(cutoff) <= watermark:
            return
        is_before_cutoff = (
            F.lit(True) if cutoff is None else is_before("recorded_at", cutoff)
        )
        incoming = tables.read("payment", *_PAYMENT_COLUMNS).filter(
            ~is_before("recorded_at", from_watermark(watermark)) & is_before_cutoff
        )
        counted = (
            self._table.read()
            .filter(F.isnotnull("copies"))
            .select(*_PAYMENT_COLUMNS, "copies")
        )
        new_payments = _exclude_counted_payments(
            incoming, counted.filter(is_before_cutoff)
        )
        # The category joins read the batch several times, so stage it to scan the source only once.
        with scratch_scope():
            if cutoff is None:
                # Rows with a null `recorded_at` can reference rentals of any age, so join them separately from recent rows.
                staged_batches = stage_split(new_payments, F.isnull("recorded_at"))
                open_payments, batch_marker = (
                    reduce(DataFrame.unionByName, staged_batches, counted),
                    None,
                )
            else:
                staged_batches = [stage(new_payments.drop("recorded_at"))]
                open_payments, batch_marker = counted.filter(~is_before_cutoff), Batch(
                    "recorded_at", to_watermark(cutoff)
                )
            revenue_rows = reduce(
                DataFrame.unionByName,
                (_join_payment_categories(tables, batch) for batch in staged_batches),
                self.read(),
            )
            totals = revenue_rows.groupBy("category", "month").agg(*payment_totals())
            self._table.replace(
                totals.unionByName(open_payments, allowMissingColumns=True),
                batch_marker,
            )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(F.isnull("copies"))
            .select("category", "month", "payments", "revenue")
        )


def category_revenue_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cuts: tuple[TimestampLike, ...] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Incrementally refresh monthly category revenue, with one batch per cutoff in `cuts` and one for the remainder.

    The result matches a full rebuild. Batches applied by an earlier run are skipped. Add a later cutoff
    periodically to limit the number of open payments being tracked.
    """
    tables = open_tables(spark, source)
    revenue = MonthlyRevenue(
        spark, resolve_output_folder(spark, output, "monthly-revenue")
    )
    for cutoff in (*cuts, None):
        revenue.refresh(tables, cutoff)
    return revenue.read()


class PaymentFacts:
    """Denormalized fact table with one row per payment row, partitioned by month, so reports need not repeat joins."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by="month")

    def exists(self) -> bool:
        return self._table.exists()

    def rebuild(self, tables: Tables) -> None:
        """Overwrite all month partitions, including the null partition for undated payments."""
        self._table.replace(_build_payment_facts(tables))

    def rewrite_month(self, tables: Tables, month: date) -> None:
        """Overwrite only the month partition containing the given date, reading only that month's payments."""
        month_start = month.replace(day=1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        payments = tables.read("payment").filter(
            is_within("payment_date", month_start, next_month_start)
        )
        self._table.replace_partitions(
            _build_payment_facts(chains.for_payment_batch(tables, payments)),
            [month_start],
        )

    def read(self) -> DataFrame:
        return self._table.read()


def revenue_fact_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    restate: date = date(2024, 6, 1),
) -> DataFrame:
    """Restate one month of the payment fact table and return the stored table. The first run builds it in full."""
    tables = open_tables(spark, source)
    facts = PaymentFacts(spark, resolve_output_folder(spark, output, "payment-facts"))
    if not facts.exists():
        facts.rebuild(tables)
    facts.rewrite_month(tables, restate)
    return facts.read()


def _exclude_counted_payments(incoming: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the incoming payments minus those already counted, with the remaining row count in `copies`."""
    payments = incoming.withColumn("copies", F.lit(1).cast("bigint"))
    if counted.isEmpty():
        return payments
    net_counts = (
        payments.unionByName(counted.withColumn("copies", -F.col("copies")))
        .groupBy(*_PAYMENT_COLUMNS)
        .agg(*sum_columns("copies"))
    )
    return net_counts.filter(F.col("copies") > 0)


def _join_payment_categories(tables: Tables, payments: DataFrame) -> DataFrame:
    """Return one row per payment and matching category, in the monthly revenue schema."""
    batch = payments.select(
        "rental_id",
        truncate_to_month("payment_date").alias("month"),
        F.col("copies").alias("payments"),
        (F.col("amount") * F.col("copies")).cast(MONEY).alias("revenue"),
    )
    joined = lookup(
        batch, *chains.payment_to_category(chains.for_payment_batch(tables, payments))
    )
    return joined.select("category", "month", "payments", "revenue")


def _build_payment_facts(tables: Tables) -> DataFrame:
    """Left join payments to their dimensions, keeping every payment. Null or unmatched keys give null attributes."""
    payments = tables.read(
        "payment", "payment_id", "payment_date", "customer_id", "rental_id", "amount"
    )
    enriched = lookup(
        payments.withColumn("month", truncate_to_month("payment_date")).drop(
            "payment_date"
        ),
        chains.rental_copies(tables),
        tables.read("inventory", "inventory_id", "film_id", "store_id"),
        tables.read("film", "film_id", "title", "rating"),
        how="left",
    )
    return enriched.select(
        "payment_id",
        "month",
        "customer_id",
        "store_id",
        "film_id",
        "title",
        "rating",
        "amount",
    )
