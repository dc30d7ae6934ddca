"""End-to-end nightly job: ingest both feeds, then export the standard reports from the updated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.concurrency import map_concurrently
from reelbook.exporting.batch import (
    STANDARD_LABELS,
    ExportedBatch,
    export_standard_reports,
)
from reelbook.maintenance.payments import PaymentLedger, TillArchive
from reelbook.maintenance.rentals import rental_change_merge
from reelbook.plans.standard import category_rental_ranks
from reelbook.scratch import resolve_output_folder
from reelbook.sources.schemas import REPORT_COLUMNS
from reelbook.sources.tables import Source, open_tables
from reelbook.storage.datasets import read_materialized


def nightly_refresh(
    spark: SparkSession,
    source: Source,
    feeds: Source | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply rental changes and till files to the stored replicas, and export all standard reports from them.

    `feeds` contains `rental_change` and `payment_import` and defaults to `source`, which is never modified.
    The job is idempotent, so it is safe to replay the same feeds or restart after an interruption. The result
    is read back from the output: revenue, ranked film count and total rentals of those films per category.
    """
    tables = open_tables(spark, source)
    feed_tables = tables if feeds is None else open_tables(spark, feeds)
    tables.require(REPORT_COLUMNS)
    changes = feed_tables.read("rental_change")
    lines = feed_tables.read("payment_import", "line_id", "file_name", "raw_line")
    output = resolve_output_folder(spark, output, "nightly")

    def refresh_rentals() -> DataFrame:
        return rental_change_merge(
            spark,
            tables.replacing(rental_change=changes),
            f"{output}/tables/rental",
            batches=1,
        )

    def refresh_payments() -> DataFrame:
        TillArchive(spark, f"{output}/tables/till_lines").load(lines)
        ledger = PaymentLedger(spark, f"{output}/tables/payment")
        ledger.start_from(tables.read("payment"))
        ledger.upsert(lines)
        return ledger.read()

    rentals, payments = map_concurrently(
        spark, lambda refresh: refresh(), [refresh_rentals, refresh_payments]
    )
    export_standard_reports(
        spark, tables.replacing(rental=rentals, payment=payments), output
    )
    ranks = ExportedBatch(spark, output).result(STANDARD_LABELS[category_rental_ranks])
    return (
        read_materialized(spark, "category_revenue", f"{output}/stored")
        .unionByName(ranks, allowMissingColumns=True)
        .groupBy("category")
        .agg(F.max("revenue"), F.count("rentals"), F.zeroifnull(F.sum("rentals")))
        .toDF("category", "revenue", "ranked_films", "rentals")
    )
