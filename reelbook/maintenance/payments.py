"""Ingest payment files from the tills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup, prune_to_key_range, anti_join
from reelbook.operators.sizing import reusable
from reelbook.scratch import resolve_output_folder
from reelbook.sources.schemas import table_schema
from reelbook.sources.tables import Source, open_tables
from reelbook.sources.till_lines import FIELDS, STATUS_OK, parse_till_lines
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import StoredTable


class TillArchive:
    """Archive of all till lines: valid ones parsed into `payments`, invalid ones in `quarantine` with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        self.payments = StoredTable(
            spark,
            f"{folder}/payments",
            schema=f"line_id bigint, {table_schema('payment', *FIELDS)}",
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            schema=f"{table_schema('payment_import')}, reason string",
        )

    def load(self, lines: DataFrame) -> None:
        """Parse and append the lines. Each table skips existing line ids, so reloads and restarts add no duplicates."""
        parsed = reusable(parse_till_lines(lines))
        is_valid = F.col("status") == STATUS_OK
        valid_lines = parsed.filter(is_valid).select("line_id", *FIELDS)
        invalid_lines = parsed.filter(~is_valid).select(
            "line_id", "file_name", "raw_line", F.col("status").alias("reason")
        )
        for table, df in (
            (self.payments, valid_lines),
            (self.quarantine, invalid_lines),
        ):
            table.append(
                anti_join(df, prune_to_key_range(table.read().select("line_id"), df))
            )

    def outcomes(self) -> DataFrame:
        """Return one row per archived line with its status and, for valid lines, the parsed fields."""
        valid_lines = self.payments.read().select(
            "line_id", F.lit(STATUS_OK).alias("status"), *FIELDS
        )
        invalid_lines = self.quarantine.read().select(
            "line_id", F.col("reason").alias("status")
        )
        return valid_lines.unionByName(invalid_lines, allowMissingColumns=True)


class PaymentLedger:
    """The latest version of each payment. `line_id` identifies the till line that last wrote the row, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["payment_id"])

    def start_from(self, payments: DataFrame) -> None:
        """Initialize the ledger with the deduplicated payments, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                payments.select(*FIELDS)
                .distinct()
                .withColumn("line_id", F.lit(None).cast("long"))
            )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert the valid lines. Each payment takes all its values from the highest `line_id` ever seen for it."""
        valid_lines = (
            parse_till_lines(lines)
            .filter(F.col("status") == STATUS_OK)
            .select(*FIELDS, "line_id")
        )
        self._table.upsert(
            self._table.newer_than_stored(reusable(valid_lines), "line_id")
        )

    def read(self) -> DataFrame:
        return self._table.read()


def payment_file_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load till lines into a typed table, quarantine invalid ones, and return the status of every line."""
    archive = TillArchive(spark, resolve_output_folder(spark, output, "till-archive"))
    archive.load(
        open_tables(spark, source).read(
            "payment_import", "line_id", "file_name", "raw_line"
        )
    )
    return archive.outcomes()


def payment_file_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected till payments into a stored payment table, and return that table.

    `action` indicates whether a row was 'inserted', 'updated' or 'unchanged' compared with the source.
    """
    tables = open_tables(spark, source)
    payments = tables.read("payment", *FIELDS)
    ledger = PaymentLedger(spark, resolve_output_folder(spark, output, "payment-book"))
    ledger.start_from(payments)
    ledger.upsert(tables.read("payment_import", "line_id", "raw_line"))

    # Only upserted rows can differ from the source, so most of the table skips the join.
    stored = ledger.read()
    unchanged = stored.filter(F.col("line_id").isNull()).select(
        *FIELDS, F.lit("unchanged").alias("action")
    )
    upserted = reusable(stored.filter(F.col("line_id").isNotNull()))
    originals = lookup(payments, upserted.select("payment_id")).select(
        "payment_id", F.struct(*FIELDS).alias("original")
    )
    original = F.col("original")
    action = (
        F.when(original.isNull(), "inserted")
        .when(original == F.struct(*FIELDS), "unchanged")
        .otherwise("updated")
    )
    classified = upserted.join(originals.distinct(), "payment_id", "left").select(
        *FIELDS, action.alias("action")
    )
    return unchanged.unionByName(classified)
