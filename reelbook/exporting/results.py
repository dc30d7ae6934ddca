"""Export a single result under a label.

Files are published directly to `<output>/<label>` for external tools to read. A new export replaces
the previous one only when it is complete, so a failed export leaves the previous one readable.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.exporting.folders import publishing
from reelbook.exporting.formats import validate_label, read_result, write_result
from reelbook.files import Location
from reelbook.operators.joins import lookup
from reelbook.operators.sizing import reusable
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder
from reelbook.sources.tables import Source, open_tables


def export_result(
    df: DataFrame, output: str, label: str, file_format: str = "parquet"
) -> str:
    """Export a DataFrame under a label, replacing any previous export, and return the export path."""
    validate_label(label)
    with publishing(df.sparkSession, output, label) as staging:
        write_result(df, staging / label, file_format)
    return f"{output}/{label}"


def read_export(spark: SparkSession, output: str, label: str) -> DataFrame:
    """Read the current export for a label, using its stored schema."""
    validate_label(label)
    return read_result(spark, Location(spark, output) / label)


def with_row_numbers(export_df: DataFrame) -> DataFrame:
    """Add a 1-based `row_no` column to a Parquet export, ordering its files by name.

    Avoids a global sort by adding each row's index within its file to that file's starting offset.
    """
    indexed_df = export_df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
        "*",
    )
    # The window has one row per file. Sort by path length first because part numbers can exceed their padding.
    file_window = Window.partitionBy(F.regexp_replace("_file", "[^/]*$", "")).orderBy(
        F.length("_file"), "_file"
    )
    offsets_df = (
        indexed_df.groupBy("_file")
        .agg(F.count("*").alias("_rows"))
        .select(
            "_file",
            (F.sum("_rows").over(file_window) - F.col("_rows") + 1).alias("_start"),
        )
    )
    joined_df = lookup(indexed_df, reusable(offsets_df))
    return joined_df.select(
        (F.col("_start") + F.col("_index")).alias("row_no"), "*"
    ).drop("_file", "_index", "_start")


def export_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the sorted catalog as Parquet under the label 'catalog' and read it back.

    `row_no` is each row's position across the files, which matches the sort order.
    """
    output = resolve_output_folder(spark, output, "exports")
    columns = ["category", "title", "rental_rate", "length"]
    films = chains.categorised_films(open_tables(spark, source), *columns[1:])
    export_result(
        films.orderBy(*map(F.asc_nulls_last, columns), "film_id").select(*columns),
        output,
        "catalog",
    )
    return with_row_numbers(read_export(spark, output, "catalog"))


def export_films(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all films with their descriptions as CSV under the label 'films' and read them back."""
    output = resolve_output_folder(spark, output, "exports")
    columns = ["film_id", "title", "description", "rental_rate", "length", "rating"]
    export_result(
        open_tables(spark, source).read("film", *columns), output, "films", "csv"
    )
    return read_export(spark, output, "films")
