"""Export a batch of reports with a per-report status summary.

Every run publishes to the same paths, which external tools can read directly::

    <output>/summary/
    <output>/results/<label>/

A run replaces the previous one only after it is fully written, and the summary exists only
alongside results from the same run. An interrupted run is safe to retry.
"""

import logging
import time
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import cached_property, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.concurrency import DEFAULT_CONCURRENCY, map_concurrently
from reelbook.exporting.folders import publishing
from reelbook.exporting.formats import (
    validate_format,
    validate_label,
    read_result,
    write_result,
)
from reelbook.files import Location
from reelbook.operators.sizing import is_small
from reelbook.plans import chains
from reelbook.plans.custom import REVENUE_REPORTS, SqlReport, StatementReport
from reelbook.plans.standard import (
    STANDARD_REPORTS,
    catalog_by_category,
    top_category_revenue,
)
from reelbook.plans.workspace import Parameters, SqlWorkspace
from reelbook.scratch import cached, resolve_output_folder
from reelbook.sources.schemas import REPORT_COLUMNS
from reelbook.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SUMMARY_SCHEMA = "position int, question string, rows_returned bigint, execution_time double, status string, error string"
STANDARD_LABELS = {
    report: f"Exercise {position}"
    for position, report in enumerate(STANDARD_REPORTS, start=1)
}

Report = Callable[[], DataFrame]


class ReportOutcome(NamedTuple):
    """A report's row count and elapsed time, or its error message if it failed."""

    rows: int = 0
    seconds: float = 0.0
    error: str | None = None


class ExportedBatch:
    """Reader for the latest completed run in an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._root = Location(spark, output)
        if not (self._root / "summary").exists():
            raise FileNotFoundError(f"{output} holds no complete run")

    @cached_property
    def labels(self) -> list[str]:
        """Labels of the successful reports, in batch order."""
        return [
            row.question
            for row in sorted(self.summary().collect())
            if row.status == SUCCESS
        ]

    def result(self, label: str) -> DataFrame:
        """Read the exported result of a successful report."""
        validate_label(label)
        return read_result(self._spark, self._root / f"results/{label}")

    def summary(self) -> DataFrame:
        """Return one row per report, with schema `SUMMARY_SCHEMA`. `question` is the report label."""
        return read_result(self._spark, self._root / "summary")

    def totals(self) -> DataFrame:
        """Return a single row of report counts: `succeeded`, `failed` and `total`."""
        return self.summary().agg(
            F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
            F.count("*").alias("total"),
        )


def export_batch(
    spark: SparkSession,
    reports: Mapping[str, Report],
    output: str,
    file_format: str = "parquet",
    concurrency: int = DEFAULT_CONCURRENCY,
) -> ExportedBatch:
    """Build and write each report under its label, then the summary, replacing the previous run.

    Failures during planning or execution are logged and recorded in the summary without
    stopping the other reports. Up to `concurrency` reports run at a time, so they must
    not depend on one another.
    """
    validate_format(file_format)
    for label in reports:
        validate_label(label)

    def export_report(staging: Location, label: str) -> ReportOutcome:
        start_time = time.perf_counter()
        try:
            row_count = write_result(
                reports[label](),
                temp_folder := staging / f"unfinished/{label}",
                file_format,
            )
            temp_folder.move_to(staging / f"results/{label}")
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}".splitlines()[0]
            log.error("%s failed: %s", label, error_message)
            log.debug("Where %s failed", label, exc_info=True)
            return ReportOutcome(error=error_message)
        elapsed_seconds = round(time.perf_counter() - start_time, 4)
        log.info("%s: %d rows in %.4f s", label, row_count, elapsed_seconds)
        return ReportOutcome(row_count, elapsed_seconds)

    with publishing(spark, output, "results", "summary") as staging:
        outcomes = dict(
            zip(
                reports,
                map_concurrently(
                    spark, partial(export_report, staging), reports, concurrency
                ),
            )
        )
        write_result(_build_summary(spark, outcomes), staging / "summary", file_format)
    failed_count = sum(outcome.error is not None for outcome in outcomes.values())
    log.info("Results and summary written to %s", output)
    log.info(
        "%d succeeded, %d failed, %d in total",
        len(reports) - failed_count,
        failed_count,
        len(reports),
    )
    return ExportedBatch(spark, output)


def export_standard_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the fourteen standard reports as 'Exercise 1' to 'Exercise 14' and return the written summary.

    The source is validated first: if it is unreachable or lacks a column, `SourceError` is raised and
    nothing is written. A database source is read only once for all reports. Execution times vary
    between runs, so they appear in the summary files but not in the returned DataFrame.
    """
    tables = open_tables(spark, source).extracted(REPORT_COLUMNS)
    output = resolve_output_folder(spark, output, "reports")
    options = dict.fromkeys(
        [catalog_by_category, top_category_revenue], {"store": f"{output}/stored"}
    )
    reports = {
        label: partial(report, spark, tables, **options.get(report, {}))
        for report, label in STANDARD_LABELS.items()
    }
    # Two reports share the rentals-per-film aggregate, so cache it when it is expensive to recompute.
    film_rentals = chains.rentals_per_film(tables)
    with nullcontext() if is_small(film_rentals) else cached(film_rentals):
        batch = export_batch(spark, reports, output, file_format)
    return batch.summary().select("position", "question", "rows_returned", "status")


def export_sql_reports(
    spark: SparkSession,
    source: Source,
    reports: Mapping[str, SqlReport | StatementReport],
    output: str,
    file_format: str = "parquet",
    parameters: Parameters | None = None,
) -> ExportedBatch:
    """Export user-defined SQL reports as one batch. If the source is unreachable, nothing is written.

    If any report creates a dataset, all reports run sequentially so that later ones can read it.
    Views and materialized results persist in `<output>/stored`, where later runs resolve them by name.
    """
    workspace = SqlWorkspace(spark, source, f"{output}/stored", parameters)
    definitions = [
        statement for report in reports.values() for statement in report.definitions
    ]
    workspace.check_source(
        [*definitions, *(report.select for report in reports.values())]
    )
    builders = {
        label: partial(report.result, workspace) for label, report in reports.items()
    }
    return export_batch(
        spark, builders, output, file_format, 1 if definitions else DEFAULT_CONCURRENCY
    )


def export_takings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export revenue by store, by film and for top earners, using SQL reports that create their own datasets.

    Return the union of the three exported results, with each report's label in `question`.
    """
    batch = export_sql_reports(
        spark, source, REVENUE_REPORTS, resolve_output_folder(spark, output, "takings")
    )
    labelled_dfs = (
        batch.result(label).select(F.lit(label).alias("question"), "*")
        for label in REVENUE_REPORTS
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _build_summary(
    spark: SparkSession, outcomes: Mapping[str, ReportOutcome]
) -> DataFrame:
    columns = {
        "position": list(range(1, len(outcomes) + 1)),
        "question": list(outcomes),
        "rows_returned": [outcome.rows for outcome in outcomes.values()],
        "execution_time": [outcome.seconds for outcome in outcomes.values()],
        "status": [
            FAILED if outcome.error else SUCCESS for outcome in outcomes.values()
        ],
        "error": [outcome.error for outcome in outcomes.values()],
    }
    return spark.createDataFrame(pa.table(columns), SUMMARY_SCHEMA).coalesce(1)
