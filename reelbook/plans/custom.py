"""User-defined Spark SQL reports that query the source tables by name."""

import logging
import re
import time
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelbook.plans.workspace import Parameters, SqlWorkspace
from reelbook.scratch import checkpoint_result
from reelbook.sources.tables import Source

log = logging.getLogger(__name__)

# Pre-aggregate rentals by inventory item and customer so that hot pairs do not skew the joins.
RENTALS_BY_RATING = """
    SELECT film.rating, sum(lent.rentals) AS rentals, count(DISTINCT lent.customer_id) AS customers
    FROM (
        SELECT inventory_id, customer_id, count(*) AS rentals
        FROM rental
        WHERE rental_date >= :start AND rental_date < :stop
        GROUP BY inventory_id, customer_id
    ) AS lent
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    GROUP BY film.rating
"""

# Regex for the DDL keywords that create each kind of dataset in a relational database.
_KIND_PATTERNS = {
    "view": "VIEW",
    "materialized_view": r"MATERIALIZED\s+VIEW",
    "temp_table": r"TEMP(?:ORARY)?\s+TABLE",
}


@dataclass(frozen=True)
class SqlReport:
    """A query and the datasets it depends on, given as mappings from name to defining query.

    Views are created first, then materialized views, then snapshots; each may reference earlier datasets.
    All are recreated on every run.
    """

    select: str
    views: Mapping[str, str] = field(default_factory=dict)
    materialized: Mapping[str, str] = field(default_factory=dict)
    snapshots: Mapping[str, str] = field(default_factory=dict)

    @property
    def definitions(self) -> list[str]:
        return [
            *self.views.values(),
            *self.materialized.values(),
            *self.snapshots.values(),
        ]

    def result(self, workspace: SqlWorkspace) -> DataFrame:
        """Create the datasets and plan the query."""
        for name, query in self.views.items():
            workspace.create_view(name, query)
        for name, query in self.materialized.items():
            workspace.materialize(name, query, replace=True)
        for name, query in self.snapshots.items():
            workspace.snapshot(name, query)
        return workspace.plan(self.select)


@dataclass(frozen=True)
class StatementReport:
    """A report whose dataset is defined with relational database DDL that Spark SQL cannot run directly.

    `kind` is 'view', 'materialized_view' or 'temp_table', and `create` is the matching `CREATE ... name AS query`.
    Creating an existing materialized view fails unless `drop` holds a `DROP MATERIALIZED VIEW` statement for it.
    """

    kind: str
    create: str
    select: str
    drop: str | None = None

    @property
    def definitions(self) -> list[str]:
        return [self.create]

    def result(self, workspace: SqlWorkspace) -> DataFrame:
        """Run the optional DROP statement, create the dataset and plan the query."""
        if self.kind not in _KIND_PATTERNS:
            raise ValueError(
                f"The kind must be one of {tuple(_KIND_PATTERNS)}, not {self.kind!r}"
            )
        name, query = _parse_statement(
            self.create,
            rf"CREATE\s+(?:OR\s+REPLACE\s+)?{_KIND_PATTERNS[self.kind]}\s+(\w+)\s+AS\b(.*)",
        )
        if self.drop:
            workspace.drop_materialized(
                *_parse_statement(
                    self.drop, r"DROP\s+MATERIALIZED\s+VIEW\s+(?:IF\s+EXISTS\s+)?(\w+)"
                )
            )
        if self.kind == "view":
            workspace.create_view(name, query)
        elif self.kind == "materialized_view":
            workspace.materialize(name, query)
        else:
            workspace.snapshot(name, query)
        return workspace.plan(self.select)


_TOTALS = "count(*) AS payments, CAST(sum(amount) AS DECIMAL(22, 2)) AS total"

# Revenue per store, revenue per film, and films with revenue over 100. Each report depends on the previous one.
REVENUE_REPORTS = {
    "view": StatementReport(
        "view",
        create="""
            CREATE OR REPLACE VIEW film_payments AS
            SELECT amount, store_id, film_id
            FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
        """,
        select=f"SELECT store_id AS group_id, {_TOTALS} FROM film_payments GROUP BY store_id",
    ),
    "materialized_view": StatementReport(
        "materialized_view",
        drop="DROP MATERIALIZED VIEW IF EXISTS film_takings",
        create=f"""
            CREATE MATERIALIZED VIEW film_takings AS
            SELECT film_id AS group_id, {_TOTALS} FROM film_payments GROUP BY film_id
        """,
        select="SELECT * FROM film_takings",
    ),
    "temp_table": StatementReport(
        "temp_table",
        create="CREATE TEMPORARY TABLE big_earners AS SELECT * FROM film_takings WHERE total > 100",
        select="SELECT * FROM big_earners",
    ),
}


def read_reports(path: Path) -> dict[str, SqlReport | StatementReport]:
    """Load report definitions from a local file, keyed by label.

    A TOML file has one section per report with the fields of `SqlReport` or `StatementReport`. Any other
    file is read as a single query, labelled with the file's stem.
    """
    text = path.read_text(encoding="utf-8")
    if path.suffix != ".toml":
        return {path.stem: SqlReport(text)}
    sections = tomllib.loads(text).items()
    return {
        label: (StatementReport if "kind" in fields else SqlReport)(**fields)
        for label, fields in sections
    }


def run_sql_report(
    spark: SparkSession,
    source: Source,
    label: str,
    query: str,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Run a query once, log its label, row count and duration, and return the result in the query's sort order."""
    start_time = time.perf_counter()
    result = checkpoint_result(
        SqlWorkspace(spark, source, parameters=parameters).plan(query)
    )
    log.info(
        "%s: %d rows in %.4f s", label, result.count(), time.perf_counter() - start_time
    )
    return result


def rentals_by_rating(
    spark: SparkSession,
    source: Source,
    start: datetime = datetime(2024, 1, 1),
    stop: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Run a SQL report that counts rentals and distinct customers per age rating in [`start`, `stop`)."""
    return run_sql_report(
        spark,
        source,
        "rentals_by_rating",
        RENTALS_BY_RATING,
        {"start": start, "stop": stop},
    )


def _parse_statement(statement: str, pattern: str) -> tuple[str, ...]:
    match = re.fullmatch(
        rf"(?:\s|--[^\n]*\n)*{pattern}",
        statement.rstrip("; \t\r\n"),
        re.IGNORECASE | re.DOTALL,
    )
    if match is None:
        raise ValueError(
            f"This statement does not fit the report's kind: {' '.join(statement.split())[:80]}"
        )
    return match.groups()
