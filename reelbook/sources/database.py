"""Parallel, range-partitioned JDBC reads from a relational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.tables import SourceError, Tables

SETTINGS_PREFIX = "spark.reelbook.database."

PartitionBound = int | Decimal | date

_INTEGER_TYPES = ("smallint", "int", "bigint")
_OTHER_PARTITION_TYPES = ("decimal", "date", "timestamp")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = 8

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "Database":
        """Create a `Database` from the `spark.reelbook.database.*` configuration entries.

        `url` is required and `slices` sets the number of parallel reads. All other entries are passed
        through as JDBC options. Pass `spark.conf.getAll` to use the session's configuration.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise SourceError(f"Set {SETTINGS_PREFIX}url to read from a database")
        url = options.pop("url")
        num_partitions = int(options.pop("slices", cls.slices))
        return cls(url, options, num_partitions)

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        bounds: tuple[PartitionBound, PartitionBound] | None = None,
        split_on: str | None = None,
    ) -> DataFrame:
        """Read each row of a table once, with predicate pushdown and column pruning.

        The read is range-partitioned on `partition_column`, an integer, decimal, date or timestamp column.
        It defaults to the first eligible column, preferring integers; a table with none is one partition.
        `bounds` default to the column's min and max and only set the partition boundaries: the outer
        partitions are unbounded, and the first includes nulls. Skewed partitions are subdivided by
        `split_on`, which defaults to the next eligible column if neither column is specified.

        Each partition runs a separate query, so use a replica or snapshot if the table can change mid-read.
        """
        if partition_column is None:
            unpartitioned = self._load(spark, table, table)
            integer_columns = [
                name for name, dtype in unpartitioned.dtypes if dtype in _INTEGER_TYPES
            ]
            other_columns = [
                name
                for name, dtype in unpartitioned.dtypes
                if dtype.startswith(_OTHER_PARTITION_TYPES)
            ]
            candidates = iter(integer_columns + other_columns)
            partition_column = next(candidates, None)
            split_on = split_on or next(candidates, None)
            if partition_column is None:
                return unpartitioned
        predicates = self._ranges(spark, table, partition_column, bounds)
        if split_on is not None:
            predicates = self._balanced(spark, table, predicates, split_on)
        return self._load(spark, table, table, predicates)

    def tables(self, spark: SparkSession) -> Tables:
        """Expose the database as a `Tables` source for any job."""
        return Tables(spark, lambda table: self.read(spark, table))

    def _ranges(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        bounds: tuple[PartitionBound, PartitionBound] | None = None,
    ) -> list[str]:
        """Build one range predicate per partition. Every row matches exactly one predicate."""
        if self.slices == 1:
            return ["1 = 1"]
        low, high = bounds or self._ask(
            spark, table, [f"MIN({column})", f"MAX({column})"]
        )
        if low is None:
            return ["1 = 1"]
        boundaries = [
            _sql_literal(_interpolate_bound(low, high, index, self.slices))
            for index in range(1, self.slices)
        ]
        inner_ranges = (
            f"{column} >= {start} AND {column} < {stop}"
            for start, stop in pairwise(boundaries)
        )
        return [
            f"({column} < {boundaries[0]} OR {column} IS NULL)",
            *inner_ranges,
            f"{column} >= {boundaries[-1]}",
        ]

    def _balanced(
        self, spark: SparkSession, table: str, predicates: list[str], column: str
    ) -> list[str]:
        """Return the predicates, with partitions over twice the average size split by ranges of `column`."""
        row_counts = self._ask(
            spark,
            table,
            [f"COUNT(CASE WHEN {predicate} THEN 1 END)" for predicate in predicates],
        )
        # A partition is not worth splitting if it would have more subpartitions than rows.
        skew_threshold = max(2 * sum(row_counts) / self.slices, self.slices)
        skewed = [
            predicate
            for predicate, row_count in zip(predicates, row_counts)
            if row_count > skew_threshold
        ]
        subranges = self._ranges(spark, table, column) if skewed else []
        split_predicates = [
            f"{predicate} AND {subrange}"
            for predicate in skewed
            for subrange in subranges
        ]
        return [
            predicate for predicate in predicates if predicate not in skewed
        ] + split_predicates

    def _ask(
        self, spark: SparkSession, table: str, aggregates: Sequence[str]
    ) -> list[PartitionBound | None]:
        """Push an aggregate query down to the database and return its values."""
        columns = ", ".join(
            f"{aggregate} AS figure_{index}"
            for index, aggregate in enumerate(aggregates)
        )
        return list(
            self._load(spark, table, f"(SELECT {columns} FROM {table}) figures").first()
        )

    def _load(
        self,
        spark: SparkSession,
        table: str,
        relation: str,
        predicates: list[str] | None = None,
    ) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer a partition's entire result set in memory.
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        try:
            df = spark.read.jdbc(
                self.url, relation, predicates=predicates, properties=options
            )
        except Exception as error:
            raise SourceError(
                f"Cannot read table {table}: the database is unreachable, refused the login or lacks the table"
            ) from error
        return df.toDF(*(name.lower() for name in df.columns))


def _interpolate_bound(
    low: PartitionBound, high: PartitionBound, index: int, num_partitions: int
) -> PartitionBound:
    """Interpolate between `low` and `high` at `index / num_partitions`, rounding up to the type's resolution."""
    scaled_offset = (high - low) * (num_partitions - index)
    return high - (
        scaled_offset / num_partitions
        if isinstance(scaled_offset, Decimal)
        else scaled_offset // num_partitions
    )


def _sql_literal(value: PartitionBound) -> str:
    """Format a SQL literal. Dates and timestamps use JDBC escapes, which each driver translates to its dialect."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ', 'seconds')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    return f"{value:f}" if isinstance(value, Decimal) else str(value)
