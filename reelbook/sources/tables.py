"""A common interface for reading source tables, independent of the storage backend."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.files import Location
from reelbook.operators.sizing import estimate_size_in_bytes
from reelbook.scratch import stage
from reelbook.sources.schemas import COLUMN_TYPES


class SourceError(RuntimeError):
    """Raised when a source is unreachable or is missing a required table or column."""


class Tables:
    """Lazily loaded tables from one source. `loader` runs on first access and its result is cached per table.

    If all tables come directly from a catalog, `in_catalog` maps each to its qualified catalog name.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        in_catalog: Callable[[str], str] | None = None,
    ):
        self.spark = spark
        self.in_catalog = in_catalog
        self._load = loader
        self._loaded = cache(loader)

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (all by default), cast to their declared types."""
        df = self._loaded(table)
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        if missing := [column for column in columns if column not in actual_types]:
            raise SourceError(
                f"Table {table} lacks the required column {', '.join(missing)}"
            )
        declared_types = COLUMN_TYPES.get(table, {})
        casts = {
            c: F.col(c).cast(dtype)
            for c, dtype in declared_types.items()
            if actual_types.get(c, dtype) != dtype
        }
        df = df.withColumns(casts) if casts else df
        return df.select(*columns) if columns else df

    def has(self, table: str) -> bool:
        """Return whether the table can be loaded from the source."""
        try:
            self._loaded(table)
        except SourceError:
            return False
        return True

    def require(self, columns_by_table: Mapping[str, Sequence[str]]) -> None:
        """Fail fast with `SourceError` if any required table or column is missing."""
        for table, columns in columns_by_table.items():
            self.read(table, *columns)

    def extracted(self, columns_by_table: Mapping[str, Sequence[str]]) -> "Tables":
        """Return this source with the given columns of its database tables staged in scratch storage.

        Staging lets jobs share one read of each table, see consistent data, and use accurate size statistics.
        """
        required_dfs = {
            table: self.read(table, *columns)
            for table, columns in columns_by_table.items()
        }
        try:
            staged_dfs = {
                table: stage(df)
                for table, df in required_dfs.items()
                if estimate_size_in_bytes(df) is None
            }
        except Exception as error:
            raise SourceError(f"Cannot copy the source's tables: {error}") from error
        return self.replacing(**staged_dfs) if staged_dfs else self

    def replacing(self, **frames: DataFrame) -> "Tables":
        """Return this source with some tables overridden, to run a job on a single batch or an earlier state."""
        return Tables(
            self.spark,
            lambda table: frames[table] if table in frames else self._loaded(table),
        )

    def reopened(self) -> "Tables":
        """Return this source with an empty table cache, so that newly added files are picked up."""
        return Tables(self.spark, self._load, self.in_catalog)

    def renamed(self, physical_names: Mapping[str, str]) -> "Tables":
        """Return this source with logical table names mapped to physical ones: `{"rental_customer": "customer"}`."""
        in_catalog = self.in_catalog and (
            lambda table: self.in_catalog(physical_names.get(table, table))
        )
        return Tables(
            self.spark,
            lambda table: self._load(physical_names.get(table, table)),
            in_catalog,
        )


Source = Tables | str | PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's `source` argument, either a `Tables` instance or a directory of Parquet tables."""
    return source if isinstance(source, Tables) else parquet_tables(spark, str(source))


def parquet_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Open tables stored at `<base_dir>/<table>.parquet`, each a single file or a directory."""

    def load_table(table: str) -> DataFrame:
        path = f"{base_dir}/{table}.parquet"
        try:
            location = Location(spark, path)
            if not location.exists():
                raise FileNotFoundError(path)
            revision = location.revision()
            reader = (
                spark.read.schema(_cached_parquet_schema(spark, path, revision))
                if revision
                else spark.read
            )
            return reader.parquet(path)
        except Exception as error:
            raise SourceError(f"Cannot read table {table} at {path}") from error

    return Tables(spark, load_table)


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Open the tables of a database in the session catalog."""

    def load_table(table: str) -> DataFrame:
        if not spark.catalog.tableExists(f"{database}.{table}"):
            raise SourceError(f"The catalog has no table {database}.{table}")
        return spark.table(f"{database}.{table}")

    return Tables(spark, load_table, lambda table: f"{database}.{table}")


@lru_cache(maxsize=256)
def _cached_parquet_schema(
    spark: SparkSession, path: str, revision: tuple[int, int]
) -> StructType:
    """Infer the Parquet schema, cached per table revision because inference triggers a Spark job."""
    return spark.read.parquet(path).schema
