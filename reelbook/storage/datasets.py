"""Three kinds of named dataset, which differ in evaluation time and visibility.

* A view is recomputed on every read, so it reflects its source data. Its definition can be persisted across runs.
* A materialized result is computed once and is available to all applications until it is dropped.
* A snapshot is computed once and is session-scoped. Its files are deleted when the application exits.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelbook.files import Location
from reelbook.scratch import stage
from reelbook.storage.commits import CommitLog
from reelbook.storage.tables import StoredTable


class DatasetExistsError(ValueError):
    """Raised when the name for a materialized result or snapshot is already in use."""


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a temporary view."""
    df.createOrReplaceTempView(_validate_name(name))


def publish_catalog_view(spark: SparkSession, query: str, name: str) -> None:
    """Create or replace a view over catalog tables. It persists for the lifetime of the catalog."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(map(_validate_name, name.split('.')))} AS {query}"
    )


def store_view(spark: SparkSession, query: str, name: str, store: str) -> None:
    """Persist a view's SQL in the `store` directory, replacing any dataset with the same name."""
    commit_log = CommitLog(spark, _dataset_folder(name, store))
    if commit_log.latest().details != {"view": query}:
        commit_log.publish(commit_log.latest(), [], view=query)


def stored_names(spark: SparkSession, store: str) -> list[str]:
    """List the dataset names in the `store` directory, including dropped datasets."""
    return Location(spark, store).names()


def read_stored(
    spark: SparkSession, name: str, store: str, plan_query: Callable[[str], DataFrame]
) -> DataFrame | None:
    """Read a materialized result, or resolve a stored view's SQL with `plan_query`. Return None if neither exists."""
    table = _materialized_table(spark, name, store)
    if query := table.log.latest().details.get("view"):
        return plan_query(query)
    return table.read() if table.exists() else None


def publish_catalog_table(
    spark: SparkSession, name: str, store: str, view_name: str
) -> None:
    """Expose the current version of a materialized result as a view to all sessions sharing the catalog."""
    (version_dir,) = _materialized_table(spark, name, store).log.latest().folders
    path = f"{_dataset_folder(name, store)}/{version_dir}".replace("`", "``")
    publish_catalog_view(spark, f"SELECT * FROM parquet.`{path}`", view_name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a view after refreshing Spark's cached file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize(rows: DataFrame, name: str, store: str) -> None:
    """Write `rows` as a named dataset in the `store` directory and register it as a temporary view."""
    table = _materialized_table(rows.sparkSession, name, store)
    if table.exists():
        raise DatasetExistsError(f"{name} is already stored in {store}; drop it first")
    table.replace(rows)
    publish_view(table.read(), name)


def read_materialized(spark: SparkSession, name: str, store: str) -> DataFrame:
    """Read a materialized result. Later changes to its source data are not reflected."""
    return _materialized_table(spark, name, store).read()


def drop_materialized(spark: SparkSession, name: str, store: str) -> None:
    """Drop a materialized result and its temporary view, if they exist."""
    _materialized_table(spark, name, store).drop()
    spark.catalog.dropTempView(name)


def rebuild_materialized(rows: DataFrame, name: str, store: str) -> DataFrame:
    """Run a full refresh: drop any existing result, materialize `rows` and read them back."""
    spark = rows.sparkSession
    drop_materialized(spark, name, store)
    materialize(rows, name, store)
    return read_materialized(spark, name, store)


def take_snapshot(rows: DataFrame, name: str) -> None:
    """Stage `rows` as a session-scoped snapshot, readable with `spark.table(name)`."""
    if is_session_table(rows.sparkSession, name):
        raise DatasetExistsError(f"This session already has a table called {name}")
    stage(rows).createTempView(name)


def drop_snapshot(spark: SparkSession, name: str) -> None:
    """Drop a snapshot's temporary view, if it exists."""
    spark.catalog.dropTempView(_validate_name(name))


def is_session_table(spark: SparkSession, name: str) -> bool:
    """Return whether `name` refers to a temporary view or snapshot in this session."""
    return (
        spark.catalog.tableExists(_validate_name(name))
        and spark.catalog.getTable(name).isTemporary
    )


def _materialized_table(spark: SparkSession, name: str, store: str) -> StoredTable:
    return StoredTable(spark, _dataset_folder(name, store))


def _dataset_folder(name: str, store: str) -> str:
    """Return the dataset's directory, lowercasing the name because SQL identifiers are case-insensitive."""
    return f"{store}/{_validate_name(name).lower()}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name
