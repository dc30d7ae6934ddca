"""Table and view name resolution for a single run of user-supplied SQL."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.scratch import resolve_output_folder
from reelbook.sources.schemas import COLUMN_TYPES
from reelbook.sources.tables import Source, open_tables
from reelbook.storage import datasets

Parameters = Mapping[str, object]

# Semantic hashes of workspace-created views per session, to distinguish them from user-defined views.
_registered_views: WeakKeyDictionary[SparkSession, dict[str, int]] = WeakKeyDictionary()


class SqlWorkspace:
    """Plans SQL queries over a source's tables and the datasets in the `store` folder.

    Names resolve in this order: a dataset created in this run or a user-defined view in the session,
    a source table, then a dataset stored by an earlier run. Each identifier in the SQL is looked up
    only once, and unresolved identifiers are left to Spark.

    `:name` markers are bound to `parameters`, never interpolated into the SQL. Naive datetimes are
    bound as `TIMESTAMP_NTZ` (wall-clock time).
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        store: str | None = None,
        parameters: Parameters | None = None,
    ):
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.store = resolve_output_folder(spark, store, "stored")
        self._arguments = {
            name: _to_bind_value(value) for name, value in (parameters or {}).items()
        }
        self._stored_names = datasets.stored_names(spark, self.store)
        self._looked_up: set[str] = set()
        self._lock = RLock()

    def check_source(self, queries: Iterable[str]) -> None:
        """Raise `SourceError` if the queries reference rental tables but the source has no rental tables at all."""
        referenced_tables = sorted(
            COLUMN_TYPES.keys() & _extract_identifiers(" ".join(queries))
        )
        if referenced_tables and not any(
            map(self.tables.has, [*referenced_tables, *COLUMN_TYPES])
        ):
            self.tables.read(referenced_tables[0])

    def plan(self, query: str) -> DataFrame:
        with self._lock:
            for name in _extract_identifiers(query):
                self._look_up(name)
        return self.spark.sql(query, args=self._arguments)

    def knows(self, name: str) -> bool:
        """Return whether `name` resolves to a table or view."""
        with self._lock:
            self._look_up(name.lower())
        return self.spark.catalog.tableExists(name)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view, and store its definition for later runs."""
        datasets.publish_view(self.plan(query), name)
        datasets.store_view(self.spark, query, name, self.store)
        self._note(name)

    def materialize(self, name: str, query: str, replace: bool = False) -> None:
        materialize_fn = (
            datasets.rebuild_materialized if replace else datasets.materialize
        )
        materialize_fn(self.plan(query), name, self.store)
        self._note(name)

    def drop_materialized(self, name: str) -> None:
        datasets.drop_materialized(self.spark, name, self.store)

    def snapshot(self, name: str, query: str) -> None:
        """Snapshot a query result for this session, replacing any existing snapshot with the same name."""
        df = self.plan(query)
        datasets.drop_snapshot(self.spark, name)
        datasets.take_snapshot(df, name)
        self._note(name)

    def _look_up(self, name: str) -> None:
        if name in self._looked_up:
            return
        self._looked_up.add(name)
        in_source = self.tables.has(name)
        if not (in_source or name in self._stored_names) or self._is_users_view(name):
            return
        df = (
            self.tables.read(name)
            if in_source
            else datasets.read_stored(self.spark, name, self.store, self.plan)
        )
        if df is not None:
            df.createOrReplaceTempView(name)
            self._note(name)

    def _is_users_view(self, name: str) -> bool:
        if not datasets.is_session_table(self.spark, name):
            return False
        return (
            _registered_views.get(self.spark, {}).get(name)
            != self.spark.table(name).semanticHash()
        )

    def _note(self, name: str) -> None:
        self._looked_up.add(name.lower())
        _registered_views.setdefault(self.spark, {})[name.lower()] = self.spark.table(
            name
        ).semanticHash()


def _extract_identifiers(query: str) -> set[str]:
    return set(re.findall(r"[a-z]\w*", query.lower(), re.ASCII))


def _to_bind_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value}'")
    return value
