"""Helpers for building small test datasets and comparing Spark results against DuckDB."""

import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.skew import HOT_ROWS_SETTING
from reelbook.plain_sql import plain_sql
from reelbook.sources.schemas import COLUMN_TYPES

# Exercise large-data code paths on small tables by disabling auto-broadcast and lowering the hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    HOT_ROWS_SETTING: "6",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

SHAPES = tomllib.loads(Path(__file__).with_name("result_shapes.toml").read_text())


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for `write_tables` from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file. Omitted columns are null; decimals, dates and timestamps may be given as strings."""
    columns = {
        name: pa.array([row.get(name) for row in rows]).cast(ARROW_TYPES[data_type])
        for name, data_type in COLUMN_TYPES[table].items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table in COLUMN_TYPES:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to 9 significant digits so they compare equal across engines."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_duckdb(source: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a query in DuckDB against the source tables."""
    connection = duckdb.connect()
    for table in COLUMN_TYPES:
        connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
    return connection.execute(query)


def assert_has_shape(df: DataFrame, rows: Counter, shape: dict) -> None:
    assert (
        df.schema.simpleString() == StructType.fromDDL(shape["columns"]).simpleString()
    )
    if key_indices := [df.columns.index(name) for name in shape["key"]]:
        assert (
            len({tuple(row[index] for index in key_indices) for row in rows})
            == rows.total()
        )


def assert_matches_sql(
    spark: SparkSession, job: Callable, source: str, shapes: dict = SHAPES
) -> None:
    result_df = job(spark, source)
    cursor = run_duckdb(source, plain_sql(job))
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(result_df)
    expected = to_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:5]}, unexpected {list(actual - expected)[:5]}"
    if job.__name__ in shapes:
        assert_has_shape(result_df, actual, shapes[job.__name__])


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row.task
        for row in df.select(F.spark_partition_id().alias("task"), "*").collect()
    )
    return max(sizes.values()) / sizes.total()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_plans(df: DataFrame) -> list[str]:
    """Return the BroadcastExchange subtrees of the physical plan as strings."""

    def find_broadcasts(plan) -> list[str]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return find_broadcasts(plan.executedPlan())
        if plan.nodeName() == "BroadcastExchange":
            return [plan.toString()]
        children = plan.children()
        return [
            subtree
            for index in range(children.size())
            for subtree in find_broadcasts(children.apply(index))
        ]

    return find_broadcasts(df._jdf.queryExecution().executedPlan())


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the size in bytes of each shuffle file written in the block."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    baseline_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    sizes = []
    yield sizes
    files = (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    )
    sizes += [
        file.stat().st_size
        for file in files
        if int(file.name.split("_")[1]) > baseline_shuffle_id
    ]
