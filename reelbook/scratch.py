"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Everything that cuts a lineage is written there, so that losing an executor loses no data.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from reelbook.files import ManagedFolder
from reelbook.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode.

    Local mode falls back to a temporary folder that is deleted on exit, along with any default output.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(spark, Path(tempfile.gettempdir()).as_uri(), "reelbook")
    temp_folder.remove_at_exit()
    context.setCheckpointDir(str(temp_folder))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    folder = ManagedFolder(spark, shared_folder(spark), purpose)
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created inside the block, including staged data."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return `output` if given, otherwise a new path under the shared folder."""
    return str(output or ManagedFolder(spark, shared_folder(spark), purpose))


def stage(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to Parquet and read it back. Row order is not preserved.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics, so
    downstream joins are not planned on estimates that grow with every iteration.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_split(rows: DataFrame, condition: Column) -> list[DataFrame]:
    """Stage rows matching `condition` and the rest in one pass. Each part gets its own scan and size statistics."""
    folder = create_scratch_folder(rows.sparkSession, "stage") / "rows"
    # Staying below the concurrent writer limit lets each task write both partitions without a sort.
    with session_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        rows.withColumn("_met", condition.eqNullSafe(True)).write.partitionBy(
            "_met"
        ).parquet(str(folder))
    reader = rows.sparkSession.read.schema(rows.schema)
    partition_paths = (folder / "_met=true", folder / "_met=false")
    return [
        reader.parquet(str(path)) if path.exists() else reader.parquet()
        for path in partition_paths
    ]


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Materialize a final result as a reliable checkpoint, preserving row order and column names."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
