"""Publish completed output to stable paths that external tools can read.

Files are staged under `<output>/_drafts` and renamed into place only when they are complete. Previous
output is not deleted: it is archived under `<output>/_replaced` for the folder's owner to
restore or clean up. Spark and PyArrow both skip folders whose names begin with an underscore.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reelbook.files import Location, ManagedFolder
from reelbook.storage.commits import CommitLog


@contextmanager
def publishing(spark: SparkSession, output: str, *names: str) -> Iterator[Location]:
    """Yield a staging folder and move its named entries to `output` if the block succeeds.

    The last entry acts as a commit marker for the others: it is archived first and published last.
    """
    root = Location(spark, output)
    staging = ManagedFolder(spark, f"{output}/_drafts", "draft")
    try:
        yield staging
        archive = ManagedFolder(
            spark, f"{output}/_replaced", f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        )
        for name in reversed(names):
            if (root / name).exists():
                (root / name).move_to(archive / name)
        for name in names:
            if (staging / name).exists():
                (staging / name).move_to(root / name)
    finally:
        staging.remove()


def find_stale_folders(spark: SparkSession, output: str) -> Iterator[str]:
    """Recursively yield unreferenced folders under `output`: archived exports and superseded table versions."""
    root = Location(spark, output)
    names = root.names()
    if "_SUCCESS" in names:
        return
    commit_log = CommitLog(spark, output)
    superseded = commit_log.superseded()
    yield from superseded
    for name in names:
        folder = root / name
        if name == "_replaced":
            yield from (f"{folder}/{run}" for run in folder.names())
        elif not (
            name.startswith("_")
            or name in commit_log.latest().versions
            or str(folder) in superseded
        ):
            yield from (
                find_stale_folders(spark, str(folder)) if folder.is_folder() else ()
            )
