"""A commit log for replacing output atomically.

A writer writes data to a new version directory, then publishes a small commit file listing the active
directories. Readers use the latest commit file, so they never see partial output from a failed job.
Data files are never moved, which matters on object stores::

    <path>/_commits/000002.json
    <path>/v000001-<random>/
    <path>/v000002-<random>/
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from reelbook.files import Location, ManagedFolder

# Number of commits to retain a superseded directory for, so that in-flight queries can finish.
GRACE_COMMITS = 10

_COMMIT_FILE = re.compile(r"(\d+)\.json")
_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]+")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the same path first."""


@dataclass(frozen=True)
class Commit:
    """A commit log entry. Commit 0 represents the initial empty state."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    details: dict = field(default_factory=dict)

    @property
    def versions(self) -> set[str]:
        """Names of the version directories referenced by this commit."""
        return {directory.split("/")[0] for directory in self.folders}


class CommitLog:
    """The commit history of a path. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.root = Location(spark, path)
        self._latest: Commit | None = None
        self._last_needed_by: dict[ManagedFolder, int] = {}

    def latest(self) -> Commit:
        """Return the latest commit."""
        if self._latest is None or self._file(self._latest.number + 1).exists():
            matches = map(_COMMIT_FILE.fullmatch, (self.root / "_commits").names())
            number = max((int(match[1]) for match in matches if match), default=0)
            self._latest = (
                Commit(**json.loads(self._file(number).read_text()))
                if number
                else Commit()
            )
        return self._latest

    def new_version(self, parent_commit: Commit) -> ManagedFolder:
        """Allocate a data directory for the next commit. It is invisible to readers until published."""
        version_dir = ManagedFolder(
            self._spark, str(self.root), f"v{parent_commit.number + 1:06d}"
        )
        self._last_needed_by[version_dir] = parent_commit.number + 1
        return version_dir

    def publish(self, parent_commit: Commit, dirs: Sequence[str], **details) -> Commit:
        """Commit `dirs`, given relative to the root, as the active directories following `parent_commit`."""
        commit = Commit(parent_commit.number + 1, list(dirs), details)
        try:
            self._file(commit.number).create_text(json.dumps(asdict(commit), indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from error
        self._latest = commit
        self._tidy(commit)
        return commit

    def superseded(self) -> list[str]:
        """List obsolete version directories. Those from earlier runs are left to a retention policy."""
        commit = self.latest()
        matches = map(_VERSION_FOLDER.fullmatch, self.root.names())
        candidates = (
            match[0] for match in matches if match and int(match[1]) <= commit.number
        )
        return [
            f"{self.root}/{name}" for name in candidates if name not in commit.versions
        ]

    def _file(self, number: int) -> Location:
        return self.root / f"_commits/{number:06d}.json"

    def _tidy(self, commit: Commit) -> None:
        """Delete superseded directories created by this writer once their grace period has expired."""
        active_versions = commit.versions
        for version_dir, last_referenced in list(self._last_needed_by.items()):
            if version_dir.name in active_versions:
                self._last_needed_by[version_dir] = commit.number
            elif commit.number - last_referenced > GRACE_COMMITS:
                version_dir.remove()
                del self._last_needed_by[version_dir]
