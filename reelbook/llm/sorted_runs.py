"""An append-only set of line hashes, stored as LSM-style levels of sorted runs.

Each batch adds one run to level 0. When a level reaches `fanout` runs, they are compacted into one run at
the next level, so the run count grows logarithmically and each hash is rewritten once per level. All runs
use the same bucketing and sort order on the hash, so a merge join only shuffles and sorts the incoming batch.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelbook.operators.sizing import shuffle_partitions
from reelbook.session import session_settings
from reelbook.storage.commits import CommitLog

RUN_SCHEMA = "line binary, owner bigint"

_BUCKETED_SCAN_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class SortedRuns:
    """A set of line hashes stored at `path`, each with the `owner` that first added it.

    Runs become visible only once committed, so an interrupted job leaves the set unchanged and another
    session can resume. `buckets` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A level must merge at least two runs")
        self.spark = spark
        self.fanout = fanout
        self._log = CommitLog(spark, path)
        self.buckets = (
            self._log.latest().details.get("buckets")
            or buckets
            or shuffle_partitions(spark)
        )

    def levels(self) -> dict[str, int]:
        """Return a mapping from each run's folder name to its level."""
        return self._log.latest().details.get("levels", {})

    def read(self) -> DataFrame:
        """Return one row per hash, with its owner."""
        return self._union(list(self.levels()))

    def add(self, batch: DataFrame) -> None:
        """Write the unseen hashes of a deduplicated batch as a new run, then compact full levels. Idempotent."""
        new_hashes = batch.select("line", "owner").repartition(self.buckets, "line")
        for run in self.levels():
            new_hashes = new_hashes.join(
                self._open(run).select("line").hint("merge"), "line", "left_anti"
            )
        self._write(new_hashes, level=0, replaced=[])
        level = 0
        while (
            len(
                runs_to_compact := [
                    run
                    for run, run_level in self.levels().items()
                    if run_level == level
                ]
            )
            >= self.fanout
        ):
            level += 1
            self._write(
                self._union(runs_to_compact).repartition(self.buckets, "line"),
                level,
                replaced=runs_to_compact,
            )

    def _union(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        # Spark unions row-based inputs bucket by bucket but concatenates bare columnar scans. The filter forces row output.
        return reduce(DataFrame.union, (self._open(run).dropna() for run in runs))

    def _open(self, run: str) -> DataFrame:
        """Read a run as a bucketed table.

        Spark gets bucketing metadata only from the catalog, so the run is registered until the DataFrame is resolved.
        """
        table_name = _generate_temp_table_name()
        self.spark.sql(
            f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=f"{self._log.root}/{run}",
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _write(self, df: DataFrame, level: int, replaced: list[str]) -> None:
        base_commit = self._log.latest()
        table_name = _generate_temp_table_name()
        folder = self._log.new_version(base_commit)
        with session_settings(self.spark, _BUCKETED_SCAN_CONF):
            df.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(
                table_name, "parquet", path=str(folder)
            )
        self.spark.sql(f"DROP TABLE {table_name}")
        levels = {
            run: run_level
            for run, run_level in self.levels().items()
            if run not in replaced
        } | {folder.name: level}
        self._log.publish(
            base_commit, list(levels), buckets=self.buckets, levels=levels
        )


def _generate_temp_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
