"""Shared fixtures: one Spark session and the sample, edge-case and empty datasets."""

import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelbook.session import session_settings
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables

# Spark aborts a stage after four consecutive failed attempts.
LOSSES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Share the codegen cache across all tests, including streaming tests.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A time zone with DST exposes any job that applies the session time zone to wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def losing_shuffle_files(spark):
    """Simulate executor loss by unregistering all shuffle output a few times during a test."""
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(LOSSES):
            if not finished.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    finished.set()
    thread.join()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
