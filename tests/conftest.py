"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_snapshot
from tests.builders import paths_for_large_data, write_snapshot
from ticklake import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session in a non-UTC time zone to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Warm up foreachBatch, because its first setup in a session is not thread-safe.
    session.readStream.format("rate").load().writeStream.foreachBatch(print)
    return session


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """Return the sample snapshots folder, skipping the test if `TEST_DATA_DIR` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    """Write a snapshot of edge-case rows, skewed towards one hot symbol."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    """Write a snapshot with empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths for the duration of a test."""
    with paths_for_large_data():
        yield
