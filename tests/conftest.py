"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from crowdpulse.session import build_session
from tests.tables import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a half-hour UTC offset and DST, which must not affect results."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # Hundreds of tiny queries run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the test dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with ties, nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_settings = {}

    def override_setting(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_large_job(settings) -> None:
    """Simulate a large job on small inputs: no broadcast joins, many tasks and Arrow batches."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "4")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
