"""Shared fixtures for the Spark session, sample tables and edge-case tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.rows import write_tables
from tripwake.session import BROADCAST_ROWS, SLICE_ROWS, SizeThreshold, build_session

TINY_ROW_LIMITS = {SLICE_ROWS: 5, BROADCAST_ROWS: 2}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session whose time zone has a DST change in the data; results must be unaffected."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler: these thousands of jobs are too short to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.build_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[SizeThreshold, int], None]]:
    """Lower size thresholds for one test so that small inputs exercise large-data code paths."""
    overridden_keys = []

    def override_limit(limit: SizeThreshold, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_limits(set_limit) -> None:
    for limit, value in TINY_ROW_LIMITS.items():
        set_limit(limit, value)
