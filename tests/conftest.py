"""Shared pytest fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from railreach.operators.sizing import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from railreach.session import build_session
from railreach.sources.warehouse import Warehouse
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the dataset path for query comparisons: `TEST_SAMPLE`, or the dirtiest available."""
    default_sample = "odd" if (data_root / "odd").exists() else "sf0.01"
    return str(data_root / os.environ.get("TEST_SAMPLE", default_sample))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test with default size limits, then with low limits that force large-table code paths."""
    limits = (
        {BROADCAST_BYTES_KEY: "0", ROWS_PER_TASK_KEY: "40"}
        if request.param == "large"
        else {}
    )
    with session_settings(spark, limits):
        yield request.param
