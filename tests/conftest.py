"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="fuelyard-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fuelyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
