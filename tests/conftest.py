"""Shared fixtures: a local Spark session, the test-data folders and a SQL checker."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import duckdb_over_folder

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="barograph-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barograph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(TEST_DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(TEST_DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(TEST_DATA_DIR, "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duckdb_over_folder(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duckdb_over_folder(odd_dir)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="barograph-case-")
