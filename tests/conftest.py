"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.session import get_spark
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local Spark session with a time zone far from UTC, to expose any dependence on that setting."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "6g",
    }
    session = get_spark("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to sample tables with about 27,000 raw flights, enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to sample tables ten times as large, for accuracy checks that need more data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def sample_output(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Output directory for the sample tables, shared so that tests can reuse stage outputs."""
    return str(tmp_path_factory.mktemp("sample_output"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the synthetic edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_output(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Output directory for the edge-case tables, shared so that tests can reuse stage outputs."""
    return str(tmp_path_factory.mktemp("awkward_output"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with contextlib.ExitStack() as cleanup:

        def set_conf(key: str, value: str) -> None:
            previous = spark.conf.get(key, None)
            cleanup.callback(
                lambda: (
                    spark.conf.unset(key)
                    if previous is None
                    else spark.conf.set(key, previous)
                )
            )
            spark.conf.set(key, value)

        yield set_conf
