"""Fixtures for the corpus operator tests, which run on small inputs."""

import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.leafNodeDefaultParallelism", "2")


@pytest.fixture
def as_if_large(configure):
    """Simulate a large input: disable broadcasts and partition coalescing, and make groups span Arrow batches."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.riskframe.maxBroadcastRows", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")


@pytest.fixture(scope="session")
def small_sample():
    """Path to sample tables with 200 documents, small enough for brute-force line comparison."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
