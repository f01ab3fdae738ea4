"""Spark session configuration and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import contextlib
import contextvars
import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. They let Spark handle skewed join keys, clean up unused checkpoints,
# and cache the generated code for the many small plans in a run.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In a sort or aggregation, rows take more than 10x their Parquet size and 3x their shuffle size in memory.
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}
_INPUT_BYTES_PER_SHUFFLE_PARTITION = 8 << 20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# With one open writer per output partition, a task can skip sorting its rows by the partition columns.
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MIN_FILE_WRITERS = 8

# Disabling this avoids a shuffle when the data is already partitioned by one of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Per session: the number of active `small_tasks` scopes and the settings that the first scope overrode.
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_scopes_lock = threading.Lock()


def get_spark(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def _get_small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, int]:
    settings = {
        name: min(max_bytes, _parse_byte_size(spark.conf.get(name)))
        for name, max_bytes in _TASK_BYTES.items()
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        num_partitions, math.ceil(input_bytes / _INPUT_BYTES_PER_SHUFFLE_PARTITION)
    )
    settings[_MAX_FILE_WRITERS_SETTING] = max(
        _MIN_FILE_WRITERS, int(spark.conf.get(_MAX_FILE_WRITERS_SETTING))
    )
    return {**settings, _REQUIRE_ALL_CLUSTER_KEYS_SETTING: False}


@contextlib.contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the task count with the input size to avoid spilling to disk.

    Settings that already yield smaller tasks are kept. Scopes may overlap; the last to exit restores the settings.
    """
    with _scopes_lock:
        if not _active_scope_counts[spark]:
            settings = _get_small_task_settings(spark, input_bytes)
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in settings
            }
            for name, value in settings.items():
                spark.conf.set(name, value)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _scopes_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for name, original_value in _original_settings.pop(spark).items():
                    if original_value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run callables that submit Spark jobs on up to ``max_workers`` threads, and return their results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them. After a failure,
    callables that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
