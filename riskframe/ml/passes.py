"""Cache training data once as matrices and aggregate over it for multiple fits in a single Spark job."""

from __future__ import annotations

import contextlib
import functools
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.ml.descent import Descent

# Small enough for a matrix and its products to fit in a core's CPU cache.
ROWS_PER_MATRIX = 2048
_ROWS_PER_TASK = 500_000

# Every pass copies all matrices from the JVM to Python. Flags and one-hot features make them more than half zeros.
_CODEC = "lz4"

# Maps a batch's features and labels to partial sums that can be added across batches.
BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps each fit's weights to its sums over its training rows.
AggregationPass = Callable[
    [Mapping[Hashable, np.ndarray]], Mapping[Hashable, np.ndarray]
]


class OptimizationTask(NamedTuple):
    """An optimizer and its ``objective``, which maps weights and the aggregated sums to the loss and gradient."""

    descent: Descent
    objective: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def _as_matrices(
    table: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_rows(rows: np.ndarray) -> pa.RecordBatch:
        payload = pickle.dumps(
            (table, partition, rows[:, 1:].copy(), rows[:, 0].copy())
        )
        compressed = pa.array([pa.compress(payload, _CODEC, asbytes=True)], pa.binary())
        return pa.record_batch({"matrix": compressed, "size": [len(payload)]})

    buffer = None
    for batch in filter(len, batches):
        partition, features = (
            batch["partition"][0].as_py(),
            batch["features"].flatten().to_numpy(),
        )
        rows = np.column_stack(
            [batch["label"].to_numpy(), features.reshape(len(batch), -1)]
        )
        buffer = rows if buffer is None else np.vstack([buffer, rows])
        while len(buffer) >= size:
            yield serialize_rows(buffer[:size])
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield serialize_rows(buffer)


def _serialize_matrices(tables: Mapping[int, DataFrame], size: int) -> RDD:
    def serialize_table(table: int, df: DataFrame) -> DataFrame:
        features = vector_to_array("features").alias("features")
        partition = F.spark_partition_id().alias("partition")
        projected_df = df.select(F.col("label").cast("double"), features, partition)
        return projected_df.mapInArrow(
            functools.partial(_as_matrices, table, size), "matrix binary, size long"
        )

    return functools.reduce(
        DataFrame.union, (serialize_table(*item) for item in tables.items())
    ).rdd.map(tuple)


def _deserialize_matrices(packed: tuple[bytes, int]) -> tuple:
    return pickle.loads(pa.decompress(*packed, _CODEC))


def build_matrix_rdd(
    tables: Mapping[int, DataFrame], size: int = ROWS_PER_MATRIX
) -> RDD:
    """Build an RDD of (table, partition, features, labels) in ``size``-row blocks; a partition's last may be short."""
    return _serialize_matrices(tables, size).map(_deserialize_matrices)


@contextlib.contextmanager
def cached_matrices(
    tables: Mapping[int, DataFrame], size: int = ROWS_PER_MATRIX
) -> Iterator[RDD]:
    """Like :func:`build_matrix_rdd`, but cached in compressed form until exit. Small partitions are coalesced."""
    serialized_rdd = _serialize_matrices(tables, size).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        min_tasks = math.ceil(serialized_rdd.count() * size / _ROWS_PER_TASK)
        cores = serialized_rdd.context.defaultParallelism
        yield (
            serialized_rdd.coalesce(cores)
            if min_tasks < cores < serialized_rdd.getNumPartitions()
            else serialized_rdd
        ).map(_deserialize_matrices)
    finally:
        serialized_rdd.unpersist()


def aggregate_sums(
    matrices: RDD, aggregators: Mapping[Hashable, tuple[int, BatchAggregator]]
) -> dict[Hashable, np.ndarray]:
    """Sum each aggregator's output over its table in a single job. Aggregators of empty tables are omitted.

    Partition sums are merged in a fixed order, so even floating-point rounding is independent of the cluster.
    """

    def aggregate_partition(blocks: Iterable[tuple]) -> Iterator[tuple]:
        totals: dict[tuple, np.ndarray] = {}
        with np.errstate(all="ignore"):
            for table, partition, features, labels in blocks:
                for key, (source_table, aggregator) in aggregators.items():
                    if source_table == table:
                        totals[partition, key] = totals.get(
                            (partition, key), 0
                        ) + aggregator(features, labels)
        yield from totals.items()

    result: dict[Hashable, np.ndarray] = {}
    for (_, key), total in sorted(
        matrices.mapPartitions(aggregate_partition).collect(),
        key=lambda item: item[0][0],
    ):
        result[key] = result.get(key, 0) + total
    return result


def run_optimizers(
    tasks: Mapping[Hashable, OptimizationTask], compute_sums: AggregationPass
) -> dict[Hashable, list[np.ndarray]]:
    """Run all optimizers to completion, computing the next gradient of each in one shared pass over the data."""
    pending_weights = {key: next(task.descent) for key, task in tasks.items()}
    trajectories = {}
    while pending_weights:
        totals = compute_sums(pending_weights)
        for key, weights in list(pending_weights.items()):
            try:
                with np.errstate(all="ignore"):
                    pending_weights[key] = tasks[key].descent.send(
                        tasks[key].objective(weights, totals[key])
                    )
            except StopIteration as stop:
                trajectories[key] = stop.value
                del pending_weights[key]
    return trajectories
