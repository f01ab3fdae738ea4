"""Parquet I/O: schema-validated reads, writes, and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import contextlib
import contextvars
import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.buckets import get_bucket_spec, write_bucketed
from riskframe.sources.schemas import validate_schema

BROADCAST_LIMIT_SETTING = "spark.riskframe.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# All values of a feature vector share one dictionary, which exceeds Parquet's default 1 MB dictionary page size.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
}

Materializer = Callable[[DataFrame, str], DataFrame]

# Directories created in the innermost active `scratch_tables` block.
_scratch_paths: contextvars.ContextVar[list[str]] = contextvars.ContextVar("scratch")


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file, directory or glob pattern and validate its schema. Stored column names are case-insensitive."""
    df = spark.read.parquet(path)
    validate_schema(df.schema, schema, path)
    return df.select(*schema.names)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = True,
    compact: bool = False,
) -> DataFrame:
    """Write a table and read it back. Existing output is fully overwritten, or raises an error if not ``replace``.

    ``compact`` trades a slightly slower write for smaller files, and buckets an unpartitioned table with a bucket spec.
    """
    writer = frame.write.mode("overwrite" if replace else "errorifexists").option(
        "partitionOverwriteMode", "static"
    )
    if compact:
        writer = writer.options(**_COMPACT_WRITE_OPTIONS)
    if compact and get_bucket_spec(frame) and not partition_by:
        write_bucketed(frame, writer, path)
    else:
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _new_scratch_dir(spark: SparkSession, label: str) -> str:
    path = files.new_shared_path(spark, label)
    _scratch_paths.get([]).append(path)
    return path


def keep(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory, truncating its lineage."""
    return write_table(frame, _new_scratch_dir(frame.sparkSession, label))


@contextlib.contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Delete the tables materialized inside this block on exit.

    Yields a variant of :func:`keep` bound to the enclosing scope, for results that must outlive the block.
    """
    outer_context = contextvars.copy_context()
    created_paths = []
    token = _scratch_paths.set(created_paths)
    try:
        yield functools.partial(outer_context.run, keep)
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            files.remove(spark, path)


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently with :func:`keep`, using the keyword names as labels."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark,
        (functools.partial(keep, frame, label) for label, frame in frames.items()),
    )


def broadcast_if_small(frame: DataFrame, reference_path: str) -> DataFrame:
    """Add a broadcast hint if the table at ``reference_path`` is within the broadcast size limit.

    The DataFrame must be no larger than that table: either the table itself, or a result with at most one row per
    table row. Above the limit, the DataFrame is returned without a hint and uses a shuffle join.
    """
    spark = frame.sparkSession
    max_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        F.broadcast(frame)
        if files.get_size_in_bytes(spark, reference_path) <= max_bytes
        else frame
    )


class Lookup(NamedTuple):
    """A lookup table and whether it has a broadcast hint."""

    rows: DataFrame
    is_small: bool


def materialize_sized_lookup(frame: DataFrame, label: str) -> Lookup:
    """Like :func:`materialize_lookup`, but also report whether it is broadcast so callers can pick a join strategy."""
    path = _new_scratch_dir(frame.sparkSession, label)
    materialized_df = write_table(frame, path)
    lookup_df = broadcast_if_small(materialized_df, path)
    return Lookup(lookup_df, lookup_df is not materialized_df)


def materialize_lookup(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table in the shared directory, and add a broadcast hint if it is small enough."""
    return materialize_sized_lookup(frame, label).rows
