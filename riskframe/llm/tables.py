"""DataFrame utilities shared by the operators: scratch space, size-checked broadcasts and document keys."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text import text_or_empty
from riskframe.sources.parquet import Materializer, keep, scratch_tables

BROADCAST_ROWS_SETTING = "spark.riskframe.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

KEY_COLUMNS = ["doc", "digest"]

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Open a :func:`scratch_tables` context that also deletes each step's shuffle files once its table is written."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_tables(spark) as materialize_result:
            yield materialize_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the configured limit. Assumes only a few numeric columns."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= limit else df


def materialize_join_side(df: DataFrame, label: str) -> DataFrame:
    """Materialize a join side with a few numeric columns, and add a broadcast hint if its row count is small."""
    materialized = keep(df, label)
    return broadcast_if_small(materialized, materialized.count())


def skew_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, handling hot keys separately to avoid skew.

    ``lookup_df`` must have one row per key, with that key's row count in ``copies``. Hot keys use a broadcast join, so
    only the remaining rows are shuffled. Both inputs are read more than once and should be materialized.
    """
    total_rows = lookup_df.agg(F.sum("copies")).first()[0] or 0
    hot_keys = lookup_df.filter(F.col("copies") > max(1, total_rows // MAX_HOT_KEYS))
    non_skewed = df.join(
        F.broadcast(hot_keys.select(join_keys)), join_keys, "left_anti"
    ).join(lookup_df, join_keys)
    return (
        df.join(F.broadcast(hot_keys), join_keys).unionByName(non_skewed).drop("copies")
    )


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``KEY_COLUMNS``: two non-null integers that identify a document and sort it by id.

    Rows with the same id and text have the same key. Rows with duplicate or null ids are distinguished by a hash of
    their text. Null ids sort after all ids below 2**62.
    """
    text = text_or_empty(text_column)
    fallback_id = F.shiftrightunsigned(F.xxhash64(text), 2) + (1 << 62)
    return [
        F.coalesce(F.col(id_column).cast("long"), fallback_id).alias("doc"),
        (F.crc32(text.cast("binary")) - (1 << 31)).cast("int").alias("digest"),
    ]


def with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the ``KEY_COLUMNS``, with the original columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(
        *document_key(id_column, text_column), F.struct("*").alias("row")
    )
