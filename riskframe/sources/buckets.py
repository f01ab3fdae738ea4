"""Bucketed Parquet datasets, which downstream steps can group or join on the bucketing column without a shuffle.

Spark supports bucketing only for catalog tables, so a directory is temporarily registered as an external table
while it is written or opened. The bucket count is stored in the bucketing column's metadata.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskframe.sources import files

BUCKETS = "buckets"


def get_bucket_spec(df: DataFrame) -> dict[str, int]:
    """Return ``{column: bucket count}`` from the column metadata, or an empty dict if there is no bucketing column."""
    return {
        field.name: field.metadata[BUCKETS]
        for field in df.schema
        if field.metadata.get(BUCKETS)
    }


@contextlib.contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"riskframe_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, writer: DataFrameWriter, path: str) -> None:
    """Write ``df`` with its ``writer``, using the bucket spec in its column metadata."""
    spark, ((bucket_column, num_buckets),) = (
        df.sparkSession,
        get_bucket_spec(df).items(),
    )
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, path)
        )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory, preserving any bucketing to avoid downstream shuffles on the bucketing column."""
    df = spark.read.parquet(path)
    if not get_bucket_spec(df):
        return df
    ((bucket_column, num_buckets),) = get_bucket_spec(df).items()
    with _temporary_table_name(spark) as table_name:
        storage_clause = f"USING parquet CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION {{path}}"
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) {storage_clause}",
            path=files.qualify_path(spark, path),
        )
        return spark.table(table_name).withMetadata(
            bucket_column, df.schema[bucket_column].metadata
        )
