"""Split skewed buckets into bounded-size tiles, so that each pair of rows in a bucket is compared in one tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import materialize_join_side


def find_skewed_buckets(
    df: DataFrame, bucket_column: str, rows_per_slice: int
) -> DataFrame:
    """Materialize the buckets with more than ``rows_per_slice`` rows, with the number of ``slices`` each needs."""
    slice_count = F.ceil(F.count("*") / rows_per_slice).cast("int").alias("slices")
    return materialize_join_side(
        df.groupBy(bucket_column).agg(slice_count).filter("slices > 1"), "crowded"
    )


def with_slice_count(
    df: DataFrame, bucket_column: str, rows_per_slice: int
) -> DataFrame:
    """Add ``slices``, the number of slices of about ``rows_per_slice`` rows needed for the row's bucket."""
    return df.join(
        find_skewed_buckets(df, bucket_column, rows_per_slice), bucket_column, "left"
    ).fillna({"slices": 1})


def assign_tiles(
    df: DataFrame, bucket_column: str, id_column: str, rows_per_slice: int
) -> DataFrame:
    """Add ``tile`` and ``side``. Skewed buckets are sliced by a hash of ``id_column``; each pair of slices is a tile.

    In a two-slice tile, rows on side -1 should be compared with rows on side 1. Each slice also forms its own tile,
    whose rows have side 0 and should be compared with each other.
    """
    row_slice = F.pmod(F.xxhash64(id_column, bucket_column), "slices").cast("int")
    other_slice = F.col("other_slice")
    return (
        with_slice_count(df, bucket_column, rows_per_slice)
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            *df.columns,
            F.xxhash64(
                bucket_column,
                F.least(row_slice, other_slice),
                F.greatest(row_slice, other_slice),
            ).alias("tile"),
            F.signum(row_slice - other_slice).cast("byte").alias("side"),
        )
    )
