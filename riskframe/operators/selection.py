"""Select top-ranked rows: one per key, or the top N overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Spark also applies the row_number filter before the shuffle, so each task emits only one row per key.
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest. Safe for hot keys."""
    return _first_per_key(df, keys, [f"{name} DESC NULLS LAST" for name in columns])


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` in order with nulls lowest. Safe for hot keys."""
    return _first_per_key(df, keys, [f"{name} ASC NULLS FIRST" for name in columns])


def leaders(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1 in ``place``. Only those rows go to one partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
