"""Table profiles, each computed in a single aggregation and reshaped to one row per column or column pair."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import run_concurrently
from riskframe.sources.local import create_local_df
from riskframe.sources.parquet import keep
from riskframe.sources.schemas import DOUBLE, LONG, STRING, build_schema

_CORRELATIONS_SCHEMA = build_schema(
    column_a=STRING, column_b=STRING, rows_used=LONG, correlation=DOUBLE
)


def row_counts(**dfs: DataFrame) -> dict[str, int]:
    """Return the row count of each DataFrame. For an unfiltered Parquet table, no column data is read."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, run_concurrently(spark, (df.count for df in dfs.values()))))


def count_rows_per_frame(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``name_col`` and its ``row_count``."""
    counts = (
        df.select(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )
    return functools.reduce(DataFrame.unionByName, counts)


def profile_columns(
    df: DataFrame, metrics_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return one row per column, with its ``column_name`` and the named aggregates from ``metrics_fn``."""
    profiles = (
        F.struct(F.lit(name).alias("column_name"), *metrics_fn(F.col(name)))
        for name in df.columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` and the total ``row_count``. NaN and empty strings do not count as null."""
    total = F.count("*")
    row_count = total.alias("row_count")
    return profile_columns(
        df, lambda column: [(total - F.count(column)).alias("null_count"), row_count]
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson ``correlation`` of every column pair over rows with no null or NaN (``rows_used``).

    The correlation is null if either column is constant or there are fewer than two rows.
    """
    columns = sorted(df.columns)
    complete_df = keep(df.dropna(), "complete_rows")
    row_count, *has_variance = complete_df.selectExpr(
        "count(*)", *(f"min({name}) < max({name})" for name in columns)
    ).first()
    vectors = complete_df.select(
        array_to_vector(F.array(*columns).cast("array<double>")).alias("values")
    )
    matrix = (
        Correlation.corr(vectors, "values").first()[0] if any(has_variance) else None
    )

    def get_correlation(i: int, j: int) -> float | None:
        return (
            float(matrix[i, j])
            if has_variance[i] and has_variance[j] and not math.isnan(matrix[i, j])
            else None
        )

    pairs = itertools.combinations(range(len(columns)), 2)
    rows = [
        (columns[i], columns[j], row_count, get_correlation(i, j)) for i, j in pairs
    ]
    return create_local_df(df.sparkSession, rows, _CORRELATIONS_SCHEMA)
