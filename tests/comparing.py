"""Helpers for building small DataFrames and comparing results against SQL or brute-force references."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from riskframe.sources.local import create_local_df
from riskframe.sources.schemas import RAW_TABLE_SCHEMAS
from riskframe.statements import statement

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect_duckdb(input_dir: str) -> Any:
    """Open an in-process DuckDB connection with a view for each raw table in ``input_dir``."""
    connection = duckdb.connect()
    for table in RAW_TABLE_SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection


def run_reference_sql(name: str, input_dir: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB against the tables in ``input_dir``."""
    result = connect_duckdb(input_dir).sql(statement(name))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_local_df(spark, rows, DataType.fromDDL(schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def area_under_roc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC: the probability that a delayed flight scores higher than an on-time one."""
    delayed = predictions.label == 1
    ranks = predictions.probability.rank()[delayed]
    return (ranks.mean() - (delayed.sum() + 1) / 2) / (~delayed).sum()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in naive UTC regardless of the session or system time zone."""

    def normalize(value: Any) -> Any:
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    return list(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in df.toArrow().columns
            )
        )
    )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, since summation order can vary."""

    def sort_key(row: Sequence) -> tuple[list[str], list[str]]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the schema and rows of ``df`` match the result of ``sql`` on the tables in ``input_dir``."""
    expected = connect_duckdb(input_dir).sql(sql)
    assert df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(collect_rows(df), expected.fetchall())
