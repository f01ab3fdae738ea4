"""Read and write the airport lookup in its published format: a headerless CSV file with 14 positional fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.schemas import AIRPORTS_SCHEMA

AIRPORT_FILE = "airports.csv"

NULL_MARKER = "\\N"

# Quotes are escaped by doubling, so backslashes are literal. Whitespace is significant.
_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_airport_file(airports: DataFrame, path: str) -> None:
    """Write airports as CSV, overwriting any existing output."""
    airports.select(*AIRPORTS_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", quoteAll=True
    )


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport CSV file. Malformed rows fail the read instead of being parsed as nulls."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=AIRPORTS_SCHEMA, multiLine=True, mode="FAILFAST"
    )
