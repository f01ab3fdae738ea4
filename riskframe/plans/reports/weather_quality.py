"""Data quality reports for weather readings: validity, distributions and missing hours."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import HOUR
from riskframe.functions.numbers import parse_decimal
from riskframe.operators.profiling import profile_columns
from riskframe.plans.cleaning.weather import (
    build_hourly_weather,
    filter_routine_reports,
)
from riskframe.plans.run import Run
from riskframe.sources.local import create_local_df
from riskframe.sources.schemas import (
    CODED_READINGS,
    HOURLY_READINGS,
    STRING,
    build_schema,
)

_PROFILED_COLUMNS = ("elevation", *HOURLY_READINGS)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def weather_reading_profile(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count null, numeric and unparseable values per hourly weather column, and compute its min, max and mean."""
    weather = build_hourly_weather(Run(spark, input_dir, **options))
    # Readings have low cardinality, so aggregate first and parse each distinct string only once.
    value_counts = (
        weather.unpivot([], list(_PROFILED_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    values_by_column = (
        value_counts.withColumn("number", parse_decimal(F.col("text")))
        .unionByName(
            create_local_df(
                spark, zip(_PROFILED_COLUMNS), build_schema(column_name=STRING)
            ),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
    )

    def count_rows_where(condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col("count"))))

    numeric_count = count_rows_where("number IS NOT NULL")
    return values_by_column.agg(
        count_rows_where("text IS NULL").alias("null_count"),
        numeric_count.alias("number_count"),
        count_rows_where("text IS NOT NULL AND number IS NULL").alias("text_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.try_divide(F.expr("sum(number * count)"), numeric_count).alias("mean_value"),
    )


def weather_time_coverage(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Report the time range and missing hours of the hourly weather per airport, along with the overall range."""
    weather = build_hourly_weather(Run(spark, input_dir, **options), fields=())
    coverage = weather.groupBy("iata").agg(
        F.min("hour_utc").alias("first_hour"),
        F.max("hour_utc").alias("last_hour"),
        F.count("*").alias("reported_hours"),
    )
    expected_hours = F.expr(
        f"(unix_seconds(last_hour) - unix_seconds(first_hour)) div {HOUR} + 1"
    )
    # The unpartitioned window is safe: the input has no more rows than the airport lookup.
    global_window = Window.partitionBy()
    return coverage.withColumns(
        {
            "missing_hours": expected_hours - F.col("reported_hours"),
            "overall_first_hour": F.min("first_hour").over(global_window),
            "overall_last_hour": F.max("last_hour").over(global_window),
        }
    )


def approx_weather_quantiles(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Estimate quantiles of each numeric reading over all routine reports, in one pass that shuffles only sketches."""
    reports = filter_routine_reports(
        Run(spark, input_dir, **options).raw("weather_reports")
    )
    numeric_columns = (name for name in HOURLY_READINGS if name not in CODED_READINGS)
    parsed_readings = reports.select(
        *(parse_decimal(F.col(name)).alias(name) for name in numeric_columns)
    )
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])

    def build_metric_exprs(column: Column) -> list[Column]:
        quantiles = F.percentile_approx(column, probabilities, _QUANTILE_ACCURACY)
        return [
            F.count(column).alias("number_count"),
            quantiles.alias("quantile_value"),
        ]

    return (
        profile_columns(parsed_readings, build_metric_exprs)
        .withColumn("percent", F.lit(list(PERCENTILES)))
        .select(
            "column_name",
            "number_count",
            F.inline(F.arrays_zip("percent", "quantile_value")),
        )
        .select("column_name", "percent", "number_count", "quantile_value")
    )
