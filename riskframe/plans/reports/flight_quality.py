"""Data quality reports for the raw flights and the effects of cleaning."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.profiling import count_rows_per_frame
from riskframe.plans.cleaning.flights import (
    FLIGHT_KEY_COLUMNS,
    build_clean_flights,
    filter_flown,
    assign_split,
)
from riskframe.plans.cleaning.merge import with_origin_weather
from riskframe.plans.cleaning.weather import (
    build_hourly_weather,
    filter_routine_reports,
    get_active_airport_sites,
)
from riskframe.plans.run import Run
from riskframe.sources.parquet import materialize_all

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def flight_status_counts(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count raw flights by delayed, cancelled and diverted status, before and after deduplication."""
    status_columns = ("dep_del15", "cancelled", "diverted")
    rows_per_flight = (
        Run(spark, input_dir, **options)
        .raw("flights")
        .groupBy(*FLIGHT_KEY_COLUMNS, *status_columns)
        .count()
    )
    return rows_per_flight.groupBy(*status_columns).agg(
        F.sum("count").alias("raw_rows"), F.count("*").alias("distinct_flights")
    )


def approx_distinct_flights(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Estimate each year's distinct flights, aircraft and routes in one pass that shuffles only sketches."""

    def estimate_distinct_count(hash_column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(hash_column, _SKETCH_BITS))

    flights_by_year = Run(spark, input_dir, **options).raw("flights").groupBy("year")
    return flights_by_year.agg(
        F.count("*").alias("raw_rows"),
        estimate_distinct_count(F.xxhash64(*FLIGHT_KEY_COLUMNS)).alias(
            "approx_flights"
        ),
        estimate_distinct_count(
            F.when(F.col("tail_num").isNotNull(), F.xxhash64("tail_num"))
        ).alias("approx_aircraft"),
        estimate_distinct_count(F.xxhash64("origin", "dest")).alias("approx_routes"),
    )


def cleaning_funnel(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Count the rows remaining after each cleaning, merging and splitting step."""
    run = Run(spark, input_dir, **options)
    flight_columns = (
        "flight_key",
        "year",
        "origin",
        "sched_dep_utc",
        "sched_arr_utc",
        "predict_utc",
    )
    flights, weather = materialize_all(
        flights=build_clean_flights(run).select(*flight_columns),
        weather=build_hourly_weather(run, fields=()),
    )
    raw_flights = run.raw("flights")
    raw_weather = run.raw("weather_reports")
    pre_merge_dfs = {
        "flights_raw": raw_flights,
        "flights_labelled": filter_flown(raw_flights),
        "flights_clean": flights,
        "weather_raw": raw_weather,
        "weather_routine": filter_routine_reports(raw_weather).join(
            get_active_airport_sites(run), "station_id", "left_semi"
        ),
        "weather_hourly": weather,
    }
    split = assign_split(run.settings.test_year)
    post_merge_counts = with_origin_weather(flights, weather).select(
        F.count("*").alias("merged"),
        F.count("station_id").alias("merged_with_weather"),
        F.count_if(split == "train").alias("train"),
        F.count_if(split == "test").alias("test"),
    )
    return count_rows_per_frame(pre_merge_dfs, "step").unionByName(
        post_merge_counts.unpivot([], None, "step", "row_count")
    )


def failed_time_conversions(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count the scheduled local times that could not be converted to UTC, by airport and failure reason."""
    run = Run(spark, input_dir, **options)
    endpoints = build_clean_flights(run).unpivot(
        ["year", "flight_date"],
        [
            F.expr(
                "struct(origin AS airport, origin_tz AS zone, sched_dep_utc AS utc) AS departure"
            ),
            F.expr(
                "struct(dest AS airport, dest_tz AS zone, sched_arr_utc AS utc) AS arrival"
            ),
        ],
        "flight_end",
        "place",
    )
    reason_expr = "CASE WHEN flight_date IS NULL THEN 'bad_date' WHEN place.zone IS NULL THEN 'no_zone' ELSE 'bad_clock' END"
    return (
        endpoints.filter("place.utc IS NULL")
        .groupBy("place.airport", "flight_end", F.expr(reason_expr).alias("reason"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("year") < run.settings.test_year).alias("train_flights"),
        )
    )
