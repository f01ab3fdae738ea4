"""Data leakage audit: find delay history features that use outcomes not yet known at prediction time."""

from __future__ import annotations

import functools
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import date_literal, minutes_between
from riskframe.operators.ordering import with_previous
from riskframe.operators.trailing import with_trailing_max
from riskframe.plans.cleaning.flights import (
    actual_departure,
    build_clean_flights,
    has_tail_num_skew,
    is_delayed,
    assign_split,
)
from riskframe.plans.features.recent_delays import LAST_DAY
from riskframe.plans.features.rotations import FLIGHT_ORDER
from riskframe.plans.run import Run, Settings
from riskframe.sources.parquet import keep, scratch_tables

# Each feature yields `flights` and `delayed` counts for groups that share a prediction time and source flights. Only
# the latest source departure matters. `source` is null if there are no sources; its `left_utc` is null if unknown.
_AGGREGATE_COLUMNS = ("split", "predict_utc", "flights", "delayed", "source")


def _build_latest_departure_expr() -> Column:
    return F.struct(F.max("left_utc").alias("left_utc")).alias("source")


def _build_delay_count_exprs() -> list[Column]:
    return [F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed")]


def _build_aircraft_aggregates(flights: DataFrame, is_skewed: bool) -> DataFrame:
    flights_with_source = with_previous(
        flights, "tail_num", FLIGHT_ORDER, ["left_utc"], is_skewed
    ).withColumnRenamed("previous", "source")
    return flights_with_source.withColumns(
        {"flights": F.lit(1), "delayed": is_delayed().cast("int")}
    )


def _build_carrier_aggregates(flights: DataFrame) -> DataFrame:
    aggregates = flights.groupBy("split", "op_carrier", "predict_utc").agg(
        *_build_delay_count_exprs(), _build_latest_departure_expr().alias("own")
    )
    timestamped = aggregates.withColumn("second", F.unix_seconds("predict_utc")).filter(
        "second IS NOT NULL"
    )
    windowed = with_trailing_max(
        timestamped, ["split", "op_carrier"], F.col("own"), LAST_DAY, "source"
    )
    return windowed.unionByName(
        aggregates.filter("predict_utc IS NULL"), allowMissingColumns=True
    )


def _build_airport_aggregates(
    flights: DataFrame, airport_key: str, settings: Settings
) -> DataFrame:
    feature_date = F.date_add("flight_date", settings.lag_days)
    source_flights = flights.filter(
        ~feature_date.eqNullSafe(date_literal(settings.excluded_date))
    )
    latest_departures = source_flights.groupBy(
        airport_key, feature_date.alias("flight_date")
    ).agg(_build_latest_departure_expr())
    delay_counts = flights.groupBy(
        "split", airport_key, "flight_date", "predict_utc"
    ).agg(*_build_delay_count_exprs())
    return delay_counts.join(latest_departures, [airport_key, "flight_date"], "left")


def feature_leak_audit(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count the flights whose delay history features use flights that had not yet departed at prediction time."""
    run = Run(spark, input_dir, **options)
    has_leakage = F.col("source.left_utc") >= F.col("predict_utc")
    lead_minutes = F.when(
        has_leakage, minutes_between(F.col("predict_utc"), F.col("source.left_utc"))
    )

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

    with scratch_tables(spark) as materialize_result:
        base_columns = (
            "tail_num",
            *FLIGHT_ORDER,
            "op_carrier",
            "origin",
            "dest",
            "dep_del15",
            "predict_utc",
        )
        derived_columns = (
            actual_departure().alias("left_utc"),
            assign_split(run.settings.test_year).alias("split"),
        )
        flights = keep(
            build_clean_flights(run, "tail_num", "dep_delay_new").select(
                *base_columns, *derived_columns
            ),
            "flights",
        )
        aggregates_by_feature = {
            "prev_flight_delayed": _build_aircraft_aggregates(
                flights, has_tail_num_skew(run)
            ),
            "mean_carrier_delay": _build_carrier_aggregates(flights),
            "origin_percent_delayed": _build_airport_aggregates(
                flights, "origin", run.settings
            ),
            "dest_percent_delayed": _build_airport_aggregates(
                flights, "dest", run.settings
            ),
        }
        feature_dfs = (
            df.select(F.lit(name).alias("feature"), *_AGGREGATE_COLUMNS)
            for name, df in aggregates_by_feature.items()
        )
        grouped = (
            functools.reduce(DataFrame.union, feature_dfs)
            .filter("split IS NOT NULL")
            .groupBy("split", "feature")
        )
        audit = grouped.agg(
            F.sum("flights").alias("flights"),
            sum_if("flights", F.col("source").isNotNull()).alias("with_sources"),
            sum_if("flights", has_leakage).alias("leaking"),
            sum_if("delayed", has_leakage).alias("leaking_delayed"),
            F.max(lead_minutes).alias("max_lead_minutes"),
        )
        return materialize_result(audit, "feature_leak_audit")
