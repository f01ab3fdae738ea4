"""Weather condition features."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import minutes_between
from riskframe.functions.weather_codes import FLAG_NAMES, weather_flags
from riskframe.operators.joins import join_lookup, latest_as_of
from riskframe.plans.cleaning.flights import build_clean_flights
from riskframe.plans.cleaning.merge import merged
from riskframe.plans.cleaning.weather import build_hourly_weather
from riskframe.plans.run import Run
from riskframe.sources.parquet import materialize_all
from riskframe.sources.schemas import CODED_READINGS


def route() -> Column:
    """Return the flight's route formatted as ``ORIGIN_DEST``."""
    return F.concat("origin", F.lit("_"), "dest")


def with_condition_flags(flights: DataFrame) -> DataFrame:
    """Add ``route`` and the binary flags decoded from the weather codes of merged flights."""
    flags = weather_flags(
        F.col("hourly_present_weather_type"), F.col("hourly_sky_conditions")
    )
    return flights.withColumns({"route": route(), **flags})


def with_latest_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """As-of join the latest origin and destination weather at or before prediction time, and add its age."""
    lookup_keys = flights.selectExpr(
        "explode(array(origin, dest)) AS iata", "predict_utc AS hour_utc"
    )
    latest_weather = latest_as_of(
        weather.select("iata", "hour_utc", *CODED_READINGS),
        lookup_keys,
        "iata",
        "hour_utc",
    )
    for endpoint in ("origin", "dest"):
        joined = join_lookup(
            flights,
            latest_weather,
            {"predict_utc": "hour_utc", endpoint: "iata"},
            "flight_key",
        )
        flights = joined.withColumns(
            {
                f"{endpoint}_hour_utc": F.col("latest.hour_utc"),
                f"{endpoint}_age_minutes": minutes_between(
                    F.col("latest.hour_utc"), F.col("predict_utc")
                ),
                f"{endpoint}_weather_type": F.col("latest.hourly_present_weather_type"),
                f"{endpoint}_sky_conditions": F.col("latest.hourly_sky_conditions"),
            }
        ).drop("latest")
    return flights


def weather_code_flags(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Decode each flight's weather and sky codes into binary flags and add its route."""
    flights = merged(Run(spark, input_dir, **options), readings=CODED_READINGS)
    return with_condition_flags(flights).select("flight_key", "route", *FLAG_NAMES)


def latest_weather_both_ends(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Return each flight's origin and destination weather as of prediction time, forward-filling missing hours."""
    run = Run(spark, input_dir, **options)
    join_columns = ("origin", "dest", "predict_utc")
    flights, weather = materialize_all(
        flights=build_clean_flights(run).select("flight_key", *join_columns),
        weather=build_hourly_weather(run, CODED_READINGS),
    )
    return with_latest_weather(flights, weather).drop(*join_columns)
