"""Data quality reports for the airport lookup and the airport-to-weather-station mapping."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.profiling import null_profile
from riskframe.operators.selection import get_max_row_per_key
from riskframe.plans.cleaning.airports import (
    airport_stations,
    broadcast_if_airports_small,
    sites,
    get_or_build_airport_stations,
    clean_airports,
)
from riskframe.plans.cleaning.flights import deduplicate_flights, filter_flown
from riskframe.plans.run import Run
from riskframe.sources.airport_file import NULL_MARKER


def airport_coverage(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Report whether each airport in the flight data has a lookup entry, a weather station and a time zone."""
    run = Run(spark, input_dir, **options)
    traffic = (
        deduplicate_flights(filter_flown(run.raw("flights")), "dest")
        .selectExpr("stack(2, origin, true, dest, false) AS (iata, leaving)")
        .groupBy("iata")
        .agg(
            F.expr("count_if(leaving) AS departures"),
            F.expr("count_if(NOT leaving) AS arrivals"),
        )
    )
    known_airports = (
        clean_airports(run.raw("airports"))
        .selectExpr("iata", "true AS listed")
        .distinct()
    )
    return (
        traffic.join(broadcast_if_airports_small(run, known_airports), "iata", "left")
        .join(sites(run), "iata", "left")
        .selectExpr(
            "iata AS airport",
            "departures",
            "arrivals",
            "listed IS NOT NULL AS is_listed",
            "station_id IS NOT NULL AS has_station",
            "tz_timezone IS NOT NULL AS has_zone",
        )
    )


def stations_by_country(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Profile the coverage of the station distance table by country."""
    run = Run(spark, input_dir, **options)
    airports_with_icao = run.raw("airports").filter(
        ~F.col("icao").isin("", NULL_MARKER)
    )
    # Pre-aggregate both sides so that duplicate join keys do not cause a row explosion.
    airport_counts = airports_with_icao.groupBy("icao", "country").agg(
        F.count("*").alias("airports")
    )
    station_counts = (
        run.raw("station_neighbors")
        .groupBy(F.col("neighbor_call").alias("icao"), "station_id")
        .count()
    )
    pairs = station_counts.join(
        broadcast_if_airports_small(run, airport_counts), "icao"
    )
    country_stats = pairs.groupBy("country").agg(
        F.expr("sum(count * airports) AS pair_rows"),
        F.count_distinct("station_id").alias("station_count"),
    )
    matched_codes = pairs.select("country", "icao", "airports").distinct()
    return country_stats.join(
        matched_codes.groupBy("country").agg(F.sum("airports").alias("airport_count")),
        "country",
    )


def station_null_profile(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count nulls per column of the resolved stations. A null code or time zone leaves flights without UTC times."""
    return null_profile(airport_stations(spark, input_dir, **options))


def station_map(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Return coverage map points for each airport that has a station and each station mapped to an airport.

    Airports are identified by ``airport_id`` because ``code`` may be null or duplicated. All tied stations are listed.
    """
    run = Run(spark, input_dir, **options)
    get_or_build_airport_stations(run)
    station_lookup = run.lookup("airport_stations")
    airports = clean_airports(run.raw("airports")).join(
        station_lookup, "airport_id", "left_semi"
    )
    airports = airports.selectExpr(
        "'airport'", "airport_id", "iata", "airport_latitude", "airport_longitude"
    )
    matched_stations = (
        run.raw("station_neighbors")
        .select("station_id", "lat", "lon")
        .join(station_lookup, "station_id", "left_semi")
    )
    # Deduplicate the coordinates repeated on each station row. On conflict, take the maximum; nulls rank lowest.
    stations = get_max_row_per_key(matched_stations, ["station_id"], ["lat", "lon"])
    points = airports.union(
        stations.selectExpr("'station'", "NULL", "station_id", "lat", "lon")
    )
    return points.toDF("kind", "airport_id", "code", "latitude", "longitude")
