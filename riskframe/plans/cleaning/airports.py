"""Clean the airport lookup and map each airport to its weather station and time zone."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from riskframe.functions.clock import known_zone
from riskframe.operators.selection import get_min_row_per_key
from riskframe.plans.run import Run
from riskframe.sources.airport_file import (
    AIRPORT_FILE,
    NULL_MARKER,
    read_airport_file,
    write_airport_file,
)
from riskframe.sources.parquet import broadcast_if_small
from riskframe.sources.schemas import DOUBLE, LONG, STRING, build_schema

DOMESTIC_COUNTRIES = ("United States", "Puerto Rico", "Virgin Islands")

# Time zones missing from the published lookup, keyed by IATA code.
TIMEZONE_OVERRIDES = {"BIH": "America/Los_Angeles"}

AIRPORT_STATIONS_SCHEMA = build_schema(
    airport_id=LONG,
    **dict.fromkeys(
        ("station_id", "iata", "icao", "country", "timezone", "tz_timezone"), STRING
    ),
    distance_to_neighbor=DOUBLE,
    is_primary=BooleanType(),
)


def clean_airports(airports: DataFrame) -> DataFrame:
    """Replace null markers, empty strings and invalid time zones with null, and apply the time zone overrides."""
    timezone = known_zone(F.col("tz_timezone"))
    for iata, override in TIMEZONE_OVERRIDES.items():
        timezone = F.when(F.col("iata") == iata, override).otherwise(timezone)
    return airports.replace([NULL_MARKER, ""], None).withColumn("tz_timezone", timezone)


def get_station_distances(neighbors: DataFrame) -> DataFrame:
    """Return the station-airport pairs with a known distance, renaming the airport code to ``icao``."""
    valid_pairs = neighbors.filter(
        "distance_to_neighbor IS NOT NULL AND NOT isnan(distance_to_neighbor)"
    )
    return valid_pairs.withColumnRenamed("neighbor_call", "icao")


def find_nearest_stations(airports: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the nearest station for each domestic airport that has one, breaking ties by lowest station ID.

    IATA codes are not unique in the lookup, so ``is_primary`` marks one canonical airport per code.
    """
    order_columns = ["distance_to_neighbor", "station_id"]
    nearest = get_min_row_per_key(
        get_station_distances(neighbors).select("icao", *order_columns),
        ["icao"],
        order_columns,
    )
    rank_within_iata = F.row_number().over(
        Window.partitionBy("iata").orderBy(*order_columns, "airport_id")
    )
    return (
        clean_airports(airports.filter(F.col("country").isin(*DOMESTIC_COUNTRIES)))
        .join(nearest, "icao")
        .withColumn("is_primary", F.col("iata").isNotNull() & (rank_within_iata == 1))
    )


def broadcast_if_airports_small(run: Run, df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if the airport lookup is small. ``df`` must have at most one row per lookup row."""
    return broadcast_if_small(df, run.raw_path("airports"))


def sites(run: Run) -> DataFrame:
    """Return one row per ``iata`` with its ``station_id`` and ``tz_timezone``, broadcast if small."""
    nearest = find_nearest_stations(run.raw("airports"), run.raw("station_neighbors"))
    return broadcast_if_airports_small(
        run, nearest.filter("is_primary").select("iata", "station_id", "tz_timezone")
    )


def load_airports(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Load and clean the airport lookup from its published CSV format, exporting Parquet input to CSV first."""
    run = Run(spark, input_dir, **options)
    if run.has_airport_file:
        return clean_airports(run.raw("airports"))
    write_airport_file(run.raw("airports"), run.path(AIRPORT_FILE))
    return clean_airports(read_airport_file(spark, run.path(AIRPORT_FILE)))


def _find_nearest_stations_with_ties(run: Run) -> DataFrame:
    neighbors = run.raw("station_neighbors")
    nearest = find_nearest_stations(run.raw("airports"), neighbors).withColumnRenamed(
        "station_id", "first_station_id"
    )
    return (
        get_station_distances(neighbors)
        .join(
            broadcast_if_airports_small(run, nearest), ["icao", "distance_to_neighbor"]
        )
        .selectExpr(
            "airport_id",
            "station_id",
            "iata",
            "icao",
            "country",
            "timezone",
            "tz_timezone",
            "distance_to_neighbor",
            "is_primary AND station_id = first_station_id AS is_primary",
        )
        .distinct()
    )


def get_or_build_airport_stations(run: Run) -> DataFrame:
    """Return the ``airport_stations`` stage, building it if needed."""
    return run.stage(
        "airport_stations",
        AIRPORT_STATIONS_SCHEMA,
        lambda: _find_nearest_stations_with_ties(run),
        settings=(),
    )


def airport_stations(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Resolve each domestic airport to its time zone and nearest weather station, including ties."""
    return _find_nearest_stations_with_ties(Run(spark, input_dir, **options))
