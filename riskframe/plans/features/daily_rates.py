"""Daily traffic and delay metrics per airport, joined to flights as lagged features."""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import date_literal
from riskframe.operators.joins import join_lookup
from riskframe.plans.cleaning.flights import deduplicate_flights, filter_flown
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep, scratch_tables
from riskframe.sources.schemas import DATE, DOUBLE, LONG, STRING, build_schema

DAILY_MEASURES = ("departures", "delayed_departures", "inbound", "delayed_inbound")
DAILY_COUNTS_SCHEMA = build_schema(
    airport=STRING, flight_date=DATE, **dict.fromkeys(DAILY_MEASURES, LONG)
)

LAGGED_RATES_SCHEMA = build_schema(
    origin_flight_per_day=LONG,
    origin_delays_per_day=LONG,
    dest_flight_per_day=LONG,
    dest_delays_per_day=LONG,
    origin_percent_delayed=DOUBLE,
    dest_percent_delayed=DOUBLE,
)

_MEASURE_BY_ENDPOINT = {"origin": "departures", "dest": "inbound"}


def build_dated_flights(raw_flights: DataFrame) -> DataFrame:
    """Return deduplicated flown flights with the columns for daily counts. Skips UTC conversion, so no join is needed."""
    flights = deduplicate_flights(filter_flown(raw_flights), "dest", "dep_del15")
    return flights.select("flight_key", "flight_date", "origin", "dest", "dep_del15")


def compute_daily_counts(flights: DataFrame) -> DataFrame:
    """Count outbound and inbound flights per airport and date, and how many of each departed late."""
    endpoints = flights.filter("flight_date IS NOT NULL").selectExpr(
        "flight_date",
        "dep_del15 = 1 AS late",
        "stack(2, origin, true, dest, false) AS (airport, leaving)",
    )
    return endpoints.groupBy("airport", "flight_date").agg(
        F.expr("count_if(leaving) AS departures"),
        F.expr("count_if(leaving AND late) AS delayed_departures"),
        F.expr("count_if(NOT leaving) AS inbound"),
        F.expr("count_if(NOT leaving AND late) AS delayed_inbound"),
    )


def compute_lagged_metrics(
    daily_counts: DataFrame,
    endpoint: str,
    lag_days: int,
    excluded_date: datetime.date | None,
) -> DataFrame:
    """Return daily metrics keyed by ``endpoint`` (origin or dest) and ``flight_date`` shifted forward by ``lag_days``."""
    measure = _MEASURE_BY_ENDPOINT[endpoint]
    lagged_metrics = daily_counts.filter(f"{measure} > 0").selectExpr(
        f"airport AS {endpoint}",
        f"date_add(flight_date, {lag_days:d}) AS flight_date",
        f"{measure} AS {endpoint}_flight_per_day",
        f"delayed_{measure} AS {endpoint}_delays_per_day",
        f"delayed_{measure} / {measure} AS {endpoint}_percent_delayed",
    )
    return lagged_metrics.filter(
        ~F.col("flight_date").eqNullSafe(date_literal(excluded_date))
    )


def with_lagged_rates(
    flights: DataFrame,
    daily_counts: DataFrame,
    lag_days: int,
    excluded_date: datetime.date | None,
) -> DataFrame:
    """Add the :data:`LAGGED_RATES_SCHEMA` columns: origin and destination metrics exactly ``lag_days`` earlier, or nulls."""
    for endpoint in _MEASURE_BY_ENDPOINT:
        lagged_metrics = compute_lagged_metrics(
            daily_counts, endpoint, lag_days, excluded_date
        )
        flights = join_lookup(
            flights,
            lagged_metrics,
            {"flight_date": "flight_date", endpoint: endpoint},
            "flight_key",
        )
    return flights


def get_or_build_daily_counts(run: Run, flights: DataFrame) -> DataFrame:
    """Return the ``daily_airport_counts`` stage, building it if needed from the full set of dated or clean flights."""
    return run.stage(
        "daily_airport_counts",
        DAILY_COUNTS_SCHEMA,
        lambda: compute_daily_counts(flights),
        settings=(),
    )


def daily_airport_counts(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write each airport's daily total and delayed counts for departures and inbound flights."""
    run = Run(spark, input_dir, rebuild={"daily_airport_counts"}, **options)
    return get_or_build_daily_counts(run, build_dated_flights(run.raw("flights")))


def lagged_airport_rates(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write each flight's origin and destination traffic and delay rates from ``lag_days`` earlier."""
    run = Run(spark, input_dir, **options)
    with scratch_tables(spark):
        flights = keep(build_dated_flights(run.raw("flights")), "flights")
        get_or_build_daily_counts(run, flights)
        daily_counts = run.lookup("daily_airport_counts")
        flights_with_rates = with_lagged_rates(
            flights, daily_counts, run.settings.lag_days, run.settings.excluded_date
        )
        return run.write(
            "lagged_airport_rates",
            flights_with_rates.select(
                "flight_key",
                "flight_date",
                "origin",
                "dest",
                *LAGGED_RATES_SCHEMA.names,
            ),
        )
