"""Trailing-window delay rates by carrier and origin, as of each flight's prediction time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.clock import DAY
from riskframe.operators.joins import join_lookup
from riskframe.operators.trailing import TrailingWindow, compute_trailing_rates
from riskframe.plans.cleaning.flights import (
    PREDICTION_LEAD,
    build_clean_flights,
    is_delayed,
    get_or_build_clean_flights,
    with_split,
)
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep
from riskframe.sources.schemas import DOUBLE, STRING, TIMESTAMP, build_schema

# Window over prediction times. It includes flights departing as little as an hour before the current flight,
# so it leaks outcomes that are not yet known at prediction time.
LAST_DAY = TrailingWindow(DAY)

# Window over scheduled departure times, covering the 24 hours before the prediction time.
LAST_DAY_BEFORE_BLACKOUT = TrailingWindow(PREDICTION_LEAD + DAY, PREDICTION_LEAD + 1)

ROLLING_DAYS = (1, 7, 30)

# Partition by split so that test windows never include training rows.
_CARRIER_KEYS = ("split", "op_carrier")

CARRIER_RATES_SCHEMA = build_schema(
    split=STRING, op_carrier=STRING, predict_utc=TIMESTAMP, mean_carrier_delay=DOUBLE
)


def _compute_trailing_delay_rates(
    flights: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    as_of_col: str,
    windows: Mapping[str, TrailingWindow],
) -> DataFrame:
    return compute_trailing_rates(
        flights, keys, event_time_col, as_of_col, is_delayed(), windows
    )


def _join_rates(
    flights: DataFrame, rates: DataFrame, keys: Sequence[str], as_of_col: str
) -> DataFrame:
    return join_lookup(
        flights, rates, {name: name for name in (as_of_col, *keys)}, "flight_key"
    )


def carrier_rates(flights: DataFrame) -> DataFrame:
    """Compute ``mean_carrier_delay`` over :data:`LAST_DAY` for each split, carrier and prediction time."""
    return _compute_trailing_delay_rates(
        flights,
        _CARRIER_KEYS,
        "predict_utc",
        "predict_utc",
        {"mean_carrier_delay": LAST_DAY},
    )


def with_carrier_rates(flights: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the output of :func:`carrier_rates` to ``flights``, which must have a ``split`` column."""
    return _join_rates(flights, rates, _CARRIER_KEYS, "predict_utc")


def get_or_build_carrier_rates(run: Run) -> DataFrame:
    """Load or build the ``carrier_rates`` stage and return it as a lookup table for joins."""

    def build() -> DataFrame:
        return carrier_rates(
            with_split(get_or_build_clean_flights(run), run.settings.test_year)
        )

    run.stage("carrier_rates", CARRIER_RATES_SCHEMA, build, settings=["test_year"])
    return run.lookup("carrier_rates")


def carrier_trailing_delay(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Compute each flight's trailing 24-hour carrier delay rate, and a variant that excludes the blackout period."""
    run = Run(spark, input_dir, **options)
    clean_flights = with_split(build_clean_flights(run), run.settings.test_year)
    flights = keep(
        clean_flights.select(
            "flight_key", *_CARRIER_KEYS, "dep_del15", "predict_utc", "sched_dep_utc"
        ),
        "flights",
    )
    blackout_windows = {"blackout_carrier_delay": LAST_DAY_BEFORE_BLACKOUT}
    blackout_rates = _compute_trailing_delay_rates(
        flights, _CARRIER_KEYS, "sched_dep_utc", "sched_dep_utc", blackout_windows
    )
    enriched = _join_rates(
        with_carrier_rates(flights, carrier_rates(flights)),
        blackout_rates,
        _CARRIER_KEYS,
        "sched_dep_utc",
    )
    return enriched.selectExpr(
        "flight_key",
        "split",
        "zeroifnull(mean_carrier_delay_events) AS window_flights",
        "mean_carrier_delay",
        "blackout_carrier_delay",
    )


def rolling_delay_rates(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day origin and carrier delay rates as of each flight's prediction time."""
    clean_flights = build_clean_flights(Run(spark, input_dir, **options))
    required_cols = (
        "flight_key",
        "origin",
        "op_carrier",
        "dep_del15",
        "predict_utc",
        "sched_dep_utc",
    )
    flights = enriched = keep(clean_flights.select(*required_cols), "flights")
    rate_cols: list[str] = []
    for prefix, key in (("origin", "origin"), ("carrier", "op_carrier")):
        windows = {
            f"{prefix}_rate_{days}d": TrailingWindow(days * DAY)
            for days in ROLLING_DAYS
        }
        rates = _compute_trailing_delay_rates(
            flights, [key], "sched_dep_utc", "predict_utc", windows
        )
        enriched = _join_rates(enriched, rates, [key], "predict_utc")
        rate_cols.extend(windows)
    return enriched.select("flight_key", *rate_cols)
