"""Features for delay propagation from an aircraft's previous flight."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import DAY, minutes_between, scheduled_hour, to_utc
from riskframe.functions.numbers import nan_to_null, toward_zero
from riskframe.operators.ordering import with_previous
from riskframe.plans.cleaning.flights import build_clean_flights, has_tail_num_skew
from riskframe.plans.run import Run
from riskframe.sources.schemas import INT, LONG, STRING, build_schema

# A delay is assumed not to propagate if the aircraft lands more than this many minutes before its next departure.
RECOVERY_MINUTES = 90

# Sort order of an aircraft's flights. UTC times have hourly precision, so local time and flight key break ties.
FLIGHT_ORDER = ("flight_date", "sched_dep_utc", "crs_dep_time", "flight_key")

PREVIOUS_FLIGHT_SCHEMA = build_schema(
    flight_key=STRING, prev_flight_key=STRING, gap_minutes=LONG, prev_flight_delayed=INT
)


def with_previous_flight(
    flights: DataFrame,
    arrival_col: str = "sched_arr_utc",
    hot: bool | None = None,
    arrival_delay: str = "arr_delay",
    block: str | None = None,
) -> DataFrame:
    """Add ``prev_flight_key``, ``gap_minutes`` since that flight's ``arrival_col``, and ``prev_flight_delayed``.

    The flag is 1 if the previous flight departed late, arrived at this flight's origin and left too little turnaround
    time to recover. A missing gap or arrival delay is treated as 0. The current flight's label is not used.
    """
    lag_cols = ["flight_key", "dest", "dep_del15", arrival_delay, arrival_col]
    flights = with_previous(flights, "tail_num", FLIGHT_ORDER, lag_cols, hot, block)
    gap = minutes_between(F.col(f"previous.{arrival_col}"), F.col("sched_dep_utc"))
    prev_arrival_delay = toward_zero(
        F.zeroifnull(nan_to_null(F.col(f"previous.{arrival_delay}")))
    )
    is_inbound_delayed = F.expr("previous.dep_del15 = 1 AND previous.dest = origin")
    delay_propagates = is_inbound_delayed & F.zeroifnull(gap).between(
        0, prev_arrival_delay + RECOVERY_MINUTES
    )
    return flights.withColumns(
        {
            "prev_flight_key": F.col("previous.flight_key"),
            "gap_minutes": gap,
            "prev_flight_delayed": F.when(delay_propagates, 1).otherwise(0),
        }
    ).drop("previous")


def with_rolled_arrival(flights: DataFrame) -> DataFrame:
    """Add ``is_overnight`` (arrival precedes departure) and ``rolled_arr_utc``, which adds a day to those arrivals."""
    is_overnight = F.expr("coalesce(sched_arr_utc < sched_dep_utc, false)")
    next_day_arrival = to_utc(
        scheduled_hour(F.col("flight_date"), F.col("crs_arr_time")) + DAY,
        F.col("dest_tz"),
    )
    adjusted_arrival = F.when(is_overnight, next_day_arrival).otherwise(
        F.col("sched_arr_utc")
    )
    return flights.withColumns(
        {"is_overnight": is_overnight, "rolled_arr_utc": adjusted_arrival}
    )


def _select_rotation_columns(flights: DataFrame, *extra_cols: str) -> DataFrame:
    return flights.select(
        "tail_num",
        *FLIGHT_ORDER,
        "origin",
        "dest",
        "dep_del15",
        "arr_delay",
        *extra_cols,
    )


def _build_previous_flight_flags(run: Run, flights: DataFrame) -> DataFrame:
    return with_previous_flight(
        _select_rotation_columns(flights, "sched_arr_utc"), hot=has_tail_num_skew(run)
    )


def previous_flight_delay(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write a flag for flights with a delayed inbound aircraft and too little turnaround time to recover."""
    run = Run(spark, input_dir, rebuild={"previous_flight_delay"}, **options)
    flights = build_clean_flights(run, "tail_num", "arr_delay")
    return run.stage(
        "previous_flight_delay",
        PREVIOUS_FLIGHT_SCHEMA,
        lambda: _build_previous_flight_flags(run, flights),
        settings=(),
    )


def overnight_turnarounds(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Shift overnight arrivals to the next day and recompute the previous-flight flag."""
    run = Run(spark, input_dir, **options)
    overnight_cols = ("is_overnight", "rolled_arr_utc")
    flights = _select_rotation_columns(
        with_rolled_arrival(build_clean_flights(run, "tail_num", "arr_delay")),
        *overnight_cols,
    )
    flagged = with_previous_flight(flights, "rolled_arr_utc", has_tail_num_skew(run))
    return flagged.select(
        "flight_key", *overnight_cols, "gap_minutes", "prev_flight_delayed"
    )


def previous_flight_leak_check(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Check the previous-flight flag for label leakage, indicated by a correlation with the label near 1."""
    run = Run(spark, input_dir, **options)
    counts = _build_previous_flight_flags(
        run, build_clean_flights(run, "tail_num", "arr_delay")
    ).selectExpr(
        "count(*) AS flights",
        "count_if(dep_del15 = 1) AS delayed",
        "count_if(prev_flight_delayed = 1) AS flagged",
        "count_if(prev_flight_delayed = 1 AND dep_del15 = 1) AS flagged_and_delayed",
    )
    # For two binary columns, the Pearson correlation (phi coefficient) can be computed from these four counts.
    n_flights, n_delayed, n_flagged, n_both = (
        F.col(name).cast("double") for name in counts.columns
    )
    denominator = F.sqrt(
        n_delayed * (n_flights - n_delayed) * n_flagged * (n_flights - n_flagged)
    )
    return counts.withColumn(
        "correlation",
        F.try_divide(n_flights * n_both - n_delayed * n_flagged, denominator),
    )
