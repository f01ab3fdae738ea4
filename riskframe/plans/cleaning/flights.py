"""Filter raw flights to flown, labelled records, deduplicate them and convert their schedules to UTC."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import (
    HOUR,
    MAX_EPOCH_SECONDS,
    MINUTE,
    leading_date,
    scheduled_hour,
    to_utc,
)
from riskframe.functions.numbers import toward_zero
from riskframe.operators.ordering import has_hot_key
from riskframe.operators.profiling import row_counts
from riskframe.plans.cleaning.airports import sites
from riskframe.plans.run import Run
from riskframe.sources.schemas import (
    DATE,
    FLIGHTS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
    get_column_types,
)

# A prediction is made this many seconds before the scheduled departure.
PREDICTION_LEAD = 2 * HOUR

# Natural key of a flight. Rows that match on these columns are duplicates.
FLIGHT_KEY_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "crs_dep_time",
)

# Columns known only after departure are excluded to prevent data leakage. The exceptions are
# the label, and arr_delay, which is only read for an aircraft's previous flight.
PASSTHROUGH_COLUMNS = (
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "op_unique_carrier",
    "op_carrier_airline_id",
    "op_carrier",
    "tail_num",
    "origin",
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "arr_delay",
    "dep_del15",
    "crs_elapsed_time",
    "distance",
    "distance_group",
)

CLEAN_FLIGHTS_SCHEMA = build_schema(
    flight_key=STRING,
    flight_date=DATE,
    **get_column_types(FLIGHTS_SCHEMA, *PASSTHROUGH_COLUMNS),
    origin_tz=STRING,
    dest_tz=STRING,
    sched_dep_utc=TIMESTAMP,
    sched_arr_utc=TIMESTAMP,
    predict_utc=TIMESTAMP,
)


def is_delayed() -> Column:
    """Return a predicate for flights that departed at least 15 minutes late."""
    return F.expr("dep_del15 = 1")


def is_flown() -> Column:
    """Return a predicate for labelled, non-cancelled flights. Diverted flights did depart, so they are included."""
    return F.expr("dep_del15 IN (0, 1) AND cancelled != 1")


def filter_flown(raw_flights: DataFrame) -> DataFrame:
    """Return the rows that satisfy :func:`is_flown`."""
    return raw_flights.filter(is_flown())


def actual_departure() -> Column:
    """Return the actual departure timestamp at minute precision, treating early departures as on time.

    The result is null if the schedule or ``dep_delay_new`` is missing, the delay is negative, or the year exceeds 9999.
    """
    scheduled_seconds = (
        F.unix_seconds("sched_dep_utc") + F.col("crs_dep_time") % 100 * MINUTE
    )
    actual_seconds = scheduled_seconds + toward_zero(F.col("dep_delay_new")) * MINUTE
    return F.when(
        (F.col("dep_delay_new") >= 0) & (actual_seconds <= MAX_EPOCH_SECONDS),
        F.timestamp_seconds(actual_seconds.cast("long")),
    )


def with_key_and_date(raw_flights: DataFrame) -> DataFrame:
    """Add ``flight_key`` (the concatenated key columns) and ``flight_date`` (null if it cannot be parsed)."""
    return raw_flights.withColumns(
        {
            "flight_key": F.concat_ws("|", *FLIGHT_KEY_COLUMNS),
            "flight_date": leading_date(F.col("fl_date")),
        }
    )


def derive_calendar_columns(flight_date: Column) -> dict[str, Column]:
    """Return the calendar expressions derived from ``flight_date``, keyed by column name."""
    extractors = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "day_of_month": F.dayofmonth,
    }
    return {
        **{name: extract(flight_date) for name, extract in extractors.items()},
        "day_of_week": F.weekday(flight_date) + 1,
    }


def format_key_part(column_name: str) -> Column:
    """Extract the string value of a key column from ``flight_key``."""
    return F.substring_index(
        F.substring_index("flight_key", "|", FLIGHT_KEY_COLUMNS.index(column_name) + 1),
        "|",
        -1,
    )


def deduplicate_flights(raw_flights: DataFrame, *columns: str) -> DataFrame:
    """Return one row per flight with its key columns, ``flight_key``, ``flight_date`` and the given raw columns.

    Duplicates match on every column, so only the required columns are read and shuffled. Each task
    deduplicates its rows before the shuffle, regardless of how many duplicates a flight has.
    """
    return with_key_and_date(
        raw_flights.selectExpr(
            *dict.fromkeys([*FLIGHT_KEY_COLUMNS, *columns])
        ).distinct()
    )


def with_utc_schedule(flights: DataFrame, airport_sites: DataFrame) -> DataFrame:
    """Add both airports' time zones and the UTC departure, arrival and prediction times, truncated to the hour.

    The arrival uses the departure date, even for overnight flights. Times that cannot be converted are
    set to null and the row is retained.
    """
    for endpoint in ("origin", "dest"):
        flights = flights.join(
            airport_sites.selectExpr(
                f"iata AS {endpoint}", f"tz_timezone AS {endpoint}_tz"
            ),
            endpoint,
            "left",
        )
    flight_date = F.col("flight_date")
    origin_tz = F.col("origin_tz")
    local_departure = scheduled_hour(flight_date, F.col("crs_dep_time"))
    return flights.withColumns(
        {
            "sched_dep_utc": to_utc(local_departure, origin_tz),
            "sched_arr_utc": to_utc(
                scheduled_hour(flight_date, F.col("crs_arr_time")), F.col("dest_tz")
            ),
            "predict_utc": to_utc(local_departure - PREDICTION_LEAD, origin_tz),
        }
    )


def clean_raw_flights(
    raw_flights: DataFrame, airport_sites: DataFrame, *columns: str
) -> DataFrame:
    """Return clean flights with their key, year, label, destination and schedule, plus the given raw columns."""
    flights = deduplicate_flights(
        filter_flown(raw_flights), "year", "dep_del15", "dest", "crs_arr_time", *columns
    )
    return with_utc_schedule(flights, airport_sites)


def build_clean_flights(run: Run, *columns: str) -> DataFrame:
    """Apply :func:`clean_raw_flights` to the raw tables without materializing, for jobs that read a few columns once."""
    return clean_raw_flights(run.raw("flights"), sites(run), *columns)


def assign_split(test_year: int) -> Column:
    """Return ``'test'`` from ``test_year`` onward. Earlier flights get ``'train'``, or null if a scheduled time is null."""
    return F.expr(
        f"""CASE WHEN year >= {test_year:d} THEN 'test'
                 WHEN sched_dep_utc IS NOT NULL AND sched_arr_utc IS NOT NULL THEN 'train' END"""
    )


def with_split(flights: DataFrame, test_year: int) -> DataFrame:
    """Add the ``split`` column and drop flights that are in neither the train nor the test set."""
    return flights.withColumn("split", assign_split(test_year)).filter(
        "split IS NOT NULL"
    )


def filter_train_split(flights: DataFrame, test_year: int) -> DataFrame:
    """Filter to the train set, using a year predicate that can be pushed down to the scan."""
    return flights.filter(
        f"year < {test_year:d} AND sched_dep_utc IS NOT NULL AND sched_arr_utc IS NOT NULL"
    )


def training_flights(run: Run, *columns: str) -> DataFrame:
    """Return the train split of :func:`build_clean_flights`."""
    return filter_train_split(
        build_clean_flights(run, *columns), run.settings.test_year
    )


def has_tail_num_skew(run: Run) -> bool:
    """Check whether ``tail_num`` is too skewed to partition a window by. Reads only that raw column, duplicates included."""
    return has_hot_key(run.raw("flights"), "tail_num")


def get_or_build_clean_flights(run: Run) -> DataFrame:
    """Return the ``clean_flights`` stage, building it if needed."""

    def audit(stage_df: DataFrame) -> dict[str, int]:
        raw_flights = run.raw("flights")
        return row_counts(
            raw=raw_flights,
            labelled=filter_flown(raw_flights),
            without_repeats=stage_df,
        )

    return run.stage(
        "clean_flights",
        CLEAN_FLIGHTS_SCHEMA,
        lambda: build_clean_flights(run, *PASSTHROUGH_COLUMNS),
        settings=(),
        audit=audit,
    )


def clean_flights(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write one row per flown, labelled flight, with its UTC schedule and prediction time."""
    return get_or_build_clean_flights(
        Run(spark, input_dir, rebuild={"clean_flights"}, **options)
    )
