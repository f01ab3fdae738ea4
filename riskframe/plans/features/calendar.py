"""Calendar features for travel days and lockdowns."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.joins import join_lookup
from riskframe.plans.run import Run
from riskframe.sources.parquet import broadcast_if_small

TRAVEL_EVENT = "travel"


def expand_events(calendar: DataFrame) -> DataFrame:
    """Explode event windows into one row per ``holiday`` and ``event_date``.

    ``entries`` counts the distinct ``ds`` values whose window includes that date.
    """
    event_windows = calendar.selectExpr(
        "holiday",
        "ds",
        "date_add(ds, lower_window) AS first_day",
        "coalesce(date_add(ds, upper_window), ds_upper) AS last_day",
    )
    return (
        event_windows.filter("first_day <= last_day")
        .selectExpr(
            "holiday",
            "ds",
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day",
        )
        .groupBy("holiday", F.date_from_unix_date("day").alias("event_date"))
        .agg(F.count_distinct("ds").alias("entries"))
    )


def get_travel_days(run: Run) -> DataFrame:
    """Return the distinct travel dates (``ds``) listed in the calendar, broadcast if small."""
    days = (
        run.raw("calendar_events")
        .filter(F.col("holiday") == TRAVEL_EVENT)
        .select("ds")
        .distinct()
    )
    return broadcast_if_small(days, run.raw_path("calendar_events"))


def with_holiday_period(flights: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``holiday_period``: 1 if the flight date is in ``days``, otherwise 0."""
    flagged_flights = join_lookup(
        flights,
        days.withColumn("holiday_period", F.lit(1)),
        {"flight_date": "ds"},
        "flight_key",
    )
    return flagged_flights.fillna({"holiday_period": 0})


def event_days(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Expand travel days and lockdown windows into the daily event calendar that the forecasts use."""
    return expand_events(Run(spark, input_dir, **options).raw("calendar_events"))
