"""Streaming jobs that process incoming weather reports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.clock import following_hour, format_hour, leading_date
from riskframe.plans.cleaning.airports import sites
from riskframe.plans.cleaning.flights import clean_raw_flights, filter_flown
from riskframe.plans.cleaning.merge import MERGED_SCHEMA, with_origin_weather
from riskframe.plans.cleaning.weather import (
    HOURLY_WEATHER_SCHEMA,
    REPORT_FIELDS,
    REPORT_PRECEDENCE,
    get_latest_per_airport_hour,
    filter_routine_reports,
)
from riskframe.plans.run import Run
from riskframe.sources.parquet import materialize_lookup
from riskframe.sources.schemas import (
    CODED_READINGS,
    STRING,
    build_schema,
    get_column_types,
)
from riskframe.streaming.flights import FLIGHT_COLUMNS
from riskframe.streaming.job import StreamJob, replay
from riskframe.streaming.table import expand_days, collect_day_numbers

REPORT_COLUMNS = ("station", "date", "report_type", *REPORT_FIELDS)

_REPORT_DATE_EXPR = "date(left(report_time, 10))"


class HourlyWeather(StreamJob):
    """Maintains the latest routine report per station and local hour."""

    name = "stream_hourly_weather"
    reads = {"weather_reports": REPORT_COLUMNS}

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        key_cols = ("station", "local_hour")
        schema = build_schema(**dict.fromkeys((*key_cols, *REPORT_PRECEDENCE), STRING))
        self.hours = self.table("hours", schema, key_cols, date=_REPORT_DATE_EXPR)

    def source(self, **streams: DataFrame) -> DataFrame:
        local_hour = following_hour(F.col("report_time"))
        reports_df = filter_routine_reports(streams["weather_reports"]).filter(
            local_hour.isNotNull()
        )
        return reports_df.withColumnRenamed("station_id", "station").withColumn(
            "local_hour", format_hour(local_hour)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.keep_greatest(
            batch,
            REPORT_PRECEDENCE,
            batch_id,
            collect_day_numbers(batch, F.expr(_REPORT_DATE_EXPR)),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class FlightWeatherMerge(StreamJob):
    """Joins flights to the weather at their prediction time, regardless of which record arrives first.

    New flights are joined to the stored weather. When an hour's report is added or superseded, its flights are updated.
    """

    name = "stream_flight_weather_merge"
    reads = {"flights": FLIGHT_COLUMNS, "weather_reports": REPORT_COLUMNS}

    _FLIGHT = ("flight_key", "flight_date", "origin", "predict_utc")
    _READINGS = (
        "hourly_dry_bulb_temperature",
        "hourly_wind_speed",
        "hourly_precipitation",
        "hourly_visibility",
    )

    # A flight's report is dated the same day or the day before, and a DST transition can shift that by another day.
    _REACH_DAYS = 2

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.sites = materialize_lookup(sites(run), "sites")
        self.weather = self.table(
            "weather",
            HOURLY_WEATHER_SCHEMA,
            ["hour_utc", "iata"],
            date=_REPORT_DATE_EXPR,
        )
        merged_schema = build_schema(
            **get_column_types(
                MERGED_SCHEMA,
                *self._FLIGHT,
                "station_id",
                *self._READINGS,
                *CODED_READINGS,
            )
        )
        self.merged = self.table(
            "merged", merged_schema, ["flight_key"], date="flight_date"
        )

    def source(self, **streams: DataFrame) -> DataFrame:
        # Union both streams into one query with one checkpoint, so neither side can get ahead of the other.
        reports_df = filter_routine_reports(streams["weather_reports"])
        return filter_flown(streams["flights"]).unionByName(
            reports_df, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = expand_days(
            collect_day_numbers(
                batch, leading_date(F.coalesce("fl_date", "report_time"))
            ),
            self._REACH_DAYS,
        )
        reports_df = get_latest_per_airport_hour(
            batch.filter("report_time IS NOT NULL"), self.sites
        )
        upserted_reports_df = self.weather.keep_greatest(
            reports_df, REPORT_PRECEDENCE, batch_id, days
        )
        changed_hours_df = upserted_reports_df.selectExpr(
            "iata AS origin", "hour_utc AS predict_utc"
        )

        existing_flights_df = self.merged.versions(batch_id, days).select(*self._FLIGHT)
        incoming_flights_df = clean_raw_flights(
            batch.filter("fl_date IS NOT NULL"), self.sites
        ).select(*self._FLIGHT)
        new_flights_df = incoming_flights_df.join(
            existing_flights_df, "flight_key", "left_anti"
        )
        affected_flights_df = existing_flights_df.join(
            changed_hours_df, changed_hours_df.columns, "left_semi"
        ).distinct()
        weather_df = self.weather.read(
            batch_id + 1, expand_days(days, self._REACH_DAYS)
        )
        self.merged.upsert(
            with_origin_weather(
                new_flights_df.unionByName(affected_flights_df), weather_df
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.merged.read().drop("flight_date")


def stream_hourly_weather(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay the weather reports as a stream, keeping the latest routine report per station and hour."""
    return replay(HourlyWeather(Run(spark, input_dir, **options)))


def stream_flight_weather_merge(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay flights and weather as two streams, joining each flight to the weather at its prediction time."""
    return replay(FlightWeatherMerge(Run(spark, input_dir, **options)))
