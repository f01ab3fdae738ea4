"""Streaming jobs that process incoming flight records."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.clock import DAY, leading_date
from riskframe.operators.trailing import with_trailing_sums
from riskframe.plans.cleaning.airports import sites
from riskframe.plans.cleaning.flights import (
    CLEAN_FLIGHTS_SCHEMA,
    FLIGHT_KEY_COLUMNS,
    clean_raw_flights,
    filter_flown,
    with_key_and_date,
    with_utc_schedule,
)
from riskframe.plans.features.daily_rates import (
    DAILY_COUNTS_SCHEMA,
    DAILY_MEASURES,
    compute_daily_counts,
    build_dated_flights,
)
from riskframe.plans.features.recent_delays import LAST_DAY
from riskframe.plans.features.rotations import FLIGHT_ORDER
from riskframe.plans.run import Run
from riskframe.sources.parquet import materialize_lookup
from riskframe.sources.schemas import LONG, STRING, build_schema, get_column_types
from riskframe.streaming.job import StreamJob, replay
from riskframe.streaming.table import expand_days, collect_day_numbers

FLIGHT_COLUMNS = (
    *FLIGHT_KEY_COLUMNS,
    "year",
    "dest",
    "crs_arr_time",
    "dep_del15",
    "cancelled",
)


def build_flight_schema(*columns: str) -> StructType:
    """Build a schema with the flight key, flight date and the given columns of the clean flights table."""
    return build_schema(
        **get_column_types(CLEAN_FLIGHTS_SCHEMA, "flight_key", "flight_date", *columns)
    )


def collect_flight_days(batch: DataFrame) -> set[int]:
    """Collect the distinct day numbers of the raw flights in a batch."""
    return collect_day_numbers(batch, leading_date(F.col("fl_date")))


class FlightStream(StreamJob):
    """Base class for streaming jobs over flown, labelled flights."""

    reads = {"flights": FLIGHT_COLUMNS}

    def source(self, **streams: DataFrame) -> DataFrame:
        return filter_flown(streams["flights"])


class CleanFlights(FlightStream):
    """Cleans and deduplicates flights, including late-arriving records."""

    name = "stream_clean_flights"
    reads = {"flights": (*FLIGHT_COLUMNS, "tail_num")}

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.sites = materialize_lookup(sites(run), "sites")
        schedule_cols = (
            "origin_tz",
            "dest_tz",
            "sched_dep_utc",
            "sched_arr_utc",
            "predict_utc",
        )
        schema = build_flight_schema(
            "op_carrier", "tail_num", "origin", "dest", "dep_del15", *schedule_cols
        )
        self.flights = self.table("flights", schema, ["flight_key"], date="flight_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.flights.insert_new(
            clean_raw_flights(batch, self.sites, "tail_num"),
            batch_id,
            collect_flight_days(batch),
        )

    def result(self) -> DataFrame:
        return self.flights.versions().drop("batch")


class DailyAirportDelays(FlightStream):
    """Maintains each airport's daily flight and delay counts. Duplicate flights are counted only once."""

    name = "stream_daily_airport_delays"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.seen = self.table(
            "seen",
            build_flight_schema("origin", "dest", "dep_del15"),
            ["flight_key"],
            date="flight_date",
        )
        self.counts = self.table(
            "counts",
            DAILY_COUNTS_SCHEMA,
            ["flight_date", "airport"],
            date="flight_date",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_flight_days(batch)
        new_counts_df = compute_daily_counts(
            self.seen.insert_new(build_dated_flights(batch), batch_id, days)
        ).alias("added")
        joined_df = new_counts_df.join(
            self.counts.read(batch_id, days).alias("stored"),
            list(self.counts.key),
            "left",
        )
        total_exprs = (
            f"added.{name} + zeroifnull(stored.{name}) AS {name}"
            for name in DAILY_MEASURES
        )
        self.counts.upsert(
            joined_df.selectExpr(*self.counts.key, *total_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CarrierTrailingDelay(FlightStream):
    """Maintains each carrier's trailing 24-hour delay rate. Late-arriving records update every affected window."""

    name = "stream_carrier_trailing_delay"

    # A flight's prediction time is within a day of its local date. It affects the windows that end up to a day
    # later, and its own window starts a day earlier.
    _REACH_DAYS = 2

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.sites = materialize_lookup(sites(run), "sites")
        seen_schema = build_flight_schema("op_carrier", "predict_utc", "dep_del15")
        self.seen = self.table("seen", seen_schema, ["flight_key"], date="flight_date")
        column_types = dict.fromkeys(
            ("second", "flights", "delayed", "window_flights", "window_delayed"), LONG
        )
        utc_date_expr = f"date_from_unix_date(int(floor(second / {DAY})))"
        hourly_schema = build_schema(op_carrier=STRING, **column_types)
        self.hours = self.table(
            "hours", hourly_schema, ["second", "op_carrier"], date=utc_date_expr
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_flight_days(batch)
        new_flights_df = self.seen.insert_new(
            clean_raw_flights(batch, self.sites).filter("predict_utc IS NOT NULL"),
            batch_id,
            days,
        )
        new_counts_df = new_flights_df.selectExpr(
            "op_carrier",
            "unix_seconds(predict_utc) AS second",
            "1 AS flights",
            "int(dep_del15) AS delayed",
            "1 AS added",
        )
        existing_df = self.hours.read(
            batch_id, expand_days(days, self._REACH_DAYS)
        ).withColumn("added", F.lit(0))
        count_cols = ["flights", "delayed", "added"]
        hourly_counts_df = (
            new_counts_df.unionByName(existing_df.select(*new_counts_df.columns))
            .groupBy("op_carrier", "second")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        windowed_df = with_trailing_sums(
            hourly_counts_df, ["op_carrier"], count_cols, {"window": LAST_DAY}
        )
        self.hours.upsert(windowed_df.filter("added > 0 OR window_added > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "op_carrier",
            "timestamp_seconds(second) AS predict_utc",
            "flights",
            "window_flights",
            "try_divide(window_delayed, window_flights) AS mean_carrier_delay",
        )


class AircraftStatus(FlightStream):
    """Tracks each aircraft's latest flight.

    A maximum is unaffected by duplicates and arrival order, so this is a plain streaming aggregation with one row of
    state per aircraft.
    """

    name = "stream_aircraft_status"
    reads = {"flights": (*FLIGHT_COLUMNS, "tail_num", "arr_delay")}
    output_mode = "update"

    _STATUS = ("dest", "sched_arr_utc", "dep_del15", "arr_delay")

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.sites = materialize_lookup(sites(run), "sites")
        schema = build_schema(
            **get_column_types(
                CLEAN_FLIGHTS_SCHEMA, "tail_num", "flight_key", *self._STATUS
            )
        )
        self.aircraft = self.table("aircraft", schema, ["tail_num"])

    def source(self, **streams: DataFrame) -> DataFrame:
        flights_df = with_key_and_date(
            super().source(**streams).filter("tail_num IS NOT NULL")
        )
        latest_flight = F.max(F.struct(*FLIGHT_ORDER, *self._STATUS)).alias("latest")
        return (
            with_utc_schedule(flights_df, self.sites)
            .groupBy("tail_num")
            .agg(latest_flight)
            .select("tail_num", "latest.*")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.aircraft.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.aircraft.read()


def stream_clean_flights(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay the flights as a stream, cleaning, deduplicating and storing them."""
    return replay(CleanFlights(Run(spark, input_dir, **options)))


def stream_daily_airport_delays(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay the flights as a stream, maintaining each airport's daily flight and delay counts."""
    return replay(DailyAirportDelays(Run(spark, input_dir, **options)))


def stream_carrier_trailing_delay(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay the flights as a stream, maintaining each carrier's trailing 24-hour delay rate."""
    return replay(CarrierTrailingDelay(Run(spark, input_dir, **options)))


def stream_aircraft_status(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Replay the flights as a stream, tracking each aircraft's latest flight."""
    return replay(AircraftStatus(Run(spark, input_dir, **options)))
