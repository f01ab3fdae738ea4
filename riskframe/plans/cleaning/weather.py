"""Deduplicate raw weather reports to one per active airport and UTC hour."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import following_hour, to_utc
from riskframe.functions.packed import pack, unpack
from riskframe.operators.profiling import row_counts
from riskframe.operators.selection import get_max_row_per_key
from riskframe.plans.cleaning.airports import broadcast_if_airports_small, sites
from riskframe.plans.cleaning.flights import filter_flown
from riskframe.plans.run import Run
from riskframe.sources.schemas import HOURLY_READINGS, STRING, TIMESTAMP, build_schema

ROUTINE_REPORT_TYPE = "FM-15"

REPORT_FIELDS = ("elevation", "name", *HOURLY_READINGS)

# Sort order for selecting the latest report in each hour. The report fields break timestamp ties.
REPORT_PRECEDENCE = ("report_time", *REPORT_FIELDS)

HOURLY_WEATHER_SCHEMA = build_schema(
    iata=STRING,
    hour_utc=TIMESTAMP,
    station_id=STRING,
    **dict.fromkeys(REPORT_PRECEDENCE, STRING),
)


def filter_routine_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the routine hourly reports, dropping their long free-text remarks."""
    routine_reports = raw_reports.filter(F.col("report_type") == ROUTINE_REPORT_TYPE)
    return routine_reports.selectExpr(
        "station AS station_id", "date AS report_time", *REPORT_FIELDS
    )


def get_latest_per_airport_hour(
    reports: DataFrame, airport_sites: DataFrame, fields: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """For each airport and UTC hour, return ``fields`` from its station's latest report in the preceding hour.

    A station may serve many airports, so its reports are deduplicated before the join fans them out.
    Deduplication uses UTC because two local hours around a DST transition can map to the same instant.
    """
    station_keys = ["station_id", "tz_timezone"]
    # Use the lowest IATA code as a compact surrogate key for each station and time zone pair.
    site_key = F.min("iata").over(Window.partitionBy(*station_keys))
    site_lookup = airport_sites.filter("tz_timezone IS NOT NULL").withColumn(
        "site", site_key
    )
    hour_utc = to_utc(following_hour(F.col("report_time")), F.col("tz_timezone"))
    reports_with_hour = (
        reports.join(site_lookup.select(*station_keys, "site").distinct(), "station_id")
        # explode blocks predicate pushdown, so each timestamp is parsed once rather than twice.
        .withColumn("hour_utc", F.explode(F.array(hour_utc))).filter(
            "hour_utc IS NOT NULL"
        )
    )
    # Prune the sort columns after the last requested field: reports tied up to there match on all requested fields.
    order_columns = REPORT_PRECEDENCE[
        : max(map(REPORT_PRECEDENCE.index, fields), default=0) + 1
    ]
    packed = reports_with_hour.select(
        "hour_utc", "site", pack(order_columns).alias("report")
    )
    latest_reports = unpack(
        get_max_row_per_key(packed, ["hour_utc", "site"], ["report"]),
        "report",
        order_columns,
    )
    return latest_reports.join(site_lookup, "site").selectExpr(
        "iata", "hour_utc", "station_id", "report_time", *fields
    )


def get_active_airport_sites(run: Run) -> DataFrame:
    """Return the sites of airports that are the origin or destination of at least one flown flight."""
    active_airports = (
        filter_flown(run.raw("flights"))
        .selectExpr("explode(array(origin, dest)) AS iata")
        .distinct()
    )
    return broadcast_if_airports_small(run, sites(run).join(active_airports, "iata"))


def build_hourly_weather(run: Run, fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Build hourly weather with the given ``fields`` from the raw tables, without materializing."""
    return get_latest_per_airport_hour(
        filter_routine_reports(run.raw("weather_reports")),
        get_active_airport_sites(run),
        fields,
    )


def get_or_build_hourly_weather(run: Run) -> DataFrame:
    """Return the ``hourly_weather`` stage, building it if needed."""

    def audit(stage_df: DataFrame) -> dict[str, int]:
        raw_reports = run.raw("weather_reports")
        return row_counts(
            raw=raw_reports,
            routine=filter_routine_reports(raw_reports),
            hourly=stage_df,
        )

    return run.stage(
        "hourly_weather",
        HOURLY_WEATHER_SCHEMA,
        lambda: build_hourly_weather(run),
        settings=(),
        audit=audit,
    )


def hourly_weather(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write the latest routine weather report for each active airport and UTC hour."""
    return get_or_build_hourly_weather(
        Run(spark, input_dir, rebuild={"hourly_weather"}, **options)
    )
