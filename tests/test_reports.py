"""Tests for reports against hand-computed results. All flights, airports and stations are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from riskframe.plans.cleaning.airports import load_airports
from riskframe.plans.reports.ad_hoc import sql_over_stages
from riskframe.plans.reports.airport_quality import station_map
from riskframe.plans.reports.delay_patterns import (
    daily_network_delays,
    distance_delays,
    hourly_arrivals,
)
from riskframe.plans.reports.leaks import feature_leak_audit
from riskframe.plans.run import Run
from tests.awkward import US, make_flight, write_tables
from tests.comparing import assert_same_rows, collect_rows

# IATA code, ICAO code, time zone
AIRPORTS = [
    ("NYC", "KNYC", "America/New_York"),
    ("GMT", "KGMT", "GMT+0"),
    ("HLF", "KHLF", "America/St_Johns"),
    ("TPE", "KTPE", "ROC"),
    ("\\N", "KNIL", "Factory"),
    ("NST", "KNST", "GMT+1"),
]
# Station ID, station latitude, ICAO code, distance
NEIGHBORS = [
    ("1", 10.0, "KNYC", 1.0),
    ("2", 20.0, "KNYC", 1.0),
    ("3", 30.0, "KNYC", 2.0),
    ("4", 40.0, "KNIL", 1.0),
    *(("5", 50.0, icao, 1.0) for icao in ("KGMT", "KHLF", "KTPE")),
]
DELAYED_FLIGHT_FIELDS = {"dep_del15": 1.0, "dep_delay_new": 45.9}
FLIGHTS = [
    *[
        make_flight(
            "2019-01-07",
            1,
            "NYC",
            "GMT",
            crs_dep_time=2210,
            crs_arr_time=1005,
            **DELAYED_FLIGHT_FIELDS
        )
    ]
    * 2,
    make_flight("2019-01-07", 2, "NYC", "GMT", crs_dep_time=2300, crs_arr_time=1059),
    make_flight(
        "2019-01-08",
        3,
        "NYC",
        "HLF",
        crs_dep_time=1000,
        crs_arr_time=1440,
        distance=math.nan,
    ),
    make_flight(
        "2019-01-08",
        4,
        "NYC",
        "NST",
        distance=math.nan,
        tail_num=None,
        **DELAYED_FLIGHT_FIELDS
    ),
    make_flight("2019-01-08", 5, "NYC", "GMT", cancelled=1.0),
    make_flight(
        "2021-03-01",
        6,
        "TPE",
        "TPE",
        crs_arr_time=1200,
        distance_group=2,
        tail_num="N2",
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    airports = [
        {
            "airport_id": n,
            "country": US,
            "iata": iata,
            "icao": icao,
            "tz_timezone": timezone,
            "airport_latitude": n,
        }
        for n, (iata, icao, timezone) in enumerate(AIRPORTS)
    ]
    neighbors = [
        dict(zip(("station_id", "lat", "neighbor_call", "distance_to_neighbor"), row))
        for row in NEIGHBORS
    ]
    tables = {"airports": airports, "station_neighbors": neighbors, "flights": FLIGHTS}
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        {**tables, "weather_reports": [], "calendar_events": []},
    )


def test_iana_timezones_are_preserved(spark, folder):
    timezones = [
        row.tz_timezone
        for row in load_airports(spark, folder).orderBy("airport_id").collect()
    ]
    assert timezones == [
        "America/New_York",
        "GMT+0",
        "America/St_Johns",
        "ROC",
        "Factory",
        None,
    ]


def test_arrivals_are_grouped_by_utc_arrival_hour(spark, folder):
    expected = [
        ("GMT", "GMT+0", datetime(2019, 1, 8, 10), 2, 1),
        ("HLF", "America/St_Johns", datetime(2019, 1, 8, 18), 1, 0),
        ("NST", None, None, 1, 1),
        ("TPE", "ROC", datetime(2021, 3, 1, 4), 1, 0),
    ]
    assert_same_rows(collect_rows(hourly_arrivals(spark, folder)), expected)


def test_station_map_includes_tied_stations_and_airports_without_iata_code(
    spark, folder
):
    airports = [
        ("airport", n, code, float(n), None)
        for n, code in enumerate(["NYC", "GMT", "HLF", "TPE", None])
    ]
    stations = [("station", None, str(n), 10.0 * n, None) for n in (1, 2, 4, 5)]
    assert_same_rows(collect_rows(station_map(spark, folder)), airports + stations)


def test_delays_are_aggregated_by_day_and_by_distance(spark, folder):
    expected_by_day = [
        (2019, 1, 1, 7, 1, 1, 1, 50.0),
        (2019, 1, 1, 8, 2, 1, 1, 50.0),
        (2021, 1, 3, 1, 1, 1, 0, 0.0),
    ]
    assert_same_rows(collect_rows(daily_network_delays(spark, folder)), expected_by_day)
    expected_by_distance = [
        (1, 100.0, 1, 1, 50.0),
        (1, math.nan, 1, 1, 50.0),
        (2, 100.0, 1, 0, 0.0),
    ]
    assert_same_rows(collect_rows(distance_delays(spark, folder)), expected_by_distance)


def test_leak_audit_flags_source_flights_departing_after_prediction_time(spark, folder):
    # Flight 2 has a prediction time of 21:00, but its features use flight 1, which departed at 22:55.
    audit = {
        (row.split, row.feature): row[2:]
        for row in feature_leak_audit(spark, folder).collect()
    }
    assert (
        audit["train", "prev_flight_delayed"]
        == audit["train", "mean_carrier_delay"]
        == (3, 2, 1, 0, 115)
    )
    assert (
        audit["train", "origin_percent_delayed"] == (3, 0, 0, 0, None)
        and len(audit) == 8
    )
    assert audit["test", "prev_flight_delayed"] == (1, 0, 0, 0, None)


def test_sql_over_stages_traces_dropped_flights_and_is_read_only(
    spark, folder, tmp_path
):
    expected = [
        ("NYC", 2019, "1", 4, 3, 1, 3, 0.75),
        ("TPE", 2021, "5", 1, 0, 1, 0, None),
    ]
    assert_same_rows(
        collect_rows(sql_over_stages(spark, folder, output_dir=tmp_path)), expected
    )
    report = Run(spark, folder, tmp_path).reported("features")
    assert report["dropped"] == 1 and collect_rows(
        spark.read.parquet(report["listed_in"]).select("origin")
    ) == [("TPE",)]

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*")
    }
    statement = "SELECT airport FROM airport_pagerank ORDER BY 1 -- all of them"
    ranked_df = sql_over_stages(spark, folder, statement, output_dir=tmp_path)
    assert collect_rows(ranked_df) == [("GMT",), ("HLF",), ("NYC",)]
    with pytest.raises(ParseException):
        sql_over_stages(
            spark,
            folder,
            "INSERT INTO clean_flights SELECT * FROM clean_flights",
            output_dir=tmp_path,
        )
    assert {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*")
    } == mtimes_before
