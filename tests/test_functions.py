"""Tests for column expressions against hand-computed values. The malformed strings are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskframe.functions import clock, draws, numbers
from riskframe.functions.scores import score_columns
from riskframe.functions.weather_codes import weather_flags
from tests.comparing import create_df, collect_rows


def evaluate(spark, expression_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", zip(values))
    return [
        result for (result,) in collect_rows(df.select(expression_fn(F.col("value"))))
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parses_only_valid_zero_padded_dates(spark):
    texts = [
        "2020-02-29",
        "2020-02-29 00:00:00",
        "2019-02-29",
        "2019-2-9",
        "",
        None,
        " 2020-02-29",
    ]
    assert (
        evaluate(spark, clock.leading_date, texts)
        == [date(2020, 2, 29)] * 2 + [None] * 5
    )


def test_scheduled_times_are_truncated_to_hour_and_converted_to_utc(spark):
    cases = [
        (date(2020, 7, 1), 1059, "America/New_York", datetime(2020, 7, 1, 14)),
        (date(2020, 1, 1), 5, "America/New_York", datetime(2020, 1, 1, 5)),
        (date(2020, 1, 1), 2359, "America/St_Johns", datetime(2020, 1, 2, 2, 30)),
        (date(2020, 1, 1), 2400, "America/New_York", None),
        (date(2020, 1, 1), -1, "America/New_York", None),
        (date(2020, 1, 1), 1200, None, None),
        (None, 1200, "America/New_York", None),
    ]
    df = create_df(
        spark, "day date, hhmm int, zone string", [case[:3] for case in cases]
    )
    utc = clock.to_utc(clock.scheduled_hour(df.day, df.hhmm), df.zone)
    assert collect_rows(df.select(utc)) == [case[3:] for case in cases]


def test_dst_gaps_and_overlaps_use_offset_before_transition(spark):
    def new_york_next_hour_to_utc(text):
        return clock.to_utc(clock.following_hour(text), F.lit("America/New_York"))

    gap_utc, overlap_utc = evaluate(
        spark, new_york_next_hour_to_utc, ["2019-03-10T01:30:00", "2019-11-03T00:30:00"]
    )
    assert (gap_utc, overlap_utc) == (
        datetime(2019, 3, 10, 7),
        datetime(2019, 11, 3, 5),
    )


def test_report_is_assigned_to_following_hour(spark):
    expected = {
        "2020-01-01T10:00:00": "2020-01-01T11:00:00",
        "2020-01-01T10:59:59": "2020-01-01T11:00:00",
        "1969-12-30T23:05:00": "1969-12-31T00:00:00",
        "2020-12-31T23:05:00": "2021-01-01T00:00:00",
        "2020-01-01T24:00:00": None,
        "2020-01-01 10:00:00": None,
        "2020-01-01T10:00:00\n": None,
        "2020-02-30T10:00:00": None,
        "2020-01-01": None,
    }
    assert evaluate(
        spark, lambda text: clock.format_hour(clock.following_hour(text)), expected
    ) == [*expected.values()]


def test_accepts_only_exact_time_zone_names(spark):
    names = [
        "Asia/Kathmandu",
        "UTC",
        "asia/kathmandu",
        "+02:00",
        "PST",
        "localtime",
        "\\N",
        "",
        None,
    ]
    assert evaluate(spark, clock.known_zone, names) == names[:2] + [None] * 7


def test_parses_only_plain_decimal_notation(spark):
    texts = [
        "72",
        " -007 ",
        "+0.05",
        "2147483648",
        "0.05s",
        "T",
        "VRB",
        "",
        None,
        "1e3",
        "NaN",
        ".5",
        "5.",
        "7\n",
        "٣",
    ]
    assert (
        evaluate(spark, numbers.parse_decimal, texts)
        == [72, -7, 0.05, 2147483648] + [None] * 11
    )
    assert evaluate(spark, numbers.parse_int, texts) == [72, -7] + [None] * 13
    assert evaluate(
        spark,
        lambda text: numbers.finite_or_null(numbers.parse_decimal(text)),
        ["9" * 400],
    ) == [None]


def test_truncation_toward_zero_does_not_overflow(spark):
    values = [2.9, -2.9, 1e300, -math.inf, None]
    assert evaluate(spark, numbers.toward_zero, values, "double") == [
        2,
        -2,
        1e300,
        -math.inf,
        None,
    ]


def test_weather_codes_match_case_sensitive_substrings(spark):
    rows = [
        ("-RA:02 BR:1", "OVC:08 20"),
        ("FZDZ", "BKN:07 SCT:04"),
        ("BLSN ra", "SCT:04"),
        (None, None),
    ]
    df = create_df(spark, "weather string, sky string", rows)
    flags = (
        df.withColumns(weather_flags(df.weather, df.sky))
        .drop("weather", "sky")
        .collect()
    )
    assert [
        {name for name, flag in row.asDict().items() if flag != 0} for row in flags
    ] == [
        {"rain", "mist", "overcast", "cloudy"},
        {"freezing", "drizzle", "broken", "scattered", "cloudy"},
        {"blowing", "snow", "scattered"},
        set(),
    ]


def test_computes_scores_from_confusion_matrix(spark):
    counts_df = create_df(spark, "tp long, fp long, fn long", [(3, 1, 3), (0, 0, 0)])
    assert collect_rows(counts_df.select(*score_columns().values())) == [
        pytest.approx((0.75, 0.5, 0.6, 15 / 22)),
        (0, 0, 0, 0),
    ]


@pytest.mark.parametrize("mean", [0.0, 0.2, 4.5, 2000.0])
def test_poisson_samples_have_equal_mean_and_variance(spark, mean):
    samples_df = spark.range(40_000).select(
        draws.poisson(F.col("id"), 1, mean).alias("copies")
    )
    assert tuple(
        samples_df.select(F.avg("copies"), F.var_pop("copies")).first()
    ) == pytest.approx((mean, mean), rel=0.05)


def test_samples_with_different_seeds_are_uncorrelated(spark):
    first, second = (draws.uniform(F.col("id"), seed) for seed in (1, 2))
    mean, correlation = (
        spark.range(40_000).select(F.avg(first), F.corr(first, second)).first()
    )
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)
