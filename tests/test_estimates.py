"""Tests that approximate reports stay within their error bounds."""

import re

import numpy as np
import pandas as pd
import pytest

from riskframe.plans.cleaning.flights import FLIGHT_KEY_COLUMNS
from riskframe.plans.reports.flight_quality import approx_distinct_flights
from riskframe.plans.reports.weather_quality import (
    PERCENTILES,
    approx_weather_quantiles,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    flights_by_year = dict(
        list(pd.read_parquet(f"{folder}/flights.parquet").groupby("year"))
    )
    estimates = approx_distinct_flights(spark, folder).collect()
    assert sorted(row.year for row in estimates) == list(flights_by_year)
    for year, raw_row_count, *approx_counts in estimates:
        flights_pdf = flights_by_year[year]
        exact_counts = [
            len(flights_pdf.drop_duplicates(FLIGHT_KEY_COLUMNS)),
            flights_pdf.tail_num.nunique(),
            len(flights_pdf.groupby(["origin", "dest"])),
        ]
        assert raw_row_count == len(flights_pdf) and approx_counts == pytest.approx(
            exact_counts, rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    routine_reports_pdf = pd.read_parquet(f"{folder}/weather_reports.parquet").query(
        "report_type == 'FM-15'"
    )
    quantiles_pdf = approx_weather_quantiles(spark, folder).toPandas()
    assert len(quantiles_pdf) == 14 * len(PERCENTILES)
    for column, group in quantiles_pdf.groupby("column_name"):
        raw_values = routine_reports_pdf[column].dropna()
        readings = np.array(
            [
                float(text)
                for text in raw_values
                if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text, re.ASCII)
            ]
        )
        for _, percentile, count, value in group.itertuples(index=False):
            assert count == len(readings) and value in readings
            assert (
                (readings < value).mean() - 0.001
                <= percentile / 100
                <= (readings <= value).mean() + 0.001
            )
