"""Tests for forecast components and for accuracy on held-out days of a known signal."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.forecast import COMPONENTS, seasonal_forecast
from riskframe.plans.features.forecasts import airport_delay_forecast, forecast_backtest
from tests.comparing import create_df, run_reference_sql

START = date(2015, 1, 1)
HISTORY_DAYS = 4 * 365
EVENT_DAYS = range(20, HISTORY_DAYS + 200, 45)


def signal(day):
    is_friday = (START + timedelta(int(day))).weekday() == 4
    return (
        0.2
        + 0.00005 * day
        + 0.05 * is_friday
        + 0.04 * np.sin(2 * np.pi * day / 365.25)
        + 0.15 * (day in EVENT_DAYS)
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    noise = np.random.default_rng(4).normal(0, 0.02, HISTORY_DAYS)
    series = {
        "signal": [
            (day, None if day % 11 == 0 else signal(day) + noise[day])
            for day in range(HISTORY_DAYS)
        ],
        "constant": [(day, 0.25) for day in range(0, 90, 3)],
        "two points": [(0, 0.0), (1, 1.0), (9, None)],
        "one point": [(0, 1.0), (1, None)],
    }
    rows = [
        (name, START + timedelta(day), y)
        for name, points in series.items()
        for day, y in points
    ]
    events = [(START + timedelta(day), "fair") for day in EVENT_DAYS] + [
        (START + timedelta(HISTORY_DAYS + 9), "novel")
    ]
    history_df = create_df(spark, "name string, ds date, y double", rows)
    forecast_pdf = seasonal_forecast(
        history_df, create_df(spark, "ds date, event string", events), "name", 200, 2
    ).toPandas()
    forecast_pdf["day"] = [(ds - START).days for ds in forecast_pdf.ds]
    return {
        name: group.sort_values("day") for name, group in forecast_pdf.groupby("name")
    }


def test_forecast_matches_true_signal_on_held_out_days(forecasts):
    future_pdf = forecasts["signal"].query(f"day >= {HISTORY_DAYS}")
    assert (
        future_pdf.day.tolist() == list(range(HISTORY_DAYS, HISTORY_DAYS + 200))
        and future_pdf.y.isna().all()
    )
    assert np.abs(future_pdf.yhat - future_pdf.day.map(signal)).max() < 0.02


def test_components_sum_to_forecast_and_depend_only_on_their_own_inputs(forecasts):
    series_pdf = forecasts["signal"]
    dates = pd.to_datetime(series_pdf.ds).dt
    assert np.allclose(series_pdf[list(COMPONENTS)].sum(axis=1), series_pdf.yhat)
    assert series_pdf.groupby(dates.weekday).weekly.agg(np.ptp).max() < 1e-12
    assert series_pdf.groupby([dates.month, dates.day]).yearly.agg(np.ptp).max() < 1e-12
    assert np.allclose(np.diff(series_pdf.trend.tail(201), 2), 0)
    is_event_day = series_pdf.day.isin(EVENT_DAYS)
    assert (
        np.ptp(series_pdf.event_effect[is_event_day]) < 1e-12
        and (series_pdf.event_effect[~is_event_day] == 0).all()
    )


def test_forecasts_for_short_and_constant_series_are_bounded(forecasts):
    assert "one point" not in forecasts
    assert np.allclose(forecasts["constant"].yhat, 0.25)
    assert (
        len(forecasts["two points"]) == 203
        and forecasts["two points"].yhat.between(0, 1).all()
    )


def test_airport_forecasts_cover_expected_dates_and_beat_mean_baseline(
    spark, sample, sample_output
):
    forecast_pdf = airport_delay_forecast(
        spark, sample, output_dir=sample_output
    ).toPandas()
    forecast_pdf = forecast_pdf.sort_values(["airport", "ds"], ignore_index=True)
    expected = run_reference_sql("forecast_days", sample).sort_values(
        ["airport", "ds"], ignore_index=True
    )
    pd.testing.assert_frame_equal(forecast_pdf[["airport", "ds", "y"]], expected)

    observed_pdf = forecast_pdf.dropna()
    mse = (
        ((observed_pdf.y - observed_pdf.yhat) ** 2).groupby(observed_pdf.airport).mean()
    )
    variances = observed_pdf.groupby("airport").y.var(ddof=0)
    assert (mse <= variances + 1e-12).all() and mse.sum() < variances.sum()


def test_airports_with_too_few_points_are_listed(spark, awkward, tmp_path):
    options = {
        "forecast_min_points": 10,
        "forecast_horizon": 3,
        "forecast_cutoff": date(2020, 1, 1),
    }
    forecast_pdf = airport_delay_forecast(
        spark, awkward, output_dir=tmp_path, **options
    ).toPandas()
    series_pdf = run_reference_sql("delay_series", awkward)
    point_counts = (
        series_pdf[series_pdf.ds < date(2020, 1, 1)].groupby("airport").y.count()
    )
    skipped_airports = spark.read.parquet(
        f"{tmp_path}/airports_without_forecast"
    ).collect()
    assert dict(skipped_airports) == point_counts[point_counts < 10].to_dict() != {}
    assert set(forecast_pdf.airport) == set(
        point_counts[point_counts >= 10].index
    ) and forecast_pdf.ds.max() == date(2019, 11, 9)


def test_backtest_excludes_test_year_from_training(spark, sample, tmp_path):
    forecast_pdf = airport_delay_forecast(
        spark, sample, output_dir=tmp_path, forecast_cutoff=date(2021, 1, 1)
    ).toPandas()
    observed_pdf = run_reference_sql("delay_series", sample).dropna()
    holdout_pdf = observed_pdf[observed_pdf.ds >= date(2021, 1, 1)].merge(
        forecast_pdf.drop(columns="y")
    )
    history = forecast_pdf.groupby("airport").y

    def compute_rmse(predictions):
        return np.sqrt(
            ((holdout_pdf.y - predictions) ** 2).groupby(holdout_pdf.airport).mean()
        )

    expected = [
        history.count(),
        holdout_pdf.groupby("airport").size(),
        compute_rmse(holdout_pdf.airport.map(history.mean())),
        compute_rmse(holdout_pdf.yhat),
    ]
    result_pdf = (
        forecast_backtest(spark, sample, output_dir=tmp_path)
        .toPandas()
        .set_index("airport")
        .sort_index()
    )
    assert np.allclose(result_pdf, pd.concat(expected, axis=1).dropna())
    assert result_pdf.forecast_rmse.mean() < 1.1 * result_pdf.baseline_rmse.mean()


def test_long_history_forecasts_are_comparable_to_mean_baseline(spark, large_sample):
    result_pdf = (
        forecast_backtest(spark, large_sample).where("train_points >= 1000").toPandas()
    )
    assert (
        len(result_pdf) >= 10
        and result_pdf.forecast_rmse.mean() < 1.1 * result_pdf.baseline_rmse.mean()
    )
