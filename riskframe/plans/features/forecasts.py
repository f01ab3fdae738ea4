"""Forecasts of each airport's daily delay rate."""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import date_literal
from riskframe.operators.forecast import COMPONENTS, seasonal_forecast
from riskframe.plans.features.calendar import expand_events
from riskframe.plans.features.daily_rates import (
    compute_daily_counts,
    build_dated_flights,
    get_or_build_daily_counts,
)
from riskframe.plans.run import Run, Settings
from riskframe.sources.schemas import DATE, DOUBLE, STRING, build_schema

FORECASTS_SCHEMA = build_schema(
    airport=STRING, ds=DATE, y=DOUBLE, **dict.fromkeys(COMPONENTS, DOUBLE), yhat=DOUBLE
)

# Reference date (day 0) for the linear trends.
TREND_EPOCH = datetime.date(2015, 1, 1)

# Coefficients below this magnitude are floating-point error and are treated as 0.
_EPSILON = 1e-12

_FORECAST_SETTINGS = (
    "lag_days",
    "excluded_date",
    "forecast_cutoff",
    "forecast_horizon",
    "forecast_min_points",
)


def delay_series(daily_counts: DataFrame, settings: Settings) -> DataFrame:
    """Return the lagged delay rate ``y`` for each ``airport`` and date ``ds`` with departures."""
    lag = -settings.lag_days
    lag_window = (
        Window.partitionBy("airport").orderBy(F.unix_date("ds")).rangeBetween(lag, lag)
    )
    lagged_rate = F.max(F.expr("delayed_departures / departures")).over(lag_window)
    is_excluded = F.col("ds").eqNullSafe(date_literal(settings.excluded_date))
    departure_days = daily_counts.filter("departures > 0").withColumnRenamed(
        "flight_date", "ds"
    )
    return departure_days.select(
        "airport", "ds", F.when(~is_excluded, lagged_rate).alias("y")
    )


def _build_forecasts(run: Run, history: DataFrame) -> DataFrame:
    events = expand_events(run.raw("calendar_events")).selectExpr(
        "event_date AS ds", "holiday AS event"
    )
    settings = run.settings
    return seasonal_forecast(
        history,
        events,
        "airport",
        settings.forecast_horizon,
        settings.forecast_min_points,
    )


def get_or_build_forecasts(run: Run, flights: DataFrame) -> DataFrame:
    """The stage ``airport_delay_forecast``, from all dated or clean flights.

    Airports with too few points are listed in a table beside it.
    """
    series = delay_series(get_or_build_daily_counts(run, flights), run.settings)
    history = series.filter(F.col("ds") < date_literal(run.settings.forecast_cutoff))

    def audit(_: DataFrame) -> dict[str, Any]:
        point_counts = history.groupBy("airport").agg(F.count("y").alias("points"))
        table_name = "airports_without_forecast"
        sparse_airports = run.write(
            table_name,
            point_counts.filter(F.col("points") < run.settings.forecast_min_points),
        )
        return {
            "airports_with_too_few_points": sparse_airports.count(),
            "listed_in": run.path(table_name),
        }

    return run.stage(
        "airport_delay_forecast",
        FORECASTS_SCHEMA,
        lambda: _build_forecasts(run, history),
        settings=_FORECAST_SETTINGS,
        audit=audit,
    )


def airport_delay_forecast(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write each airport's daily delay rate forecast, based on trend, seasonality, travel days and lockdowns."""
    run = Run(spark, input_dir, rebuild={"airport_delay_forecast"}, **options)
    return get_or_build_forecasts(run, build_dated_flights(run.raw("flights")))


def forecast_backtest(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Backtest forecasts fitted on data before the test year against each airport's historical mean."""
    run = Run(spark, input_dir, **options)
    series = delay_series(
        get_or_build_daily_counts(run, build_dated_flights(run.raw("flights"))),
        run.settings,
    )
    is_train = F.year("ds") < run.settings.test_year
    history = series.filter(is_train)
    train_stats = history.groupBy("airport").agg(
        F.count("y").alias("train_points"), F.avg("y").alias("past_mean")
    )
    return (
        series.filter(~is_train & F.col("y").isNotNull())
        .join(
            _build_forecasts(run, history).select("airport", "ds", "yhat"),
            ["airport", "ds"],
        )
        .join(train_stats, "airport")
        .groupBy("airport", "train_points")
        .agg(
            F.expr("count(*) AS test_points"),
            F.expr("sqrt(avg(pow(y - past_mean, 2))) AS baseline_rmse"),
            F.expr("sqrt(avg(pow(y - yhat, 2))) AS forecast_rmse"),
        )
    )


def airport_delay_trend(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count each airport's valid daily data points and fit a linear trend to its delay rate."""
    run = Run(spark, input_dir, **options)
    series = delay_series(
        compute_daily_counts(build_dated_flights(run.raw("flights"))), run.settings
    )
    day_index = F.datediff("ds", date_literal(TREND_EPOCH))

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    return series.groupBy("airport").agg(
        F.count("*").alias("series_days"),
        F.count("y").alias("valid_points"),
        F.avg("y").alias("mean_rate"),
        snap_to_zero(F.regr_slope("y", day_index)).alias("slope_per_day"),
        snap_to_zero(F.regr_intercept("y", day_index)).alias("intercept"),
    )
