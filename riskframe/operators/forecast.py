"""Additive daily forecasts for many series at once: trend, weekly and yearly seasonality, and calendar events.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), with Gaussian priors throughout so that each
series is fitted by ridge regression. Spark generates the dates, joins their events and passes whole series to each
task. A series has one row per day, regardless of how many records that day's value was aggregated from.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = ("trend", "weekly", "yearly", "event_effect")

_DAYS_PER_YEAR = 365.25
_HARMONICS = 10

# Maximum number of trend changepoints, and the leading fraction of the history they may fall in. This leaves
# enough data after the last changepoint to estimate the slope that is extrapolated.
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8

# Initial prior scales for the coefficients, in standard deviations of the series. Slopes are per year.
_SLOPE_PRIOR = 0.2
_CHANGEPOINT_PRIOR = 0.05
_WEEKDAY_PRIOR = 0.15
_FIRST_HARMONIC_PRIOR = 0.15
_EVENT_PRIOR = 0.3

# Iterations of evidence maximization (MacKay, 1992), which tunes the noise variance and each component's priors to
# the series so that strong effects are barely regularized and absent ones shrink toward zero.
_EVIDENCE_PASSES = 6

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Terms = tuple[np.ndarray, np.ndarray]


def _trend_terms(days: np.ndarray, observed_days: np.ndarray) -> Terms:
    candidates = observed_days[: int(len(observed_days) * _CHANGEPOINT_RANGE)]
    indices = np.unique(
        np.linspace(
            0, len(candidates) - 1, min(_MAX_CHANGEPOINTS + 1, len(candidates))
        ).astype(int)
    )
    changepoint_terms = np.maximum(days[:, None] - candidates[indices[1:]], 0)
    slope_terms = (
        np.column_stack([days - observed_days.mean(), changepoint_terms])
        / _DAYS_PER_YEAR
    )
    # The intercept is not penalized, so the fit is never worse than the series mean.
    priors = [np.inf, _SLOPE_PRIOR] + [_CHANGEPOINT_PRIOR] * changepoint_terms.shape[1]
    return np.column_stack([np.ones(len(days)), slope_terms]), np.array(priors)


def _weekly_terms(days: np.ndarray) -> Terms:
    return np.eye(7)[days % 7], np.full(7, _WEEKDAY_PRIOR)


def _yearly_terms(days: np.ndarray) -> Terms:
    # Map every date onto one leap year so that a given month and day has the same phase in all years.
    dates = days.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    month_starts = (np.datetime64("2000-01") + months.astype(int) % 12).astype(
        "datetime64[D]"
    )
    day_of_year = (
        month_starts - np.datetime64("2000-01-01") + (dates - months)
    ).astype(int)
    harmonics = np.arange(1, _HARMONICS + 1)
    angles = np.outer(2 * np.pi * day_of_year / 366, harmonics)
    return np.hstack([np.sin(angles), np.cos(angles)]), np.tile(
        _FIRST_HARMONIC_PRIOR / harmonics, 2
    )


def _event_terms(events: pd.Series) -> Terms:
    occurrences = events.explode().dropna()
    codes, names = pd.factorize(occurrences, sort=True)
    indicators = np.zeros((len(events), len(names)))
    indicators[occurrences.index, codes] = 1
    return indicators, np.full(len(names), _EVENT_PRIOR)


def _fit_ridge(
    design: np.ndarray, priors: np.ndarray, component_ids: np.ndarray, y: np.ndarray
) -> np.ndarray:
    y_scale = y.std() if np.ptp(y) else 1.0
    gram = design.T @ design
    moments = design.T @ y / y_scale
    noise_variance = 1.0
    variance_factors = np.ones(len(COMPONENTS))
    for _ in range(_EVIDENCE_PASSES):
        penalties = noise_variance / (variance_factors[component_ids] * priors**2)
        inverse = np.linalg.inv(gram + np.diag(penalties))
        coefficients = inverse @ moments
        effective_dof = 1 - penalties * np.diag(inverse)
        # Adding 1 to each numerator and denominator counts the initial estimate as one pseudo-observation.
        residuals = y / y_scale - design @ coefficients
        noise_variance = (residuals @ residuals + 1) / (
            len(y) - effective_dof.sum() + 1
        )
        sum_squares = np.bincount(component_ids, (coefficients / priors) ** 2)
        variance_factors = (sum_squares + 1) / (
            np.bincount(component_ids, effective_dof * np.isfinite(priors)) + 1
        )
    return coefficients * y_scale


def _decompose(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    days = series["day"].to_numpy("int64")
    y = series["y"].to_numpy("float64")
    observed = ~np.isnan(y)
    terms, priors = zip(
        _trend_terms(days, days[observed]),
        _weekly_terms(days),
        _yearly_terms(days),
        _event_terms(series.pop("events")),
    )
    component_ids = np.repeat(
        np.arange(len(COMPONENTS)), [len(prior) for prior in priors]
    )
    coefficients = _fit_ridge(
        np.hstack(terms)[observed], np.concatenate(priors), component_ids, y[observed]
    )
    for i, name in enumerate(COMPONENTS):
        series[name] = terms[i] @ coefficients[component_ids == i]
    return series


def seasonal_forecast(
    history: DataFrame, events: DataFrame, key: str, horizon: int, min_points: int
) -> DataFrame:
    """Fit each series separately and return ``yhat`` and its :data:`COMPONENTS` for its history plus ``horizon`` days.

    ``history`` has one row per string ``key`` and date ``ds``, with a nullable value ``y``. Series with fewer than
    ``min_points`` non-null values are dropped. ``events`` has one row per date ``ds`` and ``event`` name.
    """
    series_window = Window.partitionBy(key)
    days_to_extend = F.when(
        F.col("day") == F.max("day").over(series_window), horizon
    ).otherwise(0)
    days_df = (
        history.select(key, F.unix_date("ds").alias("day"), "y")
        # The series are small in bytes but expensive to fit, so set the partition count rather than partition by size.
        .repartition(2 * history.sparkSession.sparkContext.defaultParallelism, key)
        .withColumns(
            {"_points": F.count("y").over(series_window), "_extended": days_to_extend}
        )
        .where(F.col("_points") >= max(min_points, 1))
        .selectExpr("*", "explode(sequence(0, _extended)) AS _ahead")
        .selectExpr(key, "day + _ahead AS day", "IF(_ahead = 0, y, NULL) AS y")
    )
    events_by_day = events.groupBy(F.unix_date("ds").alias("day")).agg(
        F.collect_set("event").alias("events")
    )
    output_schema = ", ".join(
        [f"{key} string, day int, y double", *(f"{name} double" for name in COMPONENTS)]
    )
    return (
        days_df.join(events_by_day, "day", "left")
        .groupBy(key)
        .applyInPandas(_decompose, output_schema)
        .selectExpr(
            key,
            "date_from_unix_date(day) AS ds",
            "y",
            *COMPONENTS,
            f"{' + '.join(COMPONENTS)} AS yhat",
        )
    )
