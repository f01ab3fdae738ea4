"""Null and correlation reports that identify training features that need imputation or are redundant."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import finite_or_null, toward_zero
from riskframe.operators.profiling import correlations, null_profile
from riskframe.plans.cleaning.flights import filter_train_split
from riskframe.plans.cleaning.merge import DECIMAL_READINGS, INTEGER_READINGS, merged
from riskframe.plans.features.assembly import FORECAST_FEATURES, get_features_for_split
from riskframe.plans.features.daily_rates import LAGGED_RATES_SCHEMA
from riskframe.plans.run import Run

CORRELATION_COLUMNS = (
    "dep_del15",
    "year",
    "quarter",
    "month",
    "elevation",
    "hourly_precipitation",
    "hourly_visibility",
    "hourly_wet_bulb_temperature",
    "hourly_wind_speed",
    "hourly_wind_gust_speed",
    "rain",
    "snow",
    "thunder",
    "cloudy",
    "mean_carrier_delay",
    "pagerank_score",
    "prev_flight_delayed",
    *LAGGED_RATES_SCHEMA.names,
    *FORECAST_FEATURES,
)


def feature_null_profile(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count the nulls in every training feature."""
    return null_profile(
        get_features_for_split(Run(spark, input_dir, **options), "train")
    )


def feature_correlations(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Compute pairwise correlations among the label and 26 training features.

    Pairs with a forecast feature go in ``forecast_correlation`` because they reflect the model fit as much as the data.
    """
    pairs = correlations(
        get_features_for_split(Run(spark, input_dir, **options), "train").select(
            *CORRELATION_COLUMNS
        )
    )
    is_forecast_pair = F.col("column_a").isin(*FORECAST_FEATURES) | F.col(
        "column_b"
    ).isin(*FORECAST_FEATURES)
    correlation = F.col("correlation")
    return pairs.withColumns(
        {
            "correlation": F.when(~is_forecast_pair, correlation),
            "forecast_correlation": F.when(is_forecast_pair, correlation),
        }
    )


def weather_correlations(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Find redundant weather inputs by correlating the training flights' readings, truncated to integers."""
    run = Run(spark, input_dir, **options)
    flights = filter_train_split(
        merged(run, "distance"), run.settings.test_year
    ).fillna({"hourly_wind_gust_speed": 0})
    truncated_columns = (
        toward_zero(finite_or_null(F.col(name))).alias(name)
        for name in ("distance", *DECIMAL_READINGS)
    )
    return correlations(flights.select(*truncated_columns, *INTEGER_READINGS))
