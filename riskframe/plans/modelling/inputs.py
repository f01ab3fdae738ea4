"""Model inputs: features imputed, encoded and scaled using statistics from the training set only."""

from __future__ import annotations

import dataclasses
import functools
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.ml.preparation import (
    InputColumns,
    Preparation,
    fit_preparation,
    with_features,
)
from riskframe.operators.imputation import impute
from riskframe.plans.cleaning.flights import build_clean_flights, with_split
from riskframe.plans.cleaning.merge import DECIMAL_READINGS, INTEGER_READINGS, merged
from riskframe.plans.features.assembly import (
    FEATURE_SETTINGS,
    FORECAST_FEATURES,
    get_features_for_split,
    get_or_build_features,
)
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep
from riskframe.sources.schemas import DOUBLE, STRING, build_schema

CARRIER_INPUT = {"carrier": "op_carrier"}

SCHEDULE_AND_WEATHER_FEATURES = (
    "month",
    "day_of_month",
    "day_of_week",
    "distance",
    "hourly_wind_speed",
    "rain",
    "blowing",
    "snow",
    "thunder",
    "cloudy",
)
_DERIVED_FEATURES = (
    "holiday_period",
    "mean_carrier_delay",
    "pagerank_score",
    "prev_flight_delayed",
    "origin_percent_delayed",
    "dest_percent_delayed",
    *FORECAST_FEATURES,
)

MODEL_INPUTS = InputColumns(
    (*SCHEDULE_AND_WEATHER_FEATURES, *_DERIVED_FEATURES),
    CARRIER_INPUT,
    ("mean_carrier_delay", *FORECAST_FEATURES),
)

MODEL_INPUT_SCHEMA = build_schema(
    flight_key=STRING, label=DOUBLE, features=VectorUDT(), split=STRING
)

NUMERIC_READINGS = tuple(
    name for name in (*DECIMAL_READINGS, *INTEGER_READINGS) if name != "elevation"
)

# For these readings, a missing value means that there was no rain, wind or gust to report.
ZERO_IMPUTED_COLUMNS = (
    "hourly_precipitation",
    "hourly_wind_speed",
    "hourly_wind_gust_speed",
)
MEAN_IMPUTED_COLUMNS = tuple(
    name for name in NUMERIC_READINGS if name not in ZERO_IMPUTED_COLUMNS
)


def labelled(flights: DataFrame) -> DataFrame:
    """Rename the delay flag to ``label``, the column name MLlib expects."""
    return flights.withColumnRenamed("dep_del15", "label")


def unpack_feature_vector(preprocessed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the :data:`MODEL_INPUTS` feature vector expanded into named columns."""
    numeric_exprs = {
        name: f"values[{index}] AS {name}"
        for index, name in enumerate(MODEL_INPUTS.numeric)
    }
    return preprocessed.withColumn(
        "values", vector_to_array(F.col("features"))
    ).selectExpr(
        *passthrough_cols,
        *(numeric_exprs[name] for name in SCHEDULE_AND_WEATHER_FEATURES),
        f"slice(values, {len(numeric_exprs) + 1}, size(values)) AS carrier_vec",
        *(numeric_exprs[name] for name in _DERIVED_FEATURES),
    )


def get_or_build_model_input(run: Run) -> DataFrame:
    """Load or build the ``model_input`` stage, partitioned by ``split``. Its report stores the fitted preprocessor."""
    get_preprocessor = functools.cache(
        lambda: fit_preparation(get_features_for_split(run, "train"), MODEL_INPUTS)
    )
    return run.stage(
        "model_input",
        MODEL_INPUT_SCHEMA,
        lambda: with_features(labelled(get_or_build_features(run)), get_preprocessor()),
        settings=FEATURE_SETTINGS,
        partition_by=["split"],
        audit=lambda _: dataclasses.asdict(get_preprocessor()),
    )


def load_model_preprocessor(run: Run) -> Preparation:
    """Load the fitted preprocessor used to build the ``model_input`` stage."""
    get_or_build_model_input(run)
    return Preparation.from_dict(run.reported("model_input"))


def get_model_input_for_split(run: Run, split: str) -> DataFrame:
    """Return the model input for the ``'train'`` or ``'test'`` split."""
    return get_or_build_model_input(run).filter(F.col("split") == split).drop("split")


def model_input(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write the imputed, encoded and scaled features for both splits, and return them as named columns."""
    run = Run(spark, input_dir, rebuild={"model_input"}, **options)
    return unpack_feature_vector(
        get_or_build_model_input(run), "flight_key", "split", "label"
    )


def impute_missing(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Impute missing flight and weather values in both splits with constants or training set means."""
    run = Run(spark, input_dir, **options)
    flight_cols = ("tail_num", "crs_elapsed_time")
    all_flights = with_split(merged(run, *flight_cols), run.settings.test_year)
    flights = keep(
        all_flights.select("flight_key", "split", *flight_cols, *NUMERIC_READINGS),
        "unfilled",
    )
    fill_values = {"tail_num": "", **dict.fromkeys(ZERO_IMPUTED_COLUMNS, 0)}
    return impute(
        flights,
        flights.filter("split = 'train'"),
        ["crs_elapsed_time", *MEAN_IMPUTED_COLUMNS],
        fill_values,
    )


def category_encoding(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Index carriers and years by training frequency and one-hot encode them. Unseen values get all zeros."""
    run = Run(spark, input_dir, **options)
    values = with_split(build_clean_flights(run), run.settings.test_year).selectExpr(
        "split", "op_carrier", "string(year) AS year"
    )
    categories = (
        values.unpivot("split", ["op_carrier", "year"], "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.expr("count_if(split = 'train') AS train_rows"))
    )
    column_window = Window.partitionBy("column_name")
    vector_size = F.count_if(F.col("train_rows") > 0).over(column_window).cast("int")
    frequency_rank = F.row_number().over(
        column_window.orderBy(F.desc("train_rows"), "category")
    )
    return categories.withColumns(
        {
            "width": vector_size,
            "category_index": F.least(frequency_rank - 1, vector_size),
        }
    ).selectExpr(
        "column_name",
        "category",
        "train_rows",
        "category_index",
        "transform(array_repeat(0D, width), (zero, slot) -> IF(slot = category_index, 1D, zero)) AS one_hot",
    )
