"""Baseline models and a random classifier, used to measure the lift from the engineered features."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.draws import uniform
from riskframe.functions.weather_codes import FLAG_NAMES
from riskframe.ml.classifiers import forest, logistic, predict
from riskframe.ml.evaluation import scores
from riskframe.ml.preparation import InputColumns
from riskframe.ml.search import Fold
from riskframe.operators.folds import with_blocked_folds
from riskframe.plans.cleaning.flights import (
    build_clean_flights,
    filter_train_split,
    with_split,
)
from riskframe.plans.cleaning.merge import merged
from riskframe.plans.features.conditions import with_condition_flags
from riskframe.plans.modelling.folds import TIME_ORDER, folds_for_fitting, prepare_folds
from riskframe.plans.modelling.inputs import (
    CARRIER_INPUT,
    MEAN_IMPUTED_COLUMNS,
    NUMERIC_READINGS,
    labelled,
)
from riskframe.plans.run import Run
from riskframe.session import run_concurrently
from riskframe.sources.parquet import keep
from riskframe.sources.schemas import CODED_READINGS

_CALENDAR_COLUMNS = ("month", "day_of_month", "day_of_week")

BASELINE_INPUTS = InputColumns(
    (*_CALENDAR_COLUMNS, "snow", "thunder", "cloudy"), CARRIER_INPUT
)
BASELINE_ESTIMATORS = {
    "logistic": logistic,
    "forest": functools.partial(forest, max_depth=10, num_trees=64),
}

_SCHEDULE_COLUMNS = ("quarter", *_CALENDAR_COLUMNS, "distance", "distance_group")

WEATHER_BASELINE_INPUTS = InputColumns(
    (*_SCHEDULE_COLUMNS, "elevation", *NUMERIC_READINGS, *FLAG_NAMES),
    {"year": "year", **CARRIER_INPUT},
    MEAN_IMPUTED_COLUMNS,
)

RANDOM_BASELINE_SEED = 50


def build_validation_predictions(
    run: Run,
    name: str,
    flights: DataFrame,
    inputs: InputColumns,
    estimators: Mapping[str, Callable[[int], Estimator]],
) -> DataFrame:
    """Fit each estimator on every fold of the training ``flights``, and write its validation predictions.

    Reports each model's mean F0.5 across folds.
    """
    preprocessed = run.write(
        f"{name}_folds", prepare_folds(flights, inputs, run.settings.folds)[0], ["fold"]
    )

    def fit_and_predict(model_name: str, fold: Fold) -> DataFrame:
        predictions = predict(
            estimators[model_name](fold.width).fit(fold.train), fold.val
        )
        model_predictions = predictions.withColumn("model", F.lit(model_name))
        return model_predictions.select(
            "model", "flight_key", "fold", "label", "probability", "prediction"
        )

    model_fold_pairs = itertools.product(
        estimators, folds_for_fitting(run, name, preprocessed)
    )
    fold_predictions = run_concurrently(
        run.spark,
        (functools.partial(fit_and_predict, *pair) for pair in model_fold_pairs),
    )
    all_predictions = run.write(
        name, functools.reduce(DataFrame.unionByName, fold_predictions)
    )
    run.report(
        name,
        {
            "mean_f05": dict(
                scores(all_predictions, "model", "fold")
                .groupBy("model")
                .avg("f05")
                .collect()
            )
        },
    )
    return all_predictions


def baseline_models(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Cross-validate a logistic regression and a random forest on the date, three weather flags and the carrier."""
    run = Run(spark, input_dir, **options)
    flights = merged(run, *_CALENDAR_COLUMNS, readings=CODED_READINGS)
    flights = with_condition_flags(filter_train_split(flights, run.settings.test_year))
    return build_validation_predictions(
        run, "baseline_models", flights, BASELINE_INPUTS, BASELINE_ESTIMATORS
    )


def weather_baseline(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Cross-validate a logistic regression on schedule and all weather features, without flight history features."""
    run = Run(spark, input_dir, **options)
    flights = with_condition_flags(
        filter_train_split(merged(run, *_SCHEDULE_COLUMNS), run.settings.test_year)
    )
    return build_validation_predictions(
        run,
        "weather_baseline",
        flights,
        WEATHER_BASELINE_INPUTS,
        {"logistic": logistic},
    )


def coin_baseline(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Evaluate a 50/50 random classifier on each validation fold and the test set, as a chance-level baseline."""
    run = Run(spark, input_dir, **options)
    flights = keep(
        labelled(with_split(build_clean_flights(run), run.settings.test_year)).select(
            *TIME_ORDER, "label", "split"
        ),
        "labels",
    )
    folds_df = with_blocked_folds(
        flights.filter("split = 'train'"), TIME_ORDER, run.settings.folds
    )
    validation_df = folds_df.filter("cv = 'val'").selectExpr(
        "concat('fold_', fold) AS scope", "flight_key", "label"
    )
    test_df = flights.filter("split = 'test'").selectExpr(
        "split AS scope", "flight_key", "label"
    )
    random_prediction = uniform(F.col("flight_key"), RANDOM_BASELINE_SEED) >= 0.5
    predictions = validation_df.unionByName(test_df).withColumn(
        "prediction", random_prediction.cast("double")
    )

    metric_cols = ("precision_score", "recall_score", "f1")
    count_exprs = ("tp + fp + fn + tn AS flights", "tp + fn AS delayed", "tp", "fp")
    metrics = run.write(
        "coin_baseline",
        scores(predictions, "scope").selectExpr("scope", *count_exprs, *metric_cols),
    )
    mean_cv_metrics = metrics.filter("scope != 'test'").select(
        *(F.avg(name).alias(name) for name in metric_cols)
    )
    run.report("coin_baseline", {"mean_over_folds": mean_cv_metrics.first().asDict()})
    return metrics
