"""Tests for the final models, baselines and explanations, evaluated on held-out flights."""

import dataclasses
import json
import math
import re
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator

from riskframe.operators.resampling import Balancing
from riskframe.plans.modelling import balancing, baselines, models
from riskframe.plans.modelling.inputs import (
    load_model_preprocessor,
    get_or_build_model_input,
)
from riskframe.plans.run import Run, SettingError
from riskframe.sources.files import COMPLETE_MARKER
from riskframe.streaming.scoring import ScoreFlights, stream_score_flights
from tests.comparing import area_under_roc, get_physical_plan, run_reference_sql

MODEL_JOBS = [
    models.logistic_model,
    models.logistic_undersampled,
    models.logistic_oversampled,
    models.forest_model,
    models.forest_deep,
    models.forest_undersampled,
    models.boosted_trees_model,
    models.boosted_trees_undersampled,
    models.perceptron_model,
    models.perceptron_undersampled,
]


@pytest.fixture(scope="module")
def result(spark, sample, sample_output):
    """Return a function that runs a job on the sample tables and caches the result, indexed by its first column."""
    results = {}

    def get_result(job):
        if job not in results:
            pdf = job(spark, sample, output_dir=sample_output).toPandas()
            results[job] = pdf.set_index(pdf.columns[0]).sort_index()
        return results[job]

    return get_result


@pytest.fixture(scope="module")
def inputs(spark, sample, sample_output):
    """Return the labels and named feature columns for each split."""
    run = Run(spark, sample, sample_output)
    pdf = get_or_build_model_input(run).toPandas().set_index("flight_key").sort_index()
    features = pd.DataFrame(
        np.vstack(pdf.features.map(np.array)),
        pdf.index,
        load_model_preprocessor(run).feature_names,
    )
    return {
        split: (pdf.label[pdf.split == split], features[pdf.split == split])
        for split in ("train", "test")
    }


def report(output_dir, name):
    return json.loads(Path(output_dir, "reports", f"{name}.json").read_text())


def compute_all_positive_f05(row_count, delayed_count):
    return 1.25 * delayed_count / (row_count + 0.25 * delayed_count)


def sum_listed_contributions(explanations):
    return [
        sum(value for _, value in [*row.positive, *row.negative])
        for row in explanations.itertuples()
    ]


@pytest.mark.parametrize("job", MODEL_JOBS, ids=lambda job: job.__name__)
def test_model_exceeds_minimum_auc_on_test_set(result, inputs, sample_output, job):
    predictions = result(job)
    assert (
        predictions.label.equals(inputs["test"][0])
        and predictions.probability.between(0, 1).all()
    )
    threshold = 0.3 if job is models.logistic_model else 0.5
    assert ((predictions.probability > threshold) == predictions.prediction).all()
    assert area_under_roc(predictions) > 0.65
    assert (
        report(sample_output, job.__name__)["tp"]
        == (predictions.label * predictions.prediction).sum()
    )


LASSO_PARAMS = {
    "regParam": 0.01,
    "elasticNetParam": 1,
    "maxIter": 5,
    "fitIntercept": True,
}
BOOSTING_PARAMS = {
    "maxIter": 20,
    "maxDepth": 5,
    "stepSize": 0.1,
    "maxBins": 64,
    "minInfoGain": 0,
    "lossType": "logistic",
}


@pytest.mark.parametrize(
    ("recipe", "parameters", "resampling"),
    [
        (models.LOGISTIC, LASSO_PARAMS, None),
        (
            models.LOGISTIC_UNDERSAMPLED,
            LASSO_PARAMS,
            Balancing(0, with_replacement=False, seed=261),
        ),
        (
            models.LOGISTIC_OVERSAMPLED,
            LASSO_PARAMS,
            Balancing(1, with_replacement=True, seed=261),
        ),
        (models.FOREST, {"numTrees": 32, "maxDepth": 10}, None),
        (models.FOREST_DEEP, {"numTrees": 64, "maxDepth": 20}, None),
        (
            models.FOREST_UNDERSAMPLED,
            {"numTrees": 128, "maxDepth": 10},
            Balancing(0, with_replacement=True, seed=261),
        ),
        (models.BOOSTED_TREES, BOOSTING_PARAMS, None),
        (
            models.BOOSTED_TREES_UNDERSAMPLED,
            BOOSTING_PARAMS,
            Balancing(0, with_replacement=False, seed=42),
        ),
        (models.PERCEPTRON, {"maxIter": 50, "solver": "l-bfgs"}, None),
        (
            models.PERCEPTRON_UNDERSAMPLED,
            {"maxIter": 100, "solver": "l-bfgs"},
            Balancing(0, True, seed=261),
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_saved_model_has_documented_params(
    result, inputs, sample_output, recipe, parameters, resampling
):
    result(getattr(models, recipe.name))
    (metadata_path,) = Path(sample_output, "models", recipe.name).glob(
        "stages/1_*/metadata/part-*"
    )
    metadata = json.loads(metadata_path.read_text())
    saved_params = metadata["defaultParamMap"] | metadata["paramMap"]
    assert parameters.items() <= saved_params.items() and recipe.balancing == resampling
    assert "solver" not in parameters or saved_params["layers"] == [
        inputs["train"][1].shape[1],
        26,
        2,
    ]


def test_models_are_fitted_once_and_share_training_data_layout(
    spark, awkward, awkward_output
):
    forests = [
        dataclasses.replace(models.FOREST, name=name)
        for name in ("one_forest", "other_forest")
    ]
    recipes = [
        *forests,
        dataclasses.replace(models.LOGISTIC_UNDERSAMPLED, name="a_regression"),
    ]
    with (
        mock.patch.object(
            Estimator, "fit", autospec=True, side_effect=Estimator.fit
        ) as fit_spy,
        mock.patch.object(
            balancing, "laid_out_for_fitting", wraps=balancing.laid_out_for_fitting
        ) as layout_spy,
    ):
        for run in (
            Run(spark, awkward, awkward_output),
            Run(spark, awkward, awkward_output),
        ):
            for recipe in recipes:
                models.get_or_train_model(run, recipe)
    assert (fit_spy.call_count, layout_spy.call_count) == (3, 1)


def test_model_is_not_loaded_when_settings_data_or_recipe_differ(
    spark, result, sample, sample_output, awkward
):
    result(models.logistic_model)
    run = Run(spark, sample, sample_output)
    resampled_recipe = dataclasses.replace(
        models.LOGISTIC, balancing=Balancing(0, with_replacement=False)
    )
    assert models.load_model(run, models.LOGISTIC) and not models.load_model(
        run, resampled_recipe
    )
    assert not models.load_model(
        Run(spark, sample, sample_output, test_year=2018), models.LOGISTIC
    )
    assert not models.load_model(Run(spark, awkward, sample_output), models.LOGISTIC)


def test_resampling_is_reported(result, inputs, sample_output):
    result(models.logistic_oversampled)
    on_time, delayed = inputs["train"][0].value_counts().sort_index()
    class_counts = report(sample_output, "logistic_oversampled_classes")
    assert class_counts["before"] == {"negative": on_time, "positive": delayed}
    assert class_counts["after"] == {
        "negative": on_time,
        "positive": pytest.approx(on_time, rel=0.05),
    }


def test_perceptron_predictions_are_not_overwritten(
    spark, result, sample, sample_output
):
    result(models.perceptron_model)
    with pytest.raises(FileExistsError):
        models.perceptron_model(spark, sample, output_dir=sample_output)


def test_streaming_scores_match_batch_scores(result):
    pd.testing.assert_frame_equal(
        result(stream_score_flights), result(models.logistic_model), rtol=0, atol=1e-9
    )


def test_scoring_stream_rejects_changed_settings_and_prunes_day_partitions(
    spark, result, sample, sample_output
):
    result(stream_score_flights)
    with pytest.raises(SettingError, match="test_year"):
        stream_score_flights(spark, sample, output_dir=sample_output, test_year=2018)

    job = ScoreFlights(Run(spark, sample, sample_output))
    job.predictions = mock.Mock()
    days = job.features.selectExpr(
        "string(min(flight_date))", "string(max(flight_date))"
    ).first()
    job.process(job.run.raw("flights").where(f"left(fl_date, 10) IN {tuple(days)}"), 0)
    scored_df, _, day_numbers = job.predictions.insert_new.call_args.args
    (partition_values,) = re.findall(
        r"PartitionFilters: \[day#\d+ IN \((.*)\)\]", get_physical_plan(scored_df)
    )
    assert (
        set(map(int, partition_values.split(","))) == day_numbers
        and len(day_numbers) == 2
    )


def test_baselines_outperform_chance_on_large_sample(spark, large_sample):
    predictions = baselines.baseline_models(spark, large_sample).toPandas()
    for _, rows in predictions.groupby("model"):
        assert (
            len(rows) > 20_000
            and np.mean([area_under_roc(fold) for _, fold in rows.groupby("fold")])
            > 0.52
        )


@pytest.mark.parametrize(
    ("job", "drawn"),
    [(balancing.undersample_on_time, 0), (balancing.oversample_delayed, 1)],
)
def test_resampling_balances_classes_proportionally_across_years(
    result, sample, job, drawn
):
    training = run_reference_sql("training_flights", sample).set_index("flight_key")
    resampled = result(job)
    assert sorted(resampled.index[resampled.dep_del15 != drawn]) == sorted(
        training.index[training.dep_del15 != drawn]
    )
    original_counts = training[training.dep_del15 == drawn].groupby("year").size()
    expected_counts = (
        original_counts * (training.dep_del15 != drawn).sum() / original_counts.sum()
    )
    actual_counts = resampled[resampled.dep_del15 == drawn].groupby("year").size()
    assert (
        (actual_counts - expected_counts).abs() < 4 * np.sqrt(expected_counts)
    ).all()
