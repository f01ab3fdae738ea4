"""Evaluation and ensembling of the precomputed predictions in the ``model_predictions`` table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.ml.classifiers import THRESHOLDS
from riskframe.ml.evaluation import (
    scores,
    evaluate_prediction_columns,
    sweep_thresholds,
)
from riskframe.ml.voting import VOTING_RULES, vote
from riskframe.plans.run import Run

BASE_MODELS = ("lr", "rf", "gbt", "mlpc")
UNDERSAMPLED_MODELS = tuple(f"{model}_under" for model in BASE_MODELS)


def _compute_votes(run: Run) -> DataFrame:
    return vote(
        run.raw("model_predictions"), "row_index", BASE_MODELS, UNDERSAMPLED_MODELS
    )


def ensemble_votes(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Align the eight models' predictions, and write the majority and any-positive votes."""
    run = Run(spark, input_dir, **options)
    votes = run.write("ensemble_votes", _compute_votes(run))
    run.report("ensemble_votes", {"aligned_rows": votes.count()})
    return votes


def ensemble_scores(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Compare the four voting rules by confusion matrix, precision, recall and F0.5."""
    return evaluate_prediction_columns(
        _compute_votes(Run(spark, input_dir, **options)), VOTING_RULES, "voting"
    ).drop("f1")


def prediction_scores(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and F0.5 for the delayed class."""
    return scores(Run(spark, input_dir, **options).raw("model_predictions"), "model")


def threshold_sweep(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Tune each model's decision threshold for F0.5 using its stored probabilities, without retraining."""
    return sweep_thresholds(
        Run(spark, input_dir, **options).raw("model_predictions"), "model", THRESHOLDS
    )
