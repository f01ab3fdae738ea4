"""Final models, fitted on the training years and evaluated on the held-out year."""

from __future__ import annotations

import dataclasses
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.ml.classifiers import (
    DEFAULT_THRESHOLD,
    boosted_trees,
    forest,
    logistic,
    perceptron,
    strip_training_summary,
    predict,
)
from riskframe.ml.evaluation import overall_scores
from riskframe.ml.preparation import Preparation, PreparationStage
from riskframe.operators.resampling import (
    OVERSAMPLE,
    UNDERSAMPLE,
    UNDERSAMPLE_WITH_REPLACEMENT,
    Balancing,
)
from riskframe.plans.features.assembly import FEATURE_SETTINGS
from riskframe.plans.modelling.balancing import prepare_training_data
from riskframe.plans.modelling.inputs import (
    get_model_input_for_split,
    load_model_preprocessor,
)
from riskframe.plans.run import Run, log
from riskframe.sources import files
from riskframe.sources.schemas import DOUBLE, STRING, build_schema

PREDICTIONS_SCHEMA = build_schema(
    flight_key=STRING, label=DOUBLE, probability=DOUBLE, prediction=DOUBLE
)

MODEL_SETTINGS = (*FEATURE_SETTINGS, "fit_partitions")


@dataclasses.dataclass(frozen=True)
class Recipe:
    """Training and prediction configuration for a model.

    Attributes:
        name: Name of the model and of the stage that holds its predictions.
        estimator: Factory that creates the estimator, given the number of features.
        balancing: Optional resampling strategy for the training data.
        threshold: Probability above which a delay is predicted.
        replaceable: Whether the model's own job may overwrite existing predictions.
    """

    name: str
    estimator: partial[Estimator]
    balancing: Balancing | None = None
    threshold: float = DEFAULT_THRESHOLD
    replaceable: bool = True

    def __str__(self) -> str:
        return f"{self.estimator.func.__name__} {self.estimator.keywords} on {self.balancing or 'all rows'}"

    def fit(
        self,
        run: Run,
        preprocessed: DataFrame,
        preprocessor: Preparation,
        shared_as: str | None = None,
    ) -> PipelineModel:
        """Fit on preprocessed data. The returned pipeline includes the preprocessor, so it accepts raw features."""
        # Logistic regression only sums over rows, so it does not need a fixed row order.
        ordered = self.estimator.func is not logistic
        train_df = prepare_training_data(
            run,
            self.name,
            preprocessed,
            self.balancing,
            ordered=ordered,
            shared_as=shared_as,
        )
        with run.small_tasks():
            model = self.estimator(len(preprocessor.feature_names)).fit(train_df)
        return PipelineModel(
            [PreparationStage(preprocessor), strip_training_summary(model)]
        )


_LASSO = partial(logistic, penalty=0.01, l1_share=1.0, max_iter=5)
_BOOSTED = partial(boosted_trees, max_depth=5, min_info_gain=0.0, max_bins=64)

LOGISTIC = Recipe("logistic_model", _LASSO, threshold=0.3)
LOGISTIC_UNDERSAMPLED = Recipe("logistic_undersampled", _LASSO, UNDERSAMPLE)
LOGISTIC_OVERSAMPLED = Recipe("logistic_oversampled", _LASSO, OVERSAMPLE)

FOREST = Recipe("forest_model", partial(forest, max_depth=10, num_trees=32))
FOREST_DEEP = Recipe("forest_deep", partial(forest, max_depth=20, num_trees=64))
FOREST_UNDERSAMPLED = Recipe(
    "forest_undersampled",
    partial(forest, max_depth=10, num_trees=128),
    UNDERSAMPLE_WITH_REPLACEMENT,
)

BOOSTED_TREES = Recipe("boosted_trees_model", _BOOSTED)
BOOSTED_TREES_UNDERSAMPLED = Recipe(
    "boosted_trees_undersampled", _BOOSTED, dataclasses.replace(UNDERSAMPLE, seed=42)
)

# Perceptrons take the longest to train, so their predictions are protected from accidental overwrites.
PERCEPTRON = Recipe(
    "perceptron_model", partial(perceptron, max_iter=50), replaceable=False
)
PERCEPTRON_UNDERSAMPLED = Recipe(
    "perceptron_undersampled",
    partial(perceptron, max_iter=100),
    UNDERSAMPLE_WITH_REPLACEMENT,
    replaceable=False,
)


def _get_model_path(run: Run, recipe: Recipe) -> str:
    return run.path(f"models/{recipe.name}")


def _get_model_provenance(run: Run, recipe: Recipe) -> dict[str, Any]:
    return {**run.provenance(MODEL_SETTINGS), "recipe": str(recipe)}


def load_model(run: Run, recipe: Recipe) -> PipelineModel | None:
    """Load the saved pipeline, or return None if it is missing, incomplete or built from different data or settings."""
    path = _get_model_path(run, recipe)
    if files.read_provenance(run.spark, path) != _get_model_provenance(run, recipe):
        return None
    log.info("loading %s", path)
    return PipelineModel.load(path)


def get_or_train_model(run: Run, recipe: Recipe) -> PipelineModel:
    """Load the pipeline from ``models/<name>`` if it is up to date; otherwise fit it on the train split and save it."""

    def fit_and_save() -> PipelineModel:
        model = recipe.fit(
            run,
            get_model_input_for_split(run, "train"),
            load_model_preprocessor(run),
            shared_as="model_input",
        )
        model.write().overwrite().save(_get_model_path(run, recipe))
        files.mark_complete(
            run.spark, _get_model_path(run, recipe), _get_model_provenance(run, recipe)
        )
        return model

    return run.once(
        ("model", recipe.name), lambda: load_model(run, recipe) or fit_and_save()
    )


def get_or_train_classifier(run: Run, recipe: Recipe) -> Model:
    """Return the classifier stage of the :func:`get_or_train_model` pipeline. It expects preprocessed input."""
    return get_or_train_model(run, recipe).stages[-1]


def get_or_build_predictions(
    run: Run, recipe: Recipe, replace: bool = True
) -> DataFrame:
    """Load or build a model's test predictions stage. Its report stores the confusion matrix and metrics."""

    def build() -> DataFrame:
        return predict(
            get_or_train_classifier(run, recipe),
            get_model_input_for_split(run, "test"),
            recipe.threshold,
        )

    return run.stage(
        recipe.name,
        PREDICTIONS_SCHEMA,
        build,
        settings=MODEL_SETTINGS,
        replace=replace,
        audit=overall_scores,
    )


def train_and_predict(
    spark: SparkSession, input_dir: str, recipe: Recipe, **options: Any
) -> DataFrame:
    """Train and save the model for ``recipe`` if needed, then write and return its test predictions."""
    run = Run(spark, input_dir, rebuild={recipe.name}, **options)
    return get_or_build_predictions(run, recipe, recipe.replaceable)


def logistic_model(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Predict with an L1-regularized logistic regression. A low threshold compensates for class imbalance."""
    return train_and_predict(spark, input_dir, LOGISTIC, **options)


def logistic_undersampled(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with a logistic regression trained with the on-time class undersampled."""
    return train_and_predict(spark, input_dir, LOGISTIC_UNDERSAMPLED, **options)


def logistic_oversampled(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with a logistic regression trained with the delayed class oversampled."""
    return train_and_predict(spark, input_dir, LOGISTIC_OVERSAMPLED, **options)


def forest_model(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Predict with a random forest of 32 trees of depth 10."""
    return train_and_predict(spark, input_dir, FOREST, **options)


def forest_deep(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Predict with a random forest of 64 trees of depth 20."""
    return train_and_predict(spark, input_dir, FOREST_DEEP, **options)


def forest_undersampled(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with a random forest of 128 trees of depth 10, trained with the on-time class undersampled."""
    return train_and_predict(spark, input_dir, FOREST_UNDERSAMPLED, **options)


def boosted_trees_model(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with 20 gradient-boosted trees of depth 5."""
    return train_and_predict(spark, input_dir, BOOSTED_TREES, **options)


def boosted_trees_undersampled(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with gradient-boosted trees trained with the on-time class undersampled."""
    return train_and_predict(spark, input_dir, BOOSTED_TREES_UNDERSAMPLED, **options)


def perceptron_model(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Predict with a multilayer perceptron (MLP) with one hidden layer. Never overwrites existing predictions."""
    return train_and_predict(spark, input_dir, PERCEPTRON, **options)


def perceptron_undersampled(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Predict with an MLP trained with the on-time class undersampled. Never overwrites existing predictions."""
    return train_and_predict(spark, input_dir, PERCEPTRON_UNDERSAMPLED, **options)
