"""Score incoming flight records with a saved model."""

from __future__ import annotations

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.ml.classifiers import predict
from riskframe.plans.cleaning.flights import deduplicate_flights
from riskframe.plans.features.assembly import (
    FEATURE_SETTINGS,
    FEATURES_SCHEMA,
    get_features_for_split,
)
from riskframe.plans.modelling.inputs import MODEL_INPUTS, labelled
from riskframe.plans.modelling.models import (
    LOGISTIC,
    MODEL_SETTINGS,
    PREDICTIONS_SCHEMA,
    Recipe,
    get_or_train_model,
)
from riskframe.plans.run import Run, SettingError
from riskframe.sources import files
from riskframe.sources.schemas import DATE, INT, build_schema, get_column_types
from riskframe.streaming.flights import FlightStream, collect_flight_days
from riskframe.streaming.job import replay
from riskframe.streaming.table import to_day_number

_MODEL_COLUMNS = (*MODEL_INPUTS.numeric, *MODEL_INPUTS.categorical.values())
_DAILY_FEATURES_SCHEMA = build_schema(
    **get_column_types(
        FEATURES_SCHEMA, "flight_key", "flight_date", "dep_del15", *_MODEL_COLUMNS
    ),
    day=INT,
)


def get_or_pin_model(run: Run, recipe: Recipe, path: str) -> PipelineModel:
    """Load the model pinned at ``path``, copying the run's model there on first use. New flights do not change it.

    Raises :class:`SettingError` if the settings differ, since the model would score inputs or years it was not built for.
    """
    expected_provenance = {
        "recipe": str(recipe),
        "threshold": recipe.threshold,
        **run.chosen(MODEL_SETTINGS),
    }
    if (pinned_provenance := files.read_provenance(run.spark, path)) is None:
        get_or_train_model(run, recipe).write().overwrite().save(path)
        files.mark_complete(run.spark, path, expected_provenance)
    elif mismatches := [
        name
        for name in expected_provenance
        if pinned_provenance.get(name) != expected_provenance[name]
    ]:
        raise SettingError(
            f"the model in {path} has another {', '.join(mismatches)}; use a new output folder"
        )
    return PipelineModel.load(path)


def _get_or_build_features_by_day(run: Run) -> DataFrame:
    """Return the ``test_features_by_day`` stage: model inputs for the test flights, partitioned by day number."""

    def build() -> DataFrame:
        return (
            get_features_for_split(run, "test")
            .withColumn("day", to_day_number(F.col("flight_date")))
            .hint("rebalance", "day")
        )

    return run.stage(
        "test_features_by_day",
        _DAILY_FEATURES_SCHEMA,
        build,
        settings=FEATURE_SETTINGS,
        partition_by=["day"],
    )


class ScoreFlights(FlightStream):
    """Scores each incoming test flight once, using its precomputed features. The model is pinned across restarts."""

    name = "stream_score_flights"

    def __init__(self, run: Run, recipe: Recipe = LOGISTIC) -> None:
        super().__init__(run)
        self.threshold = recipe.threshold
        self.model = get_or_pin_model(run, recipe, run.path(f"{self.name}/model"))
        self.features = labelled(_get_or_build_features_by_day(run))
        schema = build_schema(**get_column_types(PREDICTIONS_SCHEMA), flight_date=DATE)
        self.predictions = self.table(
            "predictions", schema, ["flight_key"], date="flight_date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        test_df = batch.filter(F.col("year") >= self.run.settings.test_year)
        days = collect_flight_days(test_df)
        features_df = self.features.filter(F.col("day").isin(days)).join(
            deduplicate_flights(test_df), "flight_key", "left_semi"
        )
        self.predictions.insert_new(
            predict(self.model, features_df, self.threshold), batch_id, days
        )

    def result(self) -> DataFrame:
        return self.predictions.versions().select(*PREDICTIONS_SCHEMA.names)


def stream_score_flights(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Save the logistic regression, then replay the flights as a stream and score those of the held-out year."""
    return replay(ScoreFlights(Run(spark, input_dir, **options)))
