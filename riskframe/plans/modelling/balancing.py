"""Resampling and weighting for class imbalance: only about one flight in six is delayed."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.ml.classifiers import laid_out_for_fitting
from riskframe.operators.resampling import (
    OVERSAMPLE,
    UNDERSAMPLE,
    Balancing,
    balance_classes,
    class_counts,
    with_class_weight,
)
from riskframe.plans.cleaning.flights import training_flights
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep


def _balance_classes(
    flights: DataFrame, label: str, strategy: Balancing
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Resample materialized flights and return them with the ``before`` and ``after`` class counts for reporting."""
    counts_before = class_counts(flights, label)
    resampled = balance_classes(flights, "flight_key", label, counts_before, strategy)
    return resampled, {
        "before": counts_before._asdict(),
        "after": class_counts(resampled, label)._asdict(),
    }


def prepare_training_data(
    run: Run,
    name: str,
    preprocessed: DataFrame,
    balancing: Balancing | None,
    *,
    standalone: bool = True,
    ordered: bool = True,
    shared_as: str | None = None,
) -> DataFrame:
    """Return ``label`` and ``features`` for training the model ``name``, resampled if ``balancing`` is set.

    Set ``ordered`` if the model needs a deterministic row order. Models that pass the same rows with the same
    ``shared_as`` cache key reuse the result for each resampling strategy.
    """

    def resample() -> tuple[DataFrame, int, Any]:
        if not balancing:
            return preprocessed, preprocessed.count(), None
        train_df, class_stats = _balance_classes(preprocessed, "label", balancing)
        return train_df, sum(class_stats["after"].values()), class_stats

    def partition_for_training() -> DataFrame:
        keyed_df = train_df.select("flight_key", "label", "features")
        return laid_out_for_fitting(
            keyed_df, ["flight_key"], row_count, run.settings.fit_partitions, standalone
        )

    train_df, row_count, class_stats = run.once(
        ("drawn", shared_as or name, balancing), resample
    )
    if not row_count:
        raise ValueError("there are no training rows to fit a model on")
    if class_stats:
        run.report(f"{name}_classes", class_stats)
    return (
        run.once(("layout", shared_as or name, balancing), partition_for_training)
        if ordered
        else train_df.select("label", "features")
    )


def _materialize_training_labels(run: Run) -> DataFrame:
    return keep(
        training_flights(run).select("flight_key", "year", "dep_del15"), "labels"
    )


def class_weights(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Weight the training flights so that the delayed and on-time classes have equal total weight."""
    flights = _materialize_training_labels(Run(spark, input_dir, **options)).drop(
        "year"
    )
    return with_class_weight(flights, "dep_del15", class_counts(flights, "dep_del15"))


def undersample_on_time(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Balance the training flights by randomly undersampling the on-time class. The sample is reproducible."""
    run = Run(spark, input_dir, **options)
    undersampled, class_stats = _balance_classes(
        _materialize_training_labels(run), "dep_del15", UNDERSAMPLE
    )
    run.report("undersample_on_time_classes", class_stats)
    return undersampled.drop("copy_no")


def oversample_delayed(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Balance the training flights by oversampling the delayed class with replacement. The sample is reproducible."""
    run = Run(spark, input_dir, **options)
    oversampled, class_stats = _balance_classes(
        _materialize_training_labels(run), "dep_del15", OVERSAMPLE
    )
    run.report("oversample_delayed_classes", class_stats)
    return oversampled.select("flight_key", "copy_no", "year", "dep_del15")
