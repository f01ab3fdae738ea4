"""Decompose a prediction's log-odds into per-feature contributions and report the largest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.ml.classifiers import strip_training_summary

TOP_REASONS = 5

# Minimum absolute contribution, in log-odds, for a feature to be reported.
MIN_CONTRIBUTION = 0.1


def with_linear_contributions(
    df: DataFrame, model: LogisticRegressionModel, train_df: DataFrame
) -> DataFrame:
    """Add ``contributions``, ``base`` and their sum, ``log_odds``.

    A feature's contribution is its coefficient times its deviation from the ``train_df`` mean, which for a linear
    model is its Shapley value. ``base`` is the mean log-odds of the training rows.
    """
    means = train_df.select(Summarizer.mean(F.col("features"))).first()[0].toArray()
    coefficients = model.coefficients.toArray()
    means_col = F.lit(means.tolist())
    coefficients_col = F.lit(coefficients.tolist())
    values = vector_to_array(F.col("features"))
    return (
        strip_training_summary(model)
        .transform(df)
        .select(
            *df.columns,
            F.transform(
                values, lambda value, i: coefficients_col[i] * (value - means_col[i])
            ).alias("contributions"),
            F.lit(model.intercept + float(coefficients @ means)).alias("base"),
            vector_to_array(F.col("rawPrediction"))[1].alias("log_odds"),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def with_top_reasons(
    df: DataFrame,
    feature_names: Sequence[str],
    top: int = TOP_REASONS,
    min_contribution: float = MIN_CONTRIBUTION,
) -> DataFrame:
    """Replace ``contributions`` with ``positive`` and ``negative`` arrays, and the sum of the remainder as ``rest``.

    Each array has up to ``top`` features with a magnitude of at least ``min_contribution``, largest first, ties by name.
    """
    reasons = F.arrays_zip(
        F.lit(list(feature_names)).alias("feature"),
        F.col("contributions").alias("contribution"),
    )

    def select_top_reasons(sign: int) -> Column:
        candidates = F.filter(
            reasons, lambda reason: sign * reason.contribution >= min_contribution
        )
        ranked = F.sort_array(
            F.transform(
                candidates,
                lambda reason: F.struct(
                    -sign * reason.contribution, reason.alias("reason")
                ),
            )
        )
        return F.slice(ranked, 1, top).reason

    top_contributions = F.concat("positive.contribution", "negative.contribution")
    return (
        df.withColumns(
            {"positive": select_top_reasons(1), "negative": select_top_reasons(-1)}
        )
        .withColumn(
            "rest", _array_sum(F.col("contributions")) - _array_sum(top_contributions)
        )
        .drop("contributions")
    )
