"""Binary classification metrics, with label 1 as the positive class."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scores import confusion_counts, f_beta, score_columns


def scores(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and F0.5 of ``prediction`` against ``label``, per group."""
    counts_df = predictions.groupBy(*group_columns).agg(
        *confusion_counts(F.col("label") == 1, F.col("prediction") == 1)
    )
    return counts_df.withColumns(score_columns())


def overall_scores(predictions: DataFrame) -> dict[str, Any]:
    """Return :func:`scores` over all rows as a dict for reporting."""
    return scores(predictions).first().asDict()


def evaluate_prediction_columns(
    df: DataFrame, predictions: Sequence[str], name_column: str
) -> DataFrame:
    """Compute :func:`scores` for several prediction columns in one pass. Each gets a row, even if ``df`` is empty."""
    actual_positive = F.col("label") == 1
    count_structs = (
        F.struct(
            F.lit(column).alias(name_column),
            *confusion_counts(actual_positive, F.col(column) == 1),
        )
        for column in predictions
    )
    return (
        df.agg(F.array(*count_structs).alias("counts"))
        .select(F.inline("counts"))
        .withColumns(score_columns())
    )


def sweep_thresholds(
    predictions: DataFrame, group_column: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix and F0.5 per group and ``threshold``; ``is_best`` flags each group's highest F0.5.

    Ties go to the lowest threshold. Spark sorts NaN above every number, but a NaN ``probability`` exceeds no threshold.
    """
    predicted_positive = ~F.isnan("probability") & (
        F.col("probability") > F.col("threshold")
    )
    rank_window = Window.partitionBy(group_column).orderBy(F.desc("f05"), "threshold")
    return (
        predictions.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy(group_column, "threshold")
        .agg(*confusion_counts(F.col("label") == 1, predicted_positive))
        .withColumn("f05", f_beta(0.5))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
