"""Classification metrics as aggregates, so one pass can evaluate any number of models, folds and thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn`` for two boolean columns."""
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions)
    ]


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(F.col("tp") > 0, F.try_divide(numerator, denominator)).otherwise(0.0)


def precision() -> Column:
    """Compute precision from a row's confusion counts; return 0 if there are no true positives."""
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    """Compute recall from a row's confusion counts; return 0 if there are no true positives."""
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f_beta(beta: float) -> Column:
    """Compute the F-beta score from a row's confusion counts; return 0 if there are no true positives.

    Models are evaluated at ``beta`` 0.5, which favours precision: announcing a delay that does not happen makes
    passengers miss their flight, which is worse than making them wait.
    """
    weighted_tp = (1 + beta**2) * F.col("tp")
    return _ratio_or_zero(
        weighted_tp, weighted_tp + beta**2 * F.col("fn") + F.col("fp")
    )


def score_columns() -> dict[str, Column]:
    """Return precision, recall, F1 and F0.5 expressions, keyed by output column name."""
    return {
        "precision_score": precision(),
        "recall_score": recall(),
        "f1": f_beta(1.0),
        "f05": f_beta(0.5),
    }
