"""Impute missing values with constants or with means computed from the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's mean in one pass, ignoring null and NaN. A column with no valid values gets 0."""
    mean_exprs = (
        f"zeroifnull(avg(nanvl(double({name}), NULL))) AS {name}" for name in columns
    )
    return df.selectExpr(*mean_exprs).first().asDict()


def impute(
    df: DataFrame,
    train_df: DataFrame,
    mean_cols: Sequence[str],
    constants: Mapping[str, float | str],
) -> DataFrame:
    """Fill null and NaN with the ``train_df`` mean or a constant. Integer columns truncate the mean toward zero."""
    return df.fillna({**column_means(train_df, mean_cols), **constants})
