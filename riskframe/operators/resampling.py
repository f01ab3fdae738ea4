"""Balance binary classes with class weights or by resampling one class to the size of the other."""

from __future__ import annotations

import dataclasses
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import poisson, uniform

DEFAULT_SEED = 261


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1, indexable by label."""

    negative: int
    positive: int


@dataclasses.dataclass(frozen=True)
class Balancing:
    """Which class to resample, and how. The other class is left unchanged."""

    drawn_label: int
    with_replacement: bool
    seed: int = DEFAULT_SEED


UNDERSAMPLE = Balancing(drawn_label=0, with_replacement=False)
UNDERSAMPLE_WITH_REPLACEMENT = Balancing(drawn_label=0, with_replacement=True)
OVERSAMPLE = Balancing(drawn_label=1, with_replacement=True)


def class_counts(df: DataFrame, label_col: str) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(
        *df.selectExpr(
            f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
        ).first()
    )


def with_class_weight(df: DataFrame, label_col: str, counts: ClassCounts) -> DataFrame:
    """Add ``weight``, the fraction of rows in the opposite class, so both classes have the same total weight."""
    positive_rate = counts.positive / max(sum(counts), 1)
    return df.withColumn(
        "weight",
        F.when(F.col(label_col) == 1, 1 - positive_rate).otherwise(positive_rate),
    )


def balance_classes(
    df: DataFrame, key: str, label_col: str, counts: ClassCounts, strategy: Balancing
) -> DataFrame:
    """Resample one class so its expected size matches the other, and number each row's copies in ``copy_no``.

    Sampling is deterministic given a row's unique ``key`` and the seed. It takes one pass and no shuffle.
    """
    rate = counts[1 - strategy.drawn_label] / max(counts[strategy.drawn_label], 1)
    if strategy.with_replacement:
        num_copies = poisson(F.col(key), strategy.seed, rate)
    else:
        num_copies = (uniform(F.col(key), strategy.seed) < rate).cast("int")
    return (
        df.withColumn(
            "_copies",
            F.when(F.col(label_col) == strategy.drawn_label, num_copies).otherwise(1),
        )
        .withColumn(
            "copy_no", F.expr("explode(IF(_copies > 0, sequence(1, _copies), NULL))")
        )
        .drop("_copies")
    )
