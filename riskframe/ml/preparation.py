"""Impute, one-hot encode and scale feature columns into a single vector, fitting on training rows only.

The result matches a pipeline of ``Imputer``, ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler`` and
``StandardScaler``. That pipeline scans the data three times per fold and fails on an all-null column;
this module reads each column once for all folds.
"""

from __future__ import annotations

import dataclasses
import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import run_concurrently

# Cardinality limit for categorical columns, since each category takes a slot in a dense vector.
MAX_CATEGORIES = 10_000


@dataclasses.dataclass(frozen=True)
class InputColumns:
    """The input columns of a model.

    Attributes:
        numeric: Numeric columns. Nulls and NaN are imputed with 0, unless the column is in ``mean_filled``.
        categorical: Columns to one-hot encode, keyed by their feature name prefix.
        mean_filled: The numeric columns whose missing values are imputed with the training mean.
    """

    numeric: Sequence[str]
    categorical: Mapping[str, str] = dataclasses.field(default_factory=dict)
    mean_filled: Sequence[str] = ()


@dataclasses.dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters fitted on one training set.

    Attributes:
        inputs: The input columns.
        fills: The imputation value for each numeric column.
        deviations: The sample standard deviation of each numeric column after imputation; 0 if undefined.
        slots: For each categorical input, its categories in vector order, mapped to their scaled one-hot values.
    """

    inputs: InputColumns
    fills: dict[str, float]
    deviations: dict[str, float]
    slots: dict[str, dict[str, float]]

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order: the numeric columns, then the one-hot features as ``name=category``."""
        one_hot_names = (
            f"{name}={category}"
            for name, categories in self.slots.items()
            for category in categories
        )
        return [*self.inputs.numeric, *one_hot_names]

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Preparation:
        """Rebuild an instance from the output of :func:`dataclasses.asdict`."""
        return cls(**{**fields, "inputs": InputColumns(**fields["inputs"])})


def _fill_value_and_stddev(
    moments: Sequence[float], use_mean: bool
) -> tuple[float, float]:
    """Derive the fill value and post-imputation standard deviation from the non-null count, mean and variance."""
    num_rows, num_valid, mean, variance = moments
    if not num_valid or not math.isfinite(mean + variance):
        return 0.0, 0.0
    fill = mean if use_mean else 0.0
    sum_squares = num_valid * variance + num_valid * (
        num_rows - num_valid
    ) / num_rows * (mean - fill) * (mean - fill)
    return fill, (
        math.sqrt(sum_squares / (num_rows - 1))
        if num_rows > 1 and math.isfinite(sum_squares)
        else 0.0
    )


def _category_scales(num_rows: int, counts: Mapping[str, int]) -> dict[str, float]:
    def compute_scale(count: int) -> float:
        return (
            1 / math.sqrt(count * (num_rows - count) / (num_rows * (num_rows - 1)))
            if count < num_rows
            else 0.0
        )

    by_frequency = sorted(
        counts, key=lambda category: (-counts[category], category.encode())
    )
    return {category: compute_scale(counts[category]) for category in by_frequency}


def _category_counts(
    train: DataFrame, inputs: InputColumns, num_groups: int
) -> dict[tuple[int, str], Counter]:
    counts: dict[tuple[int, str], Counter] = defaultdict(Counter)
    for name, column in inputs.categorical.items():
        counts_df = (
            train.groupBy("_group", F.col(column).cast("string")).count().dropna()
        )
        rows = counts_df.limit(MAX_CATEGORIES * num_groups + 1).collect()
        if len(rows) > MAX_CATEGORIES * num_groups:
            raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
        for group_id, category, count in rows:
            counts[group_id, name][category] = count
    return counts


def fit_per_group(
    train: DataFrame, inputs: InputColumns, group_column: Column, num_groups: int
) -> list[Preparation]:
    """Fit one preparation per value of ``group_column`` from 1 to ``num_groups``, using only that group's rows."""
    train = train.withColumn("_group", group_column)
    numeric_sql = ", ".join(f"nanvl(double({name}), NULL)" for name in inputs.numeric)
    exploded_df = train.selectExpr(
        "_group", f"posexplode(array({numeric_sql})) AS (position, value)"
    )
    # Merging partial variances can give a constant column a tiny nonzero variance, which scaling would amplify.
    variance = F.expr("IF(min(value) < max(value), var_pop(value), 0)")
    stats_df = exploded_df.groupBy("_group", "position").agg(
        F.count("*"), F.count("value"), F.avg("value"), variance
    )
    stats_rows, counts = run_concurrently(
        train.sparkSession,
        [stats_df.collect, lambda: _category_counts(train, inputs, num_groups)],
    )
    moments = defaultdict(
        lambda: (0, 0, 0.0, 0.0), {row[:2]: row[2:] for row in stats_rows}
    )

    def build_preparation(group_id: int) -> Preparation:
        fills, stddevs = {}, {}
        for position, name in enumerate(inputs.numeric):
            fills[name], stddevs[name] = _fill_value_and_stddev(
                moments[group_id, position], name in inputs.mean_filled
            )
        num_rows = moments[group_id, 0][0]
        slots = {
            name: _category_scales(num_rows, counts[group_id, name])
            for name in inputs.categorical
        }
        return Preparation(inputs, fills, stddevs, slots)

    return [build_preparation(group_id) for group_id in range(1, num_groups + 1)]


def fit_preparation(train: DataFrame, inputs: InputColumns) -> Preparation:
    """Fit one preparation on all rows of ``train``."""
    return fit_per_group(train, inputs, F.lit(1), 1)[0]


def vector_per_group(preparations: Sequence[Preparation], group_expr: str) -> Column:
    """Build each row's feature vector with its group's preparation. ``group_expr`` is SQL for the 1-based group id."""

    def group_lookup_sql(values: Sequence[float]) -> str:
        return f"element_at(array({', '.join(f'{value!r}D' for value in values)}), {group_expr})"

    def impute_and_scale_sql(name: str) -> str:
        fill = group_lookup_sql([fitted.fills[name] for fitted in preparations])
        stddev = group_lookup_sql([fitted.deviations[name] for fitted in preparations])
        return f"coalesce(try_divide(coalesce(nanvl(double({name}), NULL), {fill}), {stddev}), 0D)"

    def one_hot_encode(name: str, column: str) -> Column:
        group_slots = [fitted.slots[name] for fitted in preparations]
        categories = F.element_at(
            F.lit([list(slots) for slots in group_slots]).cast("array<array<string>>"),
            F.expr(group_expr),
        )
        scales_sql = ", ".join(
            f"array({', '.join(f'{scale!r}D' for scale in slots.values())})"
            for slots in group_slots
        )
        scales = F.expr(
            f"element_at(cast(array({scales_sql}) AS array<array<double>>), {group_expr})"
        )
        position = F.array_position(categories, F.col(column).cast("string")).cast(
            "int"
        )
        encoded = F.array_insert(
            F.array_repeat(F.lit(0.0), F.size(scales) - 1),
            position,
            F.element_at(scales, position),
        )
        return F.when(position > 0, encoded).otherwise(
            F.array_repeat(F.lit(0.0), F.size(scales))
        )

    inputs = preparations[0].inputs
    numeric_features = F.expr(
        f"array({', '.join(map(impute_and_scale_sql, inputs.numeric))})"
    )
    return array_to_vector(
        F.concat(
            numeric_features,
            *(
                one_hot_encode(name, column)
                for name, column in inputs.categorical.items()
            ),
        )
    )


def with_features(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Add the ``features`` vector. Feature names are stored in the column metadata, which Parquet preserves."""
    names = preparation.feature_names
    attributes = {
        "numeric": [{"idx": index, "name": name} for index, name in enumerate(names)]
    }
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(names)}}
    return df.select(
        "*", vector_per_group([preparation], "1").alias("features", metadata=metadata)
    )


def feature_names(df: DataFrame) -> list[str]:
    """Read the feature names from the metadata of a ``features`` column created by :func:`with_features`."""
    return [
        attribute["name"]
        for attribute in df.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    ]


class PreparationStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that wraps a fitted preparation, so that it is saved and loaded with its model."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "the fitted preparation, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, preparation: Preparation | None = None) -> None:
        super().__init__()
        if preparation:
            self.set(self.fitted, json.dumps(dataclasses.asdict(preparation)))

    @property
    def preparation(self) -> Preparation:
        """The fitted preparation that this stage applies."""
        return Preparation.from_dict(json.loads(self.getOrDefault(self.fitted)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset, self.preparation)
