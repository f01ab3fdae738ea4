"""Exact Shapley values for gradient-boosted trees, computed on the executors.

Implements path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): when a feature is excluded, a row follows both
branches, weighted by the fraction of training rows in each. A leaf's weight is then a product over the features on
its path: an indicator that the row meets the condition for included features, and that fraction for excluded ones.
The Shapley value of such a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly. It depends only on which of the path's few conditions a row meets, so it is precomputed per leaf.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import files

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib's GBT margin (the weighted sum of tree predictions) is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0


class Condition(NamedTuple):
    """A path's bounds on one feature, and the fraction of training rows that pass its splits on that feature."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its path conditions, keyed by feature index."""

    value: float
    path: Mapping[int, Condition]


def _iter_leaves(
    nodes: Mapping[int, Row], node: Row, path: Mapping[int, Condition], scale: float
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(scale * node.prediction, path)
        return
    if node.split.numCategories >= 0:
        raise ValueError("only splits on continuous features can be explained")
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    above, at_most, share = path.get(feature, Condition())
    for child, lower, upper in (
        (nodes[node.leftChild], above, min(at_most, threshold)),
        (nodes[node.rightChild], max(above, threshold), at_most),
    ):
        child_condition = Condition(
            lower, upper, share * child.rawCount / node.rawCount
        )
        yield from _iter_leaves(nodes, child, {**path, feature: child_condition}, scale)


def extract_leaves(spark: SparkSession, model: GBTClassificationModel) -> list[Leaf]:
    """Return all leaves of a model. The model is saved and read back because MLlib exposes its nodes only on disk."""
    model_path = files.new_shared_path(spark, "trees")
    model.save(model_path)
    trees: dict[int, dict[int, Row]] = {}
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        trees.setdefault(tree_id, {})[node.id] = node
    return [
        leaf
        for tree_id, weight in enumerate(model.treeWeights)
        for leaf in _iter_leaves(
            trees[tree_id], trees[tree_id][0], {}, _LOG_ODDS_PER_MARGIN * weight
        )
    ]


def expected_log_odds(leaves: Sequence[Leaf]) -> float:
    """Return the base value (the prediction with all features excluded): the mean log-odds of the training rows."""
    return math.fsum(
        leaf.value * math.prod(condition.share for condition in leaf.path.values())
        for leaf in leaves
    )


def _shapley_table(leaf: Leaf) -> np.ndarray:
    """Compute the Shapley value of each path feature (rows) for each bitmask of satisfied conditions (columns)."""
    shares = np.array([condition.share for condition in leaf.path.values()])[:, None]
    satisfied = (np.arange(2 ** len(shares)) >> np.arange(len(shares))[:, None]) & 1
    points, weights = np.polynomial.legendre.leggauss(len(shares) // 2 + 1)
    inclusion_probs = ((points + 1) / 2)[:, None, None]
    factors = inclusion_probs * satisfied + (1 - inclusion_probs) * shares
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (
        leaf.value
        * (satisfied - shares)
        * np.tensordot(weights / 2, leave_one_out_products, axes=1)
    )


def with_shapley_contributions(
    df: DataFrame, model: GBTClassificationModel
) -> DataFrame:
    """Add ``contributions`` (one Shapley value per feature), ``base`` and their sum, ``log_odds``."""
    leaves = extract_leaves(df.sparkSession, model)
    tables = [(leaf.path, _shapley_table(leaf)) for leaf in leaves if leaf.path]
    num_features = model.numFeatures

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        features = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(-1, num_features).T
        )
        contribs = np.zeros_like(features)
        for path, table in tables:
            bitmask = np.zeros(len(vectors), np.intp)
            for bit, (feature, condition) in enumerate(path.items()):
                bitmask |= (
                    (features[feature] > condition.above)
                    & (features[feature] <= condition.at_most)
                ) << bit
            for feature, values_by_bitmask in zip(path, table):
                contribs[feature] += values_by_bitmask[bitmask]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * num_features,
            contribs.T.ravel(),
        )

    return model.transform(df).select(
        *df.columns,
        shapley_values(vector_to_array(F.col("features"))).alias("contributions"),
        F.lit(expected_log_odds(leaves)).alias("base"),
        (_LOG_ODDS_PER_MARGIN * vector_to_array(F.col("rawPrediction"))[1]).alias(
            "log_odds"
        ),
    )
