"""MLlib tree ensembles that load their individual trees from the JVM lazily.

PySpark 4.1 eagerly builds a Python wrapper for every tree when an ensemble is fitted. That takes hundreds of JVM
calls per tree, and in a grid search it takes longer than the fitting. The fitted and saved models are unchanged.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from riskframe.ml.deep_forests import fit_deep_forest

# A forest that exceeds both limits has too many nodes for MLlib, which shuffles a histogram per node and partition.
MAX_LEVELWISE_DEPTH = 15
MAX_LEVELWISE_ROWS = 250_000

# With this many rows per possible leaf, sending the partial trees to a task adds little overhead.
_ROWS_PER_LEAF_TO_SEND_TREES = 100


class ForestModel(RandomForestClassificationModel):
    """A fitted random forest."""

    @property
    def trees(self) -> list[Any]:
        """The trees of the forest."""
        return super().trees


class Forest(RandomForestClassifier):
    """A random forest classifier that produces a :class:`ForestModel`.

    ``cacheNodeIds`` re-caches a node ID per row and tree at each level, which evicts the training rows from memory.
    It is therefore ignored when the trees are small relative to the partition size. The fitted trees are unaffected.

    Deep forests on large datasets use :func:`fit_deep_forest`, provided it supports their params and labels.
    """

    def _fit(self, dataset: DataFrame) -> Model:
        explicit_params = {param.name for param in self.params if self.isSet(param)}
        params_supported = explicit_params <= {
            "maxDepth",
            "numTrees",
            "maxBins",
            "seed",
            "cacheNodeIds",
        }
        if (
            params_supported
            and self.getMaxDepth() > MAX_LEVELWISE_DEPTH
            and self.getNumTrees() > 1
        ):
            row_count, binary_label_count = dataset.selectExpr(
                "count(*)", "count_if(label IN (0, 1))"
            ).first()
            if binary_label_count == row_count > MAX_LEVELWISE_ROWS:
                return fit_deep_forest(dataset, row_count, self)
        row_threshold = (
            dataset.rdd.getNumPartitions()
            * _ROWS_PER_LEAF_TO_SEND_TREES
            * 2 ** self.getMaxDepth()
        )
        if self.getCacheNodeIds() and dataset.count() >= row_threshold:
            return self.fit(dataset, {self.cacheNodeIds: False})
        return super()._fit(dataset)

    def _create_model(self, java_model: Any) -> ForestModel:
        return ForestModel(java_model)


class BoostedTreesModel(GBTClassificationModel):
    """Fitted gradient-boosted trees."""

    @property
    def trees(self) -> list[Any]:
        """The trees, in the order they were fitted."""
        return super().trees

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return max(tree.depth() for tree in self._call_java("trees"))


class BoostedTrees(GBTClassifier):
    """A gradient-boosted tree classifier that produces a :class:`BoostedTreesModel`."""

    def _create_model(self, java_model: Any) -> BoostedTreesModel:
        return BoostedTreesModel(java_model)
