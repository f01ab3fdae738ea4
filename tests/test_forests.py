"""Tests for node ID caching during random forest training."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskframe.ml import classifiers
from tests.test_ml import make_classification_dataset


@pytest.mark.parametrize(("max_depth", "remembers"), [(3, False), (6, True)])
def test_node_id_cache_is_disabled_for_shallow_trees_with_many_rows(
    spark, max_depth, remembers
):
    train_df = classifiers.laid_out_for_fitting(
        make_classification_dataset(spark, 1_000, 1), ["id"], 1_000
    )
    model = classifiers.forest(4, max_depth, num_trees=3).fit(train_df)
    reference_model = RandomForestClassifier(
        maxDepth=max_depth, numTrees=3, cacheNodeIds=True, seed=classifiers.SEED
    ).fit(train_df)
    assert model.getCacheNodeIds() == remembers
    assert (
        model.toDebugString.splitlines()[1:]
        == reference_model.toDebugString.splitlines()[1:]
    )
