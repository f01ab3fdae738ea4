"""Tests comparing perceptrons trained in shared data passes with MLlib's implementation."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from riskframe.ml import classifiers
from tests.test_ml import make_classification_dataset


def build_mllib_classifier(num_features, max_iter, solver):
    layers = [num_features, classifiers.HIDDEN_UNITS, classifiers.HIDDEN_UNITS, 2]
    return MultilayerPerceptronClassifier(
        layers=layers,
        maxIter=max_iter,
        blockSize=48,
        solver=solver,
        seed=classifiers.SEED,
    )


@pytest.mark.parametrize("solver", ["gd", "l-bfgs"])
def test_perceptron_weights_match_mllib(spark, solver):
    train_df = classifiers.laid_out_for_fitting(
        make_classification_dataset(spark, 5_001, 1), ["id"], 5_001, partitions=2
    )
    model = classifiers.perceptron(
        4, 12, hidden_layers=2, block_size=48, solver=solver
    ).fit(train_df)
    assert np.allclose(
        model.weights,
        build_mllib_classifier(4, 12, solver).fit(train_df).weights,
        rtol=0,
        atol=1e-8,
    )
