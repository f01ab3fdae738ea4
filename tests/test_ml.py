"""Tests for preprocessing, search, voting and explanations against MLlib and brute-force references."""

import dataclasses
import itertools
import math
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskframe.ml import classifiers, preparation
from riskframe.ml.explain import with_top_reasons
from riskframe.ml.preparation import (
    InputColumns,
    PreparationStage,
    feature_names,
    fit_preparation,
    with_features,
)
from tests.comparing import assert_same_rows, create_df, collect_rows

INPUTS = InputColumns(
    ["zero_filled", "mean_filled"], {"carrier": "code"}, ["mean_filled"]
)
INPUT_SCHEMA = "zero_filled double, mean_filled double, code string"
TRAIN_ROWS = [
    (1.0, 2.0, "b"),
    (None, 4.0, "a"),
    (3.0, None, "b"),
    (7.0, math.nan, "c"),
    (2.0, 9.0, "a"),
    (0.5, 1.0, "b"),
]


def vectors(df):
    return np.array([row.features.toArray() for row in df.collect()])


def make_classification_dataset(spark, num_rows, seed):
    """Generate a binary classification dataset whose label depends on three of its four features."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 5, (num_rows, 4)).astype(float)
    logits = (
        features[:, 0]
        - features[:, 1]
        + 2 * (features[:, 2] > 2) * (features[:, 0] > 1)
        - 1.5
    )
    labels = (rng.random(num_rows) < 1 / (1 + np.exp(-logits))).astype(float)
    df = create_df(
        spark,
        "id long, label double, values array<double>",
        zip(range(num_rows), labels, features.tolist()),
    )
    return df.select("id", "label", array_to_vector("values").alias("features"))


def test_preparation_matches_mllib_pipeline(spark):
    train_df = create_df(spark, INPUT_SCHEMA, TRAIN_ROWS)
    test_df = create_df(spark, INPUT_SCHEMA, [*TRAIN_ROWS, (math.nan, None, "new")])
    pipeline = Pipeline(
        stages=[
            Imputer(inputCol="mean_filled", outputCol="imputed"),
            StringIndexer(inputCol="code", outputCol="index", handleInvalid="keep"),
            OneHotEncoder(inputCol="index", outputCol="slots"),
            VectorAssembler(
                inputCols=["zero_filled", "imputed", "slots"], outputCol="raw"
            ),
            StandardScaler(inputCol="raw", outputCol="features"),
        ]
    )
    expected_df = pipeline.fit(train_df.fillna(0, "zero_filled")).transform(
        test_df.fillna(0, "zero_filled")
    )
    prepared_df = with_features(test_df, fit_preparation(train_df, INPUTS))
    assert np.allclose(vectors(prepared_df), vectors(expected_df))
    assert feature_names(prepared_df) == [
        "zero_filled",
        "mean_filled",
        "carrier=b",
        "carrier=a",
        "carrier=c",
    ]


@pytest.mark.parametrize(
    "train",
    [
        [(0.1, None, "a")] * 77,
        [(1.0, 2.0, "a")],
        [(math.inf, 0.3, "a"), (1.0, None, "a")],
        [],
    ],
    ids=len,
)
def test_features_with_zero_or_undefined_stddev_scale_to_zero(spark, train):
    prepared_df = with_features(
        create_df(spark, INPUT_SCHEMA, TRAIN_ROWS),
        fit_preparation(create_df(spark, INPUT_SCHEMA, train), INPUTS),
    )
    assert (
        vectors(prepared_df).shape == (6, 3 if train else 2)
        and not vectors(prepared_df).any()
    )


def test_rejects_column_with_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="code has more than 2 categories"):
        fit_preparation(create_df(spark, INPUT_SCHEMA, TRAIN_ROWS), INPUTS)


def test_preparation_produces_same_vectors_after_save_and_load(spark, tmp_path):
    train_df = create_df(spark, INPUT_SCHEMA, [*TRAIN_ROWS, (1e-7, 1 / 3, "é'\\,")])
    stage = PreparationStage(fit_preparation(train_df, INPUTS))
    PipelineModel([stage]).save(f"{tmp_path}/model")
    assert (
        vectors(PipelineModel.load(f"{tmp_path}/model").transform(train_df))
        == vectors(stage.transform(train_df))
    ).all()


def test_forest_is_independent_of_parallelism_and_input_partitioning(spark):
    df = make_classification_dataset(spark, 9_000, 1)
    probabilities = []
    for cores in (2, 7):
        with mock.patch.object(type(spark.sparkContext), "defaultParallelism", cores):
            train_df = classifiers.laid_out_for_fitting(
                df.repartition(cores), ["id"], 9_000, partitions=4
            )
            model = classifiers.forest(4, max_depth=3, num_trees=4).fit(train_df)
        assert train_df.rdd.getNumPartitions() == 4
        probabilities.append(
            collect_rows(classifiers.predict(model, df).select("id", "probability"))
        )
    assert probabilities[0] == probabilities[1]


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_models_trained_on_single_class_return_probabilities(spark, label):
    df = make_classification_dataset(spark, 50, 1).withColumn("label", F.lit(label))
    for estimator in (classifiers.logistic(4), classifiers.forest(4, 2, 2)):
        model = estimator.fit(classifiers.laid_out_for_fitting(df, ["id"], 50))
        assert {
            row.probability for row in classifiers.predict(model, df).collect()
        } == {label}


def test_predict_works_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    df = make_classification_dataset(session, 50, 1)
    assert (
        len(
            classifiers.predict(
                classifiers.logistic(4).fit(df), df.repartition(2)
            ).collect()
        )
        == 50
    )


def test_top_reasons_are_sorted_by_magnitude_then_name(spark):
    df = create_df(
        spark,
        "contributions array<double>",
        [([0.5, -0.3, 0.05, -0.1, 0.5, 0.2],), ([0.0] * 6,)],
    )
    first, second = with_top_reasons(df, list("fbcdae"), top=2).collect()
    assert_same_rows([(first.rest,)], [(0.25,)])
    assert (first.positive, first.negative) == (
        [("a", 0.5), ("f", 0.5)],
        [("b", -0.3), ("d", -0.1)],
    )
    assert tuple(second) == ([], [], 0)
