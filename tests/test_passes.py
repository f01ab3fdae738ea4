"""Tests for the feature matrices cached between training passes."""

import pickle
from unittest import mock

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskframe.ml.passes import cached_matrices


def test_one_hot_features_are_cached_compactly_and_losslessly(spark):
    ids, num_categories = np.arange(5_000), 20
    values = F.array(
        F.col("id") / 7,
        *(
            (F.col("id") % num_categories == i).cast("double")
            for i in range(num_categories)
        ),
    )
    df = spark.range(0, len(ids), 1, 1).withColumns(
        {"label": F.col("id") % 2, "features": array_to_vector(values)}
    )
    expected = np.column_stack(
        [ids / 7, ids[:, None] % num_categories == np.arange(num_categories)]
    )
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        with cached_matrices({3: df}) as matrices:
            cached = persist_spy.call_args.args[0].collect()
            table_ids, _, features, labels = zip(*matrices.collect())
    assert len(pickle.dumps(cached)) < expected.nbytes / 4
    assert set(table_ids) == {3} and np.vstack(features).tobytes() == expected.tobytes()
    assert (np.concatenate(labels) == ids % 2).all()
