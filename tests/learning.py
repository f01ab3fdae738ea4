"""Synthetic training data for tree models, with more distinct feature values than bins."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from tests.comparing import create_df


def make_continuous_dataset(spark, num_rows, seed):
    """Generate a dataset whose label depends on three of four features. About 20% of feature values are 0."""
    rng = np.random.default_rng(seed)
    features = (
        rng.integers(-1_000, 5_000, (num_rows, 4))
        / 1_000
        * (rng.random((num_rows, 4)) > 0.2)
    )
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
