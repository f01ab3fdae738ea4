"""Factories for the four classifier families, and partitioning of their training data.

Each factory takes the ``width`` of the feature vector and the family's hyperparameters, and returns an MLlib
estimator that reads the columns ``features`` and ``label``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.ml.perceptrons import Perceptron
from riskframe.ml.trees import BoostedTrees, Forest
from riskframe.sources.files import get_shared_dir

SEED = 261
DEFAULT_THRESHOLD = 0.5

# Candidate decision thresholds.
THRESHOLDS = (0.3, 0.5, 0.8)

BOOSTING_STEPS = 20
LEARNING_RATE = 0.1
HIDDEN_UNITS = 26

# Each training iteration launches one task per partition. Scheduling overhead dominates for small partitions, and
# a fit need not saturate the cluster when others run concurrently. Large partitions do not fit in the cache.
MIN_ROWS_PER_TASK = 1_500
MIN_ROWS_PER_TASK_PARALLEL_FITS = 15_000
MAX_ROWS_PER_TASK = 500_000


def logistic(
    width: int, penalty: float = 0.0, l1_share: float = 0.0, max_iter: int = 100
) -> LogisticRegression:
    """Create an elastic-net logistic regression. Inputs are already scaled, so the penalty applies to them as is."""
    return LogisticRegression(
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iter,
        standardization=False,
    )


def forest(width: int, max_depth: int, num_trees: int) -> Forest:
    """Create a random forest. Node ids are cached when that is cheaper than sending the trees to every task."""
    return Forest(maxDepth=max_depth, numTrees=num_trees, cacheNodeIds=True, seed=SEED)


def boosted_trees(
    width: int, max_depth: int, min_info_gain: float, max_bins: int
) -> BoostedTrees:
    """Create a gradient-boosted trees classifier with log loss."""
    return BoostedTrees(
        maxIter=BOOSTING_STEPS,
        stepSize=LEARNING_RATE,
        maxDepth=max_depth,
        minInfoGain=min_info_gain,
        maxBins=max_bins,
        seed=SEED,
    )


def perceptron(
    width: int,
    max_iter: int,
    hidden_layers: int = 1,
    block_size: int = 64,
    solver: str = "l-bfgs",
) -> Perceptron:
    """Create a multilayer perceptron with sigmoid hidden layers. Its input size depends on the categories seen."""
    layers = [width, *[HIDDEN_UNITS] * hidden_layers, 2]
    return Perceptron(
        layers=layers, maxIter=max_iter, blockSize=block_size, solver=solver, seed=SEED
    )


def laid_out_for_fitting(
    frame: DataFrame,
    key: Sequence[str],
    rows: int,
    partitions: int = 1,
    alone: bool = True,
) -> DataFrame:
    """Repartition about ``rows`` training rows evenly, sort each partition by unique ``key``, drop it and checkpoint.

    Bagging samples by row position, so a deterministic order lets a lost partition be recomputed exactly. The
    checkpoint also truncates the lineage, keeping it out of the thousands of tasks that a fit launches.

    The partition count is capped at ``partitions``, unless that would make them too large. It is independent of
    the cluster size, so the model is too.
    """
    min_rows_per_task = MIN_ROWS_PER_TASK if alone else MIN_ROWS_PER_TASK_PARALLEL_FITS
    preferred_partitions = min(math.ceil(rows / min_rows_per_task), partitions)
    num_partitions = max(preferred_partitions, math.ceil(rows / MAX_ROWS_PER_TASK))
    get_shared_dir(frame.sparkSession)
    sorted_df = frame.repartition(num_partitions, *key).sortWithinPartitions(*key)
    return sorted_df.drop(*key).checkpoint()


def max_parallel_fits(train_df: DataFrame) -> int:
    """Return how many models to fit concurrently. Each caches its own copy; the budget is one task's rows per core."""
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    return max(1, cores * MAX_ROWS_PER_TASK // max(train_df.count(), 1))


def strip_training_summary(model: Model) -> Model:
    """Remove the model's training summary in place, so that the model can be sent to executors.

    A summary references the session, and in Spark 4.1 a session cannot be serialised once any code in it has
    used an ``Observation``. MLlib has no public API to drop a summary other than saving and reloading the model.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def positive_class_probability(probability_column: str) -> Column:
    """Extract the probability of label 1 from a class probability vector; 0 if that label was absent in training."""
    return F.zeroifnull(F.get(vector_to_array(F.col(probability_column)), 1))


def predict(
    model: Model, frame: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``probability`` of label 1, and a ``prediction`` that is 1 where it exceeds the threshold."""
    scored_df = (
        strip_training_summary(model)
        .transform(frame)
        .select(
            *frame.columns,
            positive_class_probability("probability").alias("probability"),
        )
    )
    return scored_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("double")
    )
