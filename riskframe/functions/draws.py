"""Deterministic random sampling based on a hash of the row key and a seed.

``rand()`` and ``sample()`` depend on partitioning and row order, so a retried task can sample different rows than its
first attempt. These functions are reproducible across retries and clusters.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(key: Column, seed: int) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def poisson(key: Column, seed: int, mean: float) -> Column:
    """Sample a Poisson count: the number of times a row is selected when sampling with replacement at rate ``mean``."""
    if mean <= 0:
        return F.lit(0)
    # Counts further from the mean than this have probabilities below the resolution of the uniform sample.
    max_deviation = 9 * math.sqrt(mean) + 12
    counts = range(
        max(0, math.floor(mean - max_deviation)), math.ceil(mean + max_deviation)
    )
    probabilities = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    )
    cdf = F.split(
        F.lit(" ".join(map(repr, itertools.accumulate(probabilities)))), " "
    ).cast("array<double>")
    uniform_sample = uniform(key, seed)
    cdf_index = (
        F.array_position(
            F.sort_array(F.array_append(cdf, uniform_sample)), uniform_sample
        )
        - 1
    )
    return (counts.start + cdf_index).cast("int")
