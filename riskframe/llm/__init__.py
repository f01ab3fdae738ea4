"""Operators that prepare a text corpus for language model training: scoring, deduplication, packing, sharding.

All take DataFrames with integer ids and handle edge cases consistently: null text is treated as empty, empty input
returns an empty result with the usual schema, and extra columns never cause conflicts, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
