"""Tests for encoding numeric sequences as Arrow binary arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.batches import to_binary_array, from_binary_array


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(-(2**31), 2**31 - 1)), min_size=1), st.integers(0, 3)
)
def test_binary_array_round_trips_after_slicing(sequences, offset):
    values = np.array([value for sequence in sequences for value in sequence], np.int32)
    column = to_binary_array(
        values, np.array([len(sequence) for sequence in sequences])
    )
    assert column.to_pylist() == [
        np.array(sequence, np.int32).tobytes() for sequence in sequences
    ]
    for binary_type in (pa.binary(), pa.large_binary()):
        decoded = from_binary_array(column.cast(binary_type)[offset:], np.int32)
        assert decoded.tolist() == [
            value for sequence in sequences[offset:] for value in sequence
        ]
