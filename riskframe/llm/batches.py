"""Helpers for processing Arrow batches with NumPy in bounded chunks, and for indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal keys."""
    return np.diff(
        np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]]))
    )


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight`` each. An oversized element gets its own slice."""
    offsets, start = run_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: Any, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run lengths."""
    return pa.ListArray.from_arrays(run_offsets(lengths).astype(np.int32), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode consecutive runs of fixed-width values as an Arrow binary array with one element per run."""
    buffers = (run_offsets(lengths) * values.itemsize, values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def from_binary_array(binary_array: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Decode the output of :func:`to_binary_array` into a flat NumPy array."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), max_bytes
            )
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield output batches as columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but each call receives one or more complete groups, sorted by ``key``.

    The grouping key must be a non-null integer, and the caller must ensure that group sizes are bounded.
    """

    def map_complete_groups(batches: Batches) -> Iterator[Columns]:
        pending_batches = []
        for batch in batches:
            rows = pa.concat_batches([*pending_batches, batch])
            last_group_start = len(rows) - int(run_lengths(rows[key].to_numpy())[-1])
            pending_batches = [rows[last_group_start:]]
            if last_group_start:
                yield from func(rows[:last_group_start])
        for rows in pending_batches:
            yield from func(rows)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), map_complete_groups, schema
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], np.ndarray], result_type: str
) -> Column:
    """Apply ``func`` to a non-null text column in bounded chunks, returning one number per row."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = slices_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.array(np.concatenate([func(texts[rows]) for rows in chunks]))

    return F.arrow_udf(apply_in_chunks, result_type)(text)
