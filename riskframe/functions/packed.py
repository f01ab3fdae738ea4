"""Order-preserving encoding of multiple string columns into one.

Each string in a row costs at least 16 bytes, so packing many short strings makes them cheaper to shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three lowest code points. The delimiter sorts before any other character, and escaping preserves sort order.
_END, _EMPTY, _ESCAPE = "\x00", "\x01", "\x02"
_ESCAPE_SEQUENCES = {_ESCAPE: _ESCAPE + "c", _EMPTY: _ESCAPE + "b", _END: _ESCAPE + "a"}


def pack(columns: Sequence[str]) -> Column:
    """Encode string columns as one composite sort key that orders by each column in turn, nulls first."""

    def encode_field(name: str) -> Column:
        encoded = F.col(name)
        for character, escaped in _ESCAPE_SEQUENCES.items():
            encoded = F.replace(encoded, F.lit(character), F.lit(escaped))
        return (
            F.when(F.col(name).isNull(), "")
            .when(F.col(name) == "", _EMPTY)
            .otherwise(encoded)
        )

    return F.concat_ws(_END, *map(encode_field, columns))


def unpack(df: DataFrame, packed_column: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``packed_column`` with the original columns encoded by :func:`pack`."""

    def decode_field(index: int) -> Column:
        encoded = decoded = F.col(packed_column)[index]
        for character, escaped in reversed(_ESCAPE_SEQUENCES.items()):
            decoded = F.replace(decoded, F.lit(escaped), F.lit(character))
        return F.when(encoded == _EMPTY, "").when(encoded != "", decoded)

    split_df = df.withColumn(packed_column, F.split(packed_column, _END))
    return split_df.withColumns(
        {name: decode_field(index) for index, name in enumerate(columns)}
    ).drop(packed_column)
