"""Reduce shuffle size by omitting values derivable from other columns in the row. All other values are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_derivable_columns(
    df: DataFrame, derivations: Mapping[str, Column]
) -> DataFrame:
    """Encode each named column as null where it equals its expression, and as a single-element array otherwise.

    Each expression must match its column's type and must not reference any of the encoded columns.
    """
    encoded = {
        name: F.when(~F.col(name).eqNullSafe(expr), F.array(name))
        for name, expr in derivations.items()
    }
    return df.withColumns(encoded)


def decode_derivable_columns(
    df: DataFrame, derivations: Mapping[str, Column]
) -> DataFrame:
    """Restore the columns encoded by :func:`encode_derivable_columns`."""
    decoded = {
        name: F.when(F.isnull(name), expr).otherwise(F.col(name)[0])
        for name, expr in derivations.items()
    }
    return df.withColumns(decoded)
