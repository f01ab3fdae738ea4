"""Numeric parsing for dirty strings, and null-safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"


def parse_int(text: Column) -> Column:
    """Parse an int with an optional sign and surrounding spaces; return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double; return null on invalid input.

    A plain cast would accept ``NaN``, ``1e5`` and ``5d``, which in a weather report are flags or noise.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(value.cast("double"), F.lit(None))


def toward_zero(value: Column) -> Column:
    """Truncate a double toward zero. Unlike a cast to an integer type, this cannot overflow."""
    return F.when(is_finite(value), value - value % 1).otherwise(value)
