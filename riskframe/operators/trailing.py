"""Sums and rates over trailing time windows.

A range window over raw rows would sort each key's rows in one task. Instead, rows are pre-aggregated to one row per
key and second, then partitioned into overlapping time blocks, so no window partition is larger than a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Block length as a multiple of the longest window. About one row in sixteen is replicated to a second block.
_WINDOWS_PER_BLOCK = 16


class TrailingWindow(NamedTuple):
    """A window from ``farthest`` to ``nearest`` seconds before a timestamp, both inclusive."""

    farthest: int
    nearest: int = 1


def _apply_windows_by_block(
    df: DataFrame, reach: int, columns: Mapping[str, Column]
) -> DataFrame:
    """Add window columns partitioned by ``_block``, overlapping blocks so each row can look back ``reach`` seconds."""
    current_block, last_block = (
        F.floor((F.col("second") + offset) / (reach * _WINDOWS_PER_BLOCK))
        for offset in (0, reach)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumns(dict(columns))
        .filter(F.col("_block") == current_block)
        .drop("_block")
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    windows: Mapping[str, TrailingWindow],
) -> DataFrame:
    """Add ``<window>_<count_col>``: each count column summed over each window before the row's ``second``, 0 if empty.

    A window's sum is the difference of two running totals, so its cost does not grow with the window length.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("second")

    def running_total(count_col: str, seconds_before: int) -> Column:
        cumulative_window = block_window.rangeBetween(
            Window.unboundedPreceding, -seconds_before
        )
        return F.zeroifnull(F.sum(count_col).over(cumulative_window))

    sums = {
        f"{name}_{count_col}": running_total(count_col, window.nearest)
        - running_total(count_col, window.farthest + 1)
        for name, window in windows.items()
        for count_col in count_cols
    }
    return _apply_windows_by_block(
        df, max(window.farthest for window in windows.values()), sums
    )


def with_trailing_max(
    df: DataFrame, keys: Sequence[str], value: Column, window: TrailingWindow, name: str
) -> DataFrame:
    """Add ``name``: the maximum ``value`` in the window before the row's ``second``, or null if the window is empty."""
    window_spec = (
        Window.partitionBy(*keys, "_block")
        .orderBy("second")
        .rangeBetween(-window.farthest, -window.nearest)
    )
    return _apply_windows_by_block(
        df, window.farthest, {name: F.max(value).over(window_spec)}
    )


def compute_trailing_rates(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    as_of_col: str,
    is_hit: Column,
    windows: Mapping[str, TrailingWindow],
) -> DataFrame:
    """Return trailing event counts and hit rates, one row per key and ``as_of_col`` timestamp in ``events``.

    For each window, ``<window>_events`` counts the events whose ``time_col`` falls in it, and ``<window>`` is the
    fraction of them where ``is_hit`` is true, or null if there are none. Events with a null time are not counted.
    """
    # Each event is counted at its event time and requests a result at its own as-of time.
    timeline = events.select(
        *keys,
        is_hit.alias("_hit"),
        F.posexplode(
            F.array(*map(F.unix_seconds, dict.fromkeys([time_col, as_of_col])))
        ).alias("_role", "second"),
    )
    is_event = F.col("_role") == 0
    is_query = F.col("_role") == int(as_of_col != time_col)
    counts_per_second = (
        timeline.filter(F.col("second").isNotNull())
        .groupBy(*keys, "second")
        .agg(
            F.count_if(is_event).alias("events"),
            F.count_if(is_event & F.col("_hit")).alias("hits"),
            F.bool_or(is_query).alias("asked"),
        )
    )
    return (
        with_trailing_sums(counts_per_second, keys, ["events", "hits"], windows)
        .filter("asked")
        .select(
            *keys,
            F.timestamp_seconds("second").alias(as_of_col),
            *(f"{name}_events" for name in windows),
            *(
                F.try_divide(f"{name}_hits", f"{name}_events").alias(name)
                for name in windows
            ),
        )
    )
