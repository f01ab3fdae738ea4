"""Partition rows into date blocks so that per-key windows and date joins can share one shuffle."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.buckets import BUCKETS

DATE_BLOCK = "date_block"

PERIOD_DAYS = 32
ROWS_PER_BLOCK = 150_000

# Blocks are hashed into buckets, so fewer buckets would cause many collisions.
_BUCKETS_PER_BLOCK = 2
_BUSY_DAY_PERCENTILE = 0.9


def _period(day: Column, days: int) -> Column:
    # Rows with a null date get their own period, which sorts before all others.
    return F.coalesce(F.floor(day / days), F.lit(-(1 << 31)))


class DateBlocks(NamedTuple):
    """Periods of the ``date`` column, each hash-partitioned into ``lots`` blocks. Block IDs increase with the period.

    Attributes:
        days: The period length in days.
        crowded: Optional (period, block count) pairs. If given, only these are split, each into at most ``lots``.
        buckets: The recommended number of storage buckets, or 0 for no bucketing.
    """

    date: str
    lots: int
    days: int = PERIOD_DAYS
    crowded: Sequence[Sequence[int]] = ()
    buckets: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> DateBlocks:
        """Read a DataFrame's block layout from its column metadata, which survives a Parquet round trip."""
        return cls(*json.loads(df.schema[DATE_BLOCK].metadata["blocks"]))

    def _lots_of(self, period: Column) -> Column:
        if not self.crowded:
            return F.lit(self.lots)
        map_entries = ", ".join(
            f"{period_id}L, {num_blocks}" for period_id, num_blocks in self.crowded
        )
        return F.coalesce(
            F.try_element_at(F.expr(f"map({map_entries})"), period), F.lit(1)
        )

    def _of_period(self, period: Column) -> Column:
        first_block = period * self.lots
        return F.sequence(first_block, first_block + (self._lots_of(period) - 1))

    def assign(self, df: DataFrame, key: Column) -> DataFrame:
        """Add :data:`DATE_BLOCK`. Rows with the same period and ``key`` share a block."""
        period = _period(F.unix_date(self.date), self.days)
        block = period * self.lots + F.pmod(F.xxhash64(key), self._lots_of(period))
        return df.select(
            "*",
            block.alias(
                DATE_BLOCK, metadata={"blocks": json.dumps(self), BUCKETS: self.buckets}
            ),
        )

    def of_date(self) -> Column:
        """Return an array of all block IDs that may contain the row's date."""
        return self._of_period(_period(F.unix_date(self.date), self.days))

    def spread(self, df: DataFrame, start_day: Column, end_day: Column) -> DataFrame:
        """Replicate each row to every :data:`DATE_BLOCK` covering the epoch days ``start_day`` to ``end_day``."""
        periods = F.sequence(_period(start_day, self.days), _period(end_day, self.days))
        exploded_df = df.withColumn("_period", F.explode(periods))
        return exploded_df.withColumn(
            DATE_BLOCK, F.explode(self._of_period(F.col("_period")))
        ).drop("_period")


def date_blocks(df: DataFrame, date: str) -> DateBlocks:
    """Choose a block layout with up to roughly :data:`ROWS_PER_BLOCK` rows per block.

    A join replicates lookup rows to every block of their period. Larger inputs therefore get shorter periods first,
    and only periods that are still oversized are split into multiple blocks.
    """
    daily_counts = df.groupBy(date).count()
    row_count, busy_day_rows = daily_counts.agg(
        F.sum("count"), F.percentile_approx("count", _BUSY_DAY_PERCENTILE)
    ).first()
    if (row_count or 0) <= ROWS_PER_BLOCK:
        return DateBlocks(date, 1)
    days = min(max(ROWS_PER_BLOCK // busy_day_rows, 1), PERIOD_DAYS)
    num_blocks = F.round(F.sum("count") / ROWS_PER_BLOCK).cast("int").alias("lots")
    oversized = sorted(
        daily_counts.groupBy(_period(F.unix_date(date), days))
        .agg(num_blocks)
        .filter("lots > 1")
        .collect()
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = parallelism * math.ceil(
        _BUCKETS_PER_BLOCK * row_count / ROWS_PER_BLOCK / parallelism
    )
    return DateBlocks(
        date,
        max((period.lots for period in oversized), default=1),
        days,
        oversized,
        num_buckets,
    )
