"""Order-dependent operators that never sort a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.operators.selection import get_max_row_per_key
from riskframe.sources.buckets import get_bucket_spec
from riskframe.sources.parquet import keep

# A key is hot when it has more than this fraction of the rows, or more rows than one task should sort.
HOT_KEY_SHARE = 0.1
HOT_KEY_ROWS = 2_000_000

_BLOCK_BITS = 10


class IndexedFrame(NamedTuple):
    """A DataFrame with a sequential index, and its row count."""

    frame: DataFrame
    rows: int


def with_sequence_index(
    df: DataFrame, order_by: Sequence[str], name: str = "row_index"
) -> IndexedFrame:
    """Add a consecutive, 1-based row index in ascending ``order_by`` order, which must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized; each partition's offset is then
    derived from the partition sizes. Materializing pins the partition boundaries, which Spark picks by sampling.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = keep(df.orderBy(*order_by).withColumns(position_cols), "ordered")
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_position")).collect()
    )

    offsets, row_count = {}, 0
    for partition_id, size, first_position in sorted(partition_stats):
        offsets[partition_id] = row_count + 1 - first_position
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    index = F.expr(f"_position + array({offsets_sql})[_slice]")
    return IndexedFrame(
        sorted_df.withColumn(name, index).drop(*position_cols), row_count
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any value of ``key``, including null, has too many rows for one window partition."""
    max_count, total_count = (
        df.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_count is not None and max_count > min(
        HOT_KEY_ROWS, HOT_KEY_SHARE * total_count
    )


def _lag_within_key(key: str, columns: Sequence[str], window: WindowSpec) -> Column:
    # Lag each column separately: a lagged struct would be built before the shuffle, shuffling its columns twice.
    lagged = F.struct(*(F.lag(name).over(window).alias(name) for name in columns))
    return F.when(F.lag(key).over(window) == F.col(key), lagged)


def _previous_by_block(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str], block: str
) -> DataFrame:
    keyed_df = df.filter(F.col(key).isNotNull()).select(
        *dict.fromkeys([key, block, *order_by, *columns])
    )
    next_block = F.lead(block).over(Window.partitionBy(key).orderBy(block))
    seed_rows = (
        get_max_row_per_key(keyed_df, [block, key], order_by)
        .withColumn(block, next_block)
        .filter(F.col(block).isNotNull())
    )
    source_df = df.withColumn("_own", F.lit(True))
    if buckets := get_bucket_spec(df).get(block):
        # Spark skips the second shuffle if the input was read from these buckets, so only the seed rows are shuffled.
        union_df = source_df.unionByName(
            seed_rows.repartition(buckets, block), allowMissingColumns=True
        ).repartition(buckets, block)
    else:
        union_df = source_df.unionByName(
            seed_rows, allowMissingColumns=True
        ).repartition(block)
    previous = _lag_within_key(
        key, columns, Window.partitionBy(block, key).orderBy(*order_by)
    )
    return union_df.withColumn("previous", previous).filter("_own").drop("_own")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    hot: bool | None = None,
    block: str | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same key.

    It is null for a key's first row and for null keys. ``order_by`` sorts ascending, nulls first, and must have
    no ties within a key.

    If no key is ``hot``, this uses a single window. Otherwise rows are indexed and split into blocks of 1,024
    regardless of key, and each block is seeded with the previous block's last row. ``hot`` is computed from ``df``
    by default; pass it in if it can be computed from a cheaper table.

    ``block`` may name a non-null column that is non-decreasing within each key. Without a hot key, rows are then
    partitioned by it, and each block is seeded with the last preceding row of each key. This reads ``df`` twice.
    """
    if not (has_hot_key(df, key) if hot is None else hot):
        if block:
            return _previous_by_block(df, key, order_by, columns, block)
        return df.withColumn(
            "previous",
            _lag_within_key(key, columns, Window.partitionBy(key).orderBy(*order_by)),
        )

    indexed_df = with_sequence_index(df, [key, *order_by], "_index").frame
    current_block, next_row_block = (
        F.shiftright(F.col("_index") + offset, _BLOCK_BITS) for offset in (0, 1)
    )
    block_window = Window.partitionBy("_block").orderBy("_index")
    return (
        indexed_df.withColumn(
            "_block", F.explode(F.sequence(current_block, next_row_block))
        )
        .withColumn("previous", _lag_within_key(key, columns, block_window))
        .filter(F.col("_block") == current_block)
        .drop("_index", "_block")
    )
