"""Left joins from a large table to lookup tables with unique keys."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import DAY
from riskframe.operators.blocks import DATE_BLOCK, DateBlocks


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    row_key: str,
    blocks: DateBlocks | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``; ``on`` maps columns of ``df`` to the lookup's join keys.

    Rows with a null join key never match, but a shuffle would send them all to the same task, so they
    are salted by ``row_key``. Other hot keys are split by adaptive query execution.

    If ``df`` is partitioned into ``blocks`` on a date join key, each lookup row is replicated to its date's blocks.
    This avoids reshuffling ``df`` within a stage.
    """
    lookup_df = lookup_df.withColumnsRenamed(
        {right_key: left_key for left_key, right_key in on.items()}
    )
    if blocks:
        replicated_df = lookup_df.withColumn("_salt", F.explode(blocks.of_date())).hint(
            "shuffle_hash"
        )
        return (
            df.withColumn("_salt", F.col(DATE_BLOCK))
            .join(replicated_df, [*on, "_salt"], "left")
            .drop("_salt")
        )
    has_null_key = functools.reduce(operator.or_, (F.col(name).isNull() for name in on))
    salted_df = df.withColumn(
        "_salt", F.when(has_null_key, F.hash(row_key)).otherwise(0)
    )
    # The lookup's salt is also 0, but it cannot be a literal or the optimizer would remove it from the join key.
    lookup_df = lookup_df.withColumn("_salt", has_null_key.cast("int"))
    return salted_df.join(lookup_df, [*on, "_salt"], "left").drop("_salt")


def latest_as_of(
    history: DataFrame,
    queries: DataFrame,
    key: str,
    time_col: str,
    block: int = 32 * DAY,
) -> DataFrame:
    """Return the latest history row at or before each distinct ``key`` and ``time_col`` pair in ``queries``.

    The match is returned in the ``latest`` struct, which is null if there is none. History must be unique by key and
    time. Queries are deduplicated and unioned with the history, then partitioned into blocks of ``block`` seconds.
    Each block is seeded with the last history row before it, so no window partition holds an entire key.
    """
    value_cols = (name for name in history.columns if name not in (key, time_col))
    records = history.select(
        key, time_col, F.struct(time_col, *value_cols).alias("latest")
    )
    distinct_queries = (
        queries.select(key, time_col)
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    timeline = records.unionByName(distinct_queries, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "_block", F.floor(F.col(time_col).cast("long") / block)
    )

    prior_blocks_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_block = timeline.groupBy(key, "_block").agg(
        F.max("latest").alias("latest")
    )
    seed_rows = latest_per_block.withColumn(
        "latest", F.max("latest").over(prior_blocks_window)
    )

    # Nulls sort first, so a seed row precedes its block and a history row precedes a query with the same timestamp.
    fill_window = (
        Window.partitionBy(key, "_block")
        .orderBy(time_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("latest", F.last("latest", ignorenulls=True).over(fill_window))
        .filter("_asked")
        .drop("_asked", "_block")
    )
