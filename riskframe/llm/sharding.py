"""Sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing its id with the record's key, and the record goes to the highest-scoring shard. Scores
are independent, so adding, removing or reweighting one shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import materialize_join_side, scratch_space
from riskframe.operators.ordering import with_sequence_index
from riskframe.sources.parquet import keep

_HASH_BITS = 52


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards`` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: str | Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for a key. Each shard's expected share of the keys is proportional to its weight.

    Keys are cast to string before hashing, so the integer type of an id does not matter. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: int, weight: float) -> Column:
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(key_string, F.lit(shard)), 64 - _HASH_BITS)
            + 0.5
        ) / 2.0**_HASH_BITS
        return F.struct(
            (F.log(uniform_hash) / weight).alias("bid"), F.lit(shard).alias("shard")
        )

    return F.array_max(
        F.array(*(score_shard(shard, weight) for shard, weight in weights.items()))
    )["shard"]


def assign_shards(
    records: DataFrame, key: str, weights: Mapping[int, float], ties: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, nesting its original columns in the ``record`` struct.

    Slots are consecutive from 0 within each shard and ordered by a hash of the key, which gives a deterministic
    pseudorandom order. Rows with the same key, including null, share a shard and get adjacent slots, ordered by the
    tie-breaker columns in ``ties``. Duplicate rows each get their own slot. No task has to hold an entire shard or all
    rows for a key. Empty input produces empty output.
    """
    sort_key = F.struct(
        F.xxhash64(F.col(key).cast("string")).alias("draw"),
        F.struct(key, *ties).alias("values"),
    )
    sharded = records.select(
        shard_for_key(key, weights).alias("shard"),
        sort_key.alias("order"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("record"),
    )
    with scratch_space(records.sparkSession) as materialize_result:
        indexed = with_sequence_index(
            keep(sharded, "placed"), ["shard", "order", "copy"], "index"
        ).frame
        shard_offsets = materialize_join_side(
            indexed.groupBy("shard").agg(F.min("index").alias("start")), "shard_starts"
        )
        slot = F.col("index") - F.col("start")
        return materialize_result(
            indexed.join(shard_offsets, "shard").select(
                "shard", slot.alias("slot"), "record"
            ),
            "shards",
        )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new directory in slot order, partitioned as ``shard=<n>/part=<k>``."""
    partitioned = sharded.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
