"""Parquet tables that micro-batches upsert into."""

from __future__ import annotations

import bisect
import dataclasses
import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.selection import get_max_row_per_key
from riskframe.sources import files
from riskframe.sources.files import COMPLETE_MARKER
from riskframe.sources.local import create_local_df
from riskframe.sources.parquet import write_table
from riskframe.sources.schemas import INT, LONG, build_schema, get_column_types

# Each batch is partitioned into periods of this many days, with rows sorted by day.
DAYS_PER_PARTITION = 128

# Compact a partition's directories once this many of them hold the same number of batches.
FOLDERS_PER_MERGE = 8

# Maps each partition to its (directory, batch count) entries, oldest first.
Manifest = dict[str, list[tuple[str, int]]]

# Sentinel day number for null dates. It precedes every date with a four-digit year.
_NULL_DAY_NUMBER = -1_000_000


def to_day_number(date: Column) -> Column:
    """Convert a date to the day number used for pruning: days since the Unix epoch, or a sentinel for null."""
    return F.coalesce(F.unix_date(date), F.lit(_NULL_DAY_NUMBER))


def collect_day_numbers(batch: DataFrame, date: Column) -> set[int]:
    """Collect the distinct day numbers in a batch. The result is bounded at one value per calendar day."""
    return {day for (day,) in batch.select(to_day_number(date)).distinct().collect()}


def expand_days(days: Collection[int], reach: int) -> set[int]:
    """Expand the given day numbers by ``reach`` days in both directions."""
    return {day + offset for day in days for offset in range(-reach, reach + 1)}


@dataclasses.dataclass(frozen=True)
class StreamTable:
    """A keyed merge-on-read table in which each micro-batch writes its inserts and updates to a new directory.

    A key's current row is the one from the latest batch. A batch becomes visible when its commit marker is written,
    and replaying it after a restart is a no-op. The marker holds the table's manifest, so readers never list old
    directories. Compaction is tiered, merging eight directories at a time: a partition written by n batches has at
    most seven per octal digit of n, and a row is rewritten once per tier. Committed data is never overwritten or deleted,
    so failures and compaction cannot affect earlier batches or their readers. Every batch must upsert, even if empty.

    Attributes:
        spark: The session used to read the table.
        path: The table's root directory.
        schema: The row schema.
        key: The primary key columns.
        date: An SQL expression for a row's date, which must be constant per key. Used to prune partitions and row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    date: str = "date(NULL)"

    def versions(
        self, before: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows and any superseded versions not yet compacted, each with its ``batch``.

        Optionally read the snapshot from ``before`` a given batch, and filter to the given ``days``.
        """
        manifest = self._contents(self._batches() if before is None else before)
        partitions = set(manifest)
        if days is not None:
            partitions &= {f"period={day // DAYS_PER_PARTITION}" for day in days}
        df = self._read(
            [
                f"{directory}/{partition}"
                for partition in partitions
                for directory, _ in manifest[partition]
            ]
        )
        if partitions and days is not None:
            df = df.filter(f"_day IN ({', '.join(map(str, sorted(days)))})")
        return df.drop("_day")

    def read(
        self, before: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row for each key. Takes the same options as :meth:`versions`."""
        return get_max_row_per_key(
            self.versions(before, days), self.key, ["batch"]
        ).drop("batch")

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must be unique by key, and return the rows stored for this batch."""
        batch_dir = f"batch={batch_id}"
        if self._marker(batch_id) is None:
            manifest = self._contents(batch_id)
            versioned_df = df.selectExpr(*self.schema.names, f"{batch_id}L AS batch")
            self._write(
                versioned_df.withColumn("_day", to_day_number(F.expr(self.date))),
                batch_dir,
            )
            for partition in self._periods_in(batch_dir):
                manifest.setdefault(partition, []).append((batch_dir, 1))
            manifest_json = json.dumps(self._merged(manifest, f"merge={batch_id}"))
            files.write_text(
                self.spark, f"{self.path}/{batch_dir}/{COMPLETE_MARKER}", manifest_json
            )
        return self._read(
            [f"{batch_dir}/{partition}" for partition in self._periods_in(batch_dir)]
        ).drop("_day", "batch")

    def insert_new(
        self, df: DataFrame, batch_id: int, days: Collection[int]
    ) -> DataFrame:
        """Insert and return the rows whose key is not yet in the table. ``days`` must cover every row in ``df``."""
        return self.upsert(
            df.join(self.versions(batch_id, days), list(self.key), "left_anti"),
            batch_id,
        )

    def keep_greatest(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        batch_id: int,
        days: Collection[int],
    ) -> DataFrame:
        """Upsert each key's max row by ``order_by`` if it is new or outranks the stored row. Return the upserted rows."""
        candidates_df = self.versions(batch_id, days).unionByName(
            df.selectExpr(*self.schema.names, "NULL AS batch")
        )
        max_rows_df = get_max_row_per_key(candidates_df, self.key, [*order_by, "batch"])
        return self.upsert(max_rows_df.filter("batch IS NULL"), batch_id)

    def _merged(self, manifest: Manifest, target_dir: str) -> Manifest:
        """Compact the eligible directories into ``target_dir`` and return the updated manifest."""
        updates, paths_to_compact = {}, []
        for partition, entries in manifest.items():
            num_retained, num_batches = len(entries) - 1, entries[-1][1]
            while (
                num_retained >= FOLDERS_PER_MERGE - 1
                and entries[num_retained - FOLDERS_PER_MERGE + 1][1] == num_batches
            ):
                num_retained, num_batches = (
                    num_retained - FOLDERS_PER_MERGE + 1,
                    num_batches * FOLDERS_PER_MERGE,
                )
            if num_retained < len(entries) - 1:
                paths_to_compact += [
                    f"{directory}/{partition}"
                    for directory, _ in entries[num_retained:]
                ]
                updates[partition] = [
                    *entries[:num_retained],
                    (target_dir, num_batches),
                ]
        if paths_to_compact:
            self._write(
                get_max_row_per_key(self._read(paths_to_compact), self.key, ["batch"]),
                target_dir,
            )
        return manifest | updates

    def _write(self, df: DataFrame, directory: str) -> None:
        with_period_df = df.selectExpr(
            "*", f"int(floor(_day / {DAYS_PER_PARTITION})) AS period"
        )
        write_table(
            with_period_df.sortWithinPartitions("period", "_day"),
            f"{self.path}/{directory}",
            ["period"],
        )

    def _read(self, directories: Sequence[str]) -> DataFrame:
        storage_schema = build_schema(
            **get_column_types(self.schema), batch=LONG, _day=INT
        )
        if not directories:
            return create_local_df(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )

    def _periods_in(self, directory: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in files.matching(self.spark, f"{self.path}/{directory}/period=*")
        ]

    def _marker(self, batch_id: int) -> Manifest | None:
        return files.read_json(
            self.spark, f"{self.path}/batch={batch_id}/{COMPLETE_MARKER}"
        )

    def _contents(self, before: int) -> Manifest:
        manifest = self._marker(before - 1) if before else {}
        if manifest is None:
            raise FileNotFoundError(
                f"{self.path} lacks batch {before - 1}; it does not belong to this checkpoint"
            )
        return manifest

    def _batches(self) -> int:
        """Count the committed batches using binary search."""
        upper_bound = 1
        while self._marker(upper_bound) is not None:
            upper_bound *= 2
        return bisect.bisect(
            range(upper_bound),
            False,
            upper_bound // 2,
            key=lambda batch_id: self._marker(batch_id) is None,
        )
