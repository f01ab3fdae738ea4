"""Execution context for a job run: input tables, stage outputs and settings."""

from __future__ import annotations

import dataclasses
import datetime
import functools
import json
import logging
import threading
from collections.abc import Callable, Collection, Hashable, Iterable, Sequence
from contextlib import AbstractContextManager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.session import small_tasks
from riskframe.sources import files
from riskframe.sources.airport_file import AIRPORT_FILE, read_airport_file
from riskframe.sources.buckets import get_bucket_spec
from riskframe.sources.parquet import (
    broadcast_if_small,
    read_validated,
    scratch_tables,
    write_table,
)
from riskframe.sources.schemas import RAW_TABLE_SCHEMAS, validate_schema

T = TypeVar("T")

log = logging.getLogger("riskframe")

_STAGE_INPUTS = (
    "flights",
    "weather_reports",
    "airports",
    "station_neighbors",
    "calendar_events",
)


class SettingError(ValueError):
    """Raised when a setting has an invalid value."""


@dataclasses.dataclass(frozen=True)
class Settings:
    """Job configuration parameters.

    Attributes:
        test_year: Flights of this year and later are held out; earlier ones are for training.
        lag_days: Number of days by which daily airport metrics are lagged before being joined to flights.
        excluded_date: A date whose flights get no lagged metrics, as those would come from the training years.
        forecast_cutoff: Forecasts are fitted on the days before this date.
        forecast_horizon: Number of days to forecast beyond each airport's history.
        forecast_min_points: Minimum number of daily rates required to forecast an airport.
        pagerank_iterations: Number of iterations used to compute the PageRank feature.
        keep_unranked_origins: Keep test flights whose origin has no PageRank because it is not in the training data.
        folds: Number of time-ordered cross-validation folds.
        fit_partitions: Maximum number of training data partitions, exceeded only if the partitions would be too
            large. Tree models sample per partition, so this value affects the fitted model.
    """

    test_year: int = 2021
    lag_days: int = 2
    excluded_date: datetime.date | None = datetime.date(2021, 1, 1)
    forecast_cutoff: datetime.date = datetime.date(2022, 1, 1)
    forecast_horizon: int = 200
    forecast_min_points: int = 2
    pagerank_iterations: int = 20
    keep_unranked_origins: bool = False
    folds: int = 5
    fit_partitions: int = 8

    def __post_init__(self) -> None:
        for field in dataclasses.fields(self):
            if type(field.default) is int and getattr(self, field.name) < 1:
                raise SettingError(f"{field.name} must be at least 1")


ALL_SETTINGS = tuple(field.name for field in dataclasses.fields(Settings))


class Run:
    """Reads raw tables from ``input_dir`` and writes stages and reports under ``output_dir``.

    Without ``output_dir``, the run uses a new directory in the cluster's shared storage and builds everything from
    scratch. Otherwise, it reuses stages completed there by earlier runs, except those named in ``rebuild``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        *,
        rebuild: Collection[str] = (),
        **settings: Any,
    ) -> None:
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self.settings = Settings(**settings)
        self.reused: set[str] = set()
        self._output_dir = output_dir and str(output_dir).rstrip("/")
        self._rebuild = rebuild
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def once(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return the result of ``compute``, memoized by ``key`` for this run. Concurrent callers share one call."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    @functools.cached_property
    def has_airport_file(self) -> bool:
        """Whether the airport lookup is provided in its published CSV format rather than as Parquet."""
        return files.exists(self.spark, f"{self.input_dir}/{AIRPORT_FILE}")

    def _is_csv(self, table: str) -> bool:
        return table == "airports" and self.has_airport_file

    def raw_path(self, table: str) -> str:
        """Return the path of a raw table, which may be a file or a directory."""
        return f"{self.input_dir}/{AIRPORT_FILE if self._is_csv(table) else table + '.parquet'}"

    def raw(self, table: str) -> DataFrame:
        """Read a raw table, raising an error if it is missing or lacks a column of its declared schema."""
        if self._is_csv(table):
            return read_airport_file(self.spark, self.raw_path(table))
        return self.once(
            ("raw", table),
            lambda: read_validated(
                self.spark, self.raw_path(table), RAW_TABLE_SCHEMAS[table]
            ),
        )

    def check_inputs(self, *tables: str) -> None:
        """Validate the input tables up front, failing fast if :meth:`raw` would fail later."""
        for table in tables:
            self.raw(table)

    def small_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that scales the task count with the size of the raw tables."""

        def get_input_bytes() -> int:
            existing_paths = (
                path
                for path in map(self.raw_path, _STAGE_INPUTS)
                if files.exists(self.spark, path)
            )
            return sum(
                files.get_size_in_bytes(self.spark, path) for path in existing_paths
            )

        return small_tasks(self.spark, self.once("input_bytes", get_input_bytes))

    @property
    def output_dir(self) -> str:
        """The run's output directory, resolved lazily because jobs that write nothing do not need one."""
        return self._output_dir or self.once(
            "output_dir", lambda: files.new_shared_path(self.spark, "run")
        )

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.output_dir}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        replace: bool = True,
    ) -> DataFrame:
        """Write a result that no downstream stage depends on, then read it back and return it."""
        return write_table(df, self.path(name), partition_by, replace)

    def report(self, name: str, metrics: Any) -> None:
        """Log a step's metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, default=str)
        log.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), metrics_json + "\n"
        )

    def reported(self, name: str) -> Any:
        """Load the metrics reported as ``name`` by this run or an earlier run with the same output directory."""
        return json.loads(
            files.read_text(self.spark, self.path(f"reports/{name}.json"))
        )

    def stage(
        self,
        name: str,
        schema: StructType,
        build: Callable[[], DataFrame],
        *,
        settings: Sequence[str] = ALL_SETTINGS,
        partition_by: Sequence[str] = (),
        replace: bool = True,
        audit: Callable[[DataFrame], Any] | None = None,
    ) -> DataFrame:
        """Return a materialized table for downstream steps, building it only if no complete one can be reused.

        A stage is complete once its marker is written, which happens after its data is written and ``audit``
        passes. The marker records the stage's size, a fingerprint of the raw tables and the ``settings`` that
        the stage depends on, so a partially written, corrupt or stale stage is rebuilt. The result of ``audit``
        is saved as a report. Concurrent requests for the same stage share one build, whose intermediate tables
        are deleted when it ends. A bucketing column is also written, but is dropped from the returned DataFrame.
        """
        path = self.path(name)

        def load_or_build() -> DataFrame:
            provenance = self.provenance(settings)
            if (
                name not in self._rebuild
                and files.read_provenance(self.spark, path) == provenance
            ):
                log.info("reusing %s", path)
                self.reused.add(name)
                return read_validated(self.spark, path, schema)
            if not replace and files.exists(self.spark, path):
                raise FileExistsError(f"{path} already exists and may not be replaced")
            with self.small_tasks(), scratch_tables(self.spark):
                stage_df = build()
                output_df = stage_df.selectExpr(
                    *schema.names, *get_bucket_spec(stage_df)
                )
                validate_schema(output_df.schema, schema, name)
                log.info("writing %s", path)
                written_df = write_table(
                    output_df, path, partition_by, replace, compact=True
                ).drop(*get_bucket_spec(stage_df))
                if audit:
                    self.report(name, audit(written_df))
            files.mark_complete(self.spark, path, provenance)
            return written_df

        return self.once(("stage", name), load_or_build)

    def lookup(self, name: str) -> DataFrame:
        """Return an already loaded stage for use in a join, with a broadcast hint if its files are small."""
        return broadcast_if_small(self._results["stage", name], self.path(name))

    def complete_stages(self) -> list[str]:
        """Return the names of the complete, up-to-date stages in the output directory."""
        markers = files.matching(self.spark, self.path(f"*/{files.COMPLETE_MARKER}"))
        stage_names = (marker.split("/")[-2] for marker in markers)
        provenance_by_stage = {
            name: files.read_provenance(self.spark, self.path(name))
            for name in stage_names
        }
        return [
            name
            for name, provenance in provenance_by_stage.items()
            if provenance and provenance == self.provenance(provenance["settings"])
        ]

    def chosen(self, settings: Iterable[str]) -> dict[str, str]:
        """Return the values of the given settings as strings, keyed by name."""
        return {setting: str(getattr(self.settings, setting)) for setting in settings}

    def provenance(self, settings: Iterable[str]) -> dict[str, Any]:
        """Return provenance metadata for an output: a fingerprint of the raw input files, and the given settings."""
        input_fingerprint = self.once(
            "inputs",
            lambda: files.fingerprint_files(
                self.spark, map(self.raw_path, _STAGE_INPUTS)
            ),
        )
        return {"inputs": input_fingerprint, "settings": self.chosen(settings)}
