"""Shared streaming job logic: ingesting raw files from an input directory, and backfilling from stored tables."""

from __future__ import annotations

import abc
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.plans.run import Run, log
from riskframe.sources import files
from riskframe.sources.schemas import RAW_TABLE_SCHEMAS
from riskframe.streaming.table import StreamTable

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3


class StreamJob(abc.ABC):
    """Base streaming job. Its tables and checkpoint are stored in the run's output directory and must stay in sync.

    Attributes:
        name: The job's subdirectory in the output directory.
        reads: The raw tables to stream, mapped to their required columns.
        output_mode: The output mode used to pass rows from :meth:`source` to :meth:`process`.
    """

    name: ClassVar[str]
    reads: ClassVar[Mapping[str, Sequence[str]]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, run: Run) -> None:
        self.run = run

    @abc.abstractmethod
    def source(self, **streams: DataFrame) -> DataFrame:
        """Build the stream to process from the raw streams named in :attr:`reads`."""

    @abc.abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest committed batch."""

    def table(
        self, name: str, schema: StructType, key: Sequence[str], **table_options: str
    ) -> StreamTable:
        """Return the named table in the job's directory."""
        return StreamTable(
            self.run.spark,
            self.run.path(f"{self.name}/{name}"),
            schema,
            key,
            **table_options,
        )

    def start(
        self, inbox: str, batch_bytes: int = MAX_BATCH_BYTES, **trigger: Any
    ) -> StreamingQuery:
        """Start a query over the unprocessed files at ``inbox/<table>.parquet``, a directory or a single file.

        Stops once all available data is processed, unless given another trigger such as ``processingTime="5 minutes"``.
        """
        # By default Spark skips files that are a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}
        streams = {}
        for table, columns in self.reads.items():
            reader = self.run.spark.readStream.schema(RAW_TABLE_SCHEMAS[table]).options(
                **options
            )
            path = f"{inbox}/{table}.parquet"
            # Spark can stream a single file only if its path is a glob pattern.
            pattern = (
                f"{inbox}/{table}[.]parquet"
                if files.is_file(self.run.spark, path)
                else path
            )
            streams[table] = reader.parquet(pattern).selectExpr(*columns)
        writer = (
            self.source(**streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._logged_process)
        )
        writer = writer.option(
            "checkpointLocation", self.run.path(f"{self.name}/checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _logged_process(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        log.info("%s: stored batch %d", self.name, batch_id)


def replay(job: StreamJob, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Backfill a job by streaming the run's raw tables in place, and return its result.

    Each micro-batch reads whole files totalling about ``batch_bytes``. A rerun processes only new files.
    """
    job.run.check_inputs(*job.reads)
    job.start(job.run.input_dir, batch_bytes).awaitTermination()
    return job.result()
