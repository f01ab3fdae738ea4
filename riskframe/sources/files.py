"""File utilities for any Hadoop-compatible file system, and the cluster's shared working directory."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Written after all other files in a directory. Parquet readers skip names that start with an underscore.
COMPLETE_MARKER = "_COMPLETE"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash the path, length and modification time of every data file at or under ``paths``, skipping missing paths."""
    if not (existing_paths := [path for path in paths if exists(spark, path)]):
        return None
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(existing_paths)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()[0][0]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this run allocated with :func:`new_shared_path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if it is missing or invalid, e.g. after an interrupted write."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def mark_complete(spark: SparkSession, folder: str, provenance: Any) -> None:
    """Write a completion marker with the directory's size and its JSON-serializable provenance."""
    marker = {"bytes": get_size_in_bytes(spark, folder), "provenance": provenance}
    write_text(spark, f"{folder}/{COMPLETE_MARKER}", json.dumps(marker))


def read_provenance(spark: SparkSession, folder: str) -> Any:
    """Return a directory's provenance, or None if it is not marked complete, is empty or has changed size."""
    marker_path = f"{folder}/{COMPLETE_MARKER}"
    if not (marker := read_json(spark, marker_path)):
        return None
    data_size = get_size_in_bytes(spark, folder) - get_size_in_bytes(spark, marker_path)
    return marker["provenance"] if 0 < data_size == marker["bytes"] else None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, which the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster does not, because other
    machines could not read it and it would vanish with its own. Either way, checkpoints work afterwards.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="riskframe-"))
    return (shared_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/riskframe/{label}-{uuid.uuid4().hex}"
