"""Shared storage: scratch tables that truncate lineage, and published tables that are replaced atomically.

A published table is a directory of numbered *versions*. Each write creates a new version, and readers use the latest
one that Spark has marked complete. An interrupted job therefore never corrupts data, and nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
import uuid
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stormwarden.parallel import run_concurrently_by_key

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}(?:-(.+))?")

_SCRATCH_DIR_NAME = f"scratch-{uuid.uuid4().hex}"

# Minimum materialized table size at which cleaning up upstream shuffle files is worth a driver GC pause.
RELEASE_BYTES = 8 << 20
_CLEANUP_WAIT_SECONDS = 0.25


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each file's ``path``, ``length`` and ``modificationTime`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def compute_path_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Compute a metadata hash that changes when a file at or under the path is added, replaced or removed."""
    return (
        list_files(spark, path)
        .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
        .first()[0]
    )


def _move_path(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def hash_values(*values: Any) -> str:
    """Return a short hash of the values for use as a directory name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def get_shared_dir(spark: SparkSession) -> str:
    """This library's part of ``spark.checkpoint.dir``, the folder that every executor can reach.

    Only a local session may leave the setting out; it then works below ``spark.local.dir``. No setting is changed.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return f"{root.rstrip('/')}/stormwarden"
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    local_dirs = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    return f"{local_dirs.split(',')[0].rstrip('/')}/stormwarden-{sc.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's shared scratch directory, which is deleted on exit."""
    root = f"{get_shared_dir(spark)}/{_SCRATCH_DIR_NAME}"
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{root}/{uuid.uuid4().hex}"


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger driver garbage collection so that Spark deletes unreferenced shuffle files.

    Spark detects them only after a driver GC, which it triggers on its own just every 30 minutes. The latest
    query's shuffles need a second GC shortly after the first.
    """
    spark._jvm.System.gc()
    time.sleep(_CLEANUP_WAIT_SECONDS)
    spark._jvm.System.gc()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back, truncating its lineage.

    The table survives executor loss, and downstream steps read only the columns they need.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if fs.getContentSummary(hadoop_path).getLength() >= RELEASE_BYTES:
        cleanup_shuffle_files(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_scratch_tables(*tables: DataFrame, keep: Sequence[DataFrame] = ()) -> None:
    """Delete tables created by :func:`materialize` that are no longer needed.

    Only tables in this application's scratch directory are deleted. Tables read by the DataFrames in ``keep``
    are preserved.
    """
    protected_files = {file for df in keep for file in df.inputFiles()}
    for table in tables:
        scratch_dir = f"{get_shared_dir(table.sparkSession)}/{_SCRATCH_DIR_NAME}"
        matches = (
            re.search(rf"/{_SCRATCH_DIR_NAME}/([0-9a-f]{{32}})/", file)
            for file in {*table.inputFiles()} - protected_files
        )
        for name in {match[1] for match in matches if match}:
            fs, hadoop_path = _resolve_hadoop_path(
                table.sparkSession, f"{scratch_dir}/{name}"
            )
            fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class TableVersion:
    """A single version of a published table, with an optional writer-defined tag."""

    path: str
    number: int
    tag: str = ""

    def mark_complete(self, spark: SparkSession) -> None:
        """Create the success marker that makes this version visible, unless Spark's committer already has."""
        fs, marker_path = _resolve_hadoop_path(spark, f"{self.path}/{_SUCCESS_MARKER}")
        fs.createNewFile(marker_path)


def iter_versions(
    spark: SparkSession, folder: str, tags: Container[str] | None = None
) -> Iterator[TableVersion]:
    """Yield the committed versions in a directory, newest first, optionally filtered by tag."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    for name in sorted(
        (status.getPath().getName() for status in fs.listStatus(hadoop_path)),
        reverse=True,
    ):
        match = _VERSION_NAME_PATTERN.fullmatch(name)
        if (
            match
            and (tags is None or match[2] in tags)
            and fs.exists(hadoop_path.suffix(f"/{name}/{_SUCCESS_MARKER}"))
        ):
            yield TableVersion(f"{folder}/{name}", int(match[1]), match[2] or "")


def get_latest_version(spark: SparkSession, folder: str) -> TableVersion | None:
    """Return the latest committed version, if any."""
    return next(iter_versions(spark, folder), None)


def allocate_next_version(
    spark: SparkSession, folder: str, tag: str = ""
) -> TableVersion:
    """Return the next version to write. A random path component avoids collisions with interrupted writes."""
    latest_version = get_latest_version(spark, folder)
    number = latest_version.number + 1 if latest_version else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")
    return TableVersion(f"{folder}/{name}", number, tag)


@dataclass(frozen=True)
class OutputTables:
    """A job's named Parquet output tables, stored under one directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, job: str, data_dir: str, output_dir: str | None
    ) -> OutputTables:
        """Use ``output_dir``, defaulting to a shared storage directory specific to the job and input path."""
        return cls(
            spark,
            str(
                output_dir
                or f"{get_shared_dir(spark)}/{job}/{hash_values(str(data_dir))}"
            ),
        )

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.folder}/{name}"

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the DataFrame as a new version of the named table and read it back."""
        version = allocate_next_version(self.spark, self.path(name))
        df.write.parquet(version.path, partitionBy=list(partition_by) or None)
        version.mark_complete(self.spark)
        log.info("published %s", version.path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(version.path)
            .selectExpr(*df.columns)
        )

    def publish_in_place(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`publish`, but keep only the current files in the table directory, for external readers.

        The data is written to a staging directory and moved into place. Previous data is archived in ``_earlier``.
        """
        archive_version = allocate_next_version(
            self.spark, self.path(f"_earlier/{name}")
        )
        staged_version = TableVersion(
            self.path(f"_incoming/{name}-{uuid.uuid4().hex}"), archive_version.number
        )
        df.write.parquet(staged_version.path, partitionBy=list(partition_by) or None)
        staged_version.mark_complete(self.spark)
        if is_directory(self.spark, self.path(name)):
            _move_path(self.spark, self.path(name), archive_version.path)
        _move_path(self.spark, staged_version.path, self.path(name))
        log.info("published %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .selectExpr(*df.columns)
        )

    def publish_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, computing and publishing it only if no committed version exists."""
        return (
            self.read(name)
            if get_latest_version(self.spark, self.path(name))
            else self.publish(name, compute())
        )

    def publish_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        return run_concurrently_by_key(
            self.spark, dfs, lambda name: self.publish(name, dfs[name])
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        fs, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path(name)}/{_SUCCESS_MARKER}"
        )
        version = get_latest_version(self.spark, self.path(name))
        if version is None and not fs.exists(marker_path):
            raise FileNotFoundError(f"no complete table '{name}' in {self.folder}")
        return self.spark.read.parquet(version.path if version else self.path(name))
