"""Stored tables: atomic replacement, create-only writes and folder listing.

A replaceable table is a folder of snapshots. Every write goes to a new
snapshot folder; Spark's job commit writes ``_SUCCESS`` into it only after all
files are in place, and readers take the newest snapshot that has it. A
failed or interrupted write therefore never hides the previous version, and a
successful one replaces it as a whole. Old snapshots are left for retention
jobs; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def input_id(spark: SparkSession, path: str) -> str:
    """A name for an input, by its path, under which a job can keep its state.

    What lies there may grow or be replaced, so the state has to tell by itself
    whether it still fits.
    """
    fs, jpath = _fs(spark, path)
    return hashlib.sha256(str(fs.getFileStatus(jpath).getPath()).encode()).hexdigest()[:16]


def files_under(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of every data file under a file, folder or glob; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_under(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a glob whose writes were completed, ascending."""
    fs, jpath = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(jpath) or [])


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``; fail, writing nothing, if it exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Atomically replace the table stored at ``root`` with ``df``; returns the snapshot path."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return write_new(df, f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}", partition_by)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Newest committed snapshot under ``root``, or None when there is none."""
    for name in reversed(list_children(spark, root)):
        if name.startswith(SNAPSHOT_PREFIX):
            path = f"{root.rstrip('/')}/{name}"
            if is_committed(spark, path):
                return path
    return None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a replaceable table."""
    path = current_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def made_once(spark: SparkSession, root: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``root``; made and stored first unless an earlier run has completed it."""
    if current_snapshot(spark, root) is None:
        replace_table(make(), root)
    return read_table(spark, root)


def create_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the first version of the table at ``root``; refuses a table that exists.

    If the write fails, there is still no table.
    """
    spark = df.sparkSession
    if current_snapshot(spark, root) is not None:
        raise FileExistsError(f"there is a table at {root}")
    replace_table(df, root, partition_by)
    return spark.read.schema(df.schema).parquet(current_snapshot(spark, root)).select(*df.columns)
