"""Folder listing through the Hadoop file system of the session (works for any cluster store)."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, key: str) -> list[str]:
    """Values of ``key=value`` sub-folders of ``path`` (empty when the folder is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = key + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return out


def int_partition_values(spark: SparkSession, path: str, key: str) -> list[int]:
    return sorted(int(v) for v in partition_values(spark, path, key))


def glob_parents(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the folders holding the files that match ``pattern`` (one listing call)."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return {status.getPath().getParent().getName() for status in (found or [])}


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def glob_parent_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders holding the files that match ``pattern`` (one listing call)."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return sorted({status.getPath().getParent().toString() for status in (found or [])})


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files that match ``pattern`` (one listing call)."""
    fs, p = _fs_path(spark, pattern)
    return sorted(status.getPath().toString() for status in (fs.globStatus(p) or []))


def move_in_order(spark: SparkSession, paths: list[str], folder: str) -> None:
    """Move files into a folder under new names so that each is newer than those before it.

    Moving touches no data on file systems that can rename. Stores that set the modification
    time themselves do so in the order of the moves.
    """
    fs, target = _fs_path(spark, folder)
    newest = max((status.getModificationTime() for status in fs.listStatus(target)), default=0)
    start = max(newest + 1, int(time.time() * 1000) - len(paths))
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for i, path in enumerate(paths):
        source = new_path(path)
        fs.setTimes(source, start + i, -1)
        if not fs.rename(source, new_path(target, f"segment-{i:06d}-{uuid.uuid4().hex}.parquet")):
            raise OSError(f"cannot move {path} to {folder}")
