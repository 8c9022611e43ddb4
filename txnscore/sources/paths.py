"""Existence, listing and identity of paths in any store that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _at(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _at(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    store, where = _at(spark, path)
    return [s.getPath().getName() for s in store.listStatus(where)] if is_folder(spark, path) else []


def identity(spark: SparkSession, path: str) -> str:
    """Total size and newest modification time of a file or of all files in a folder."""
    store, where = _at(spark, path)
    if not store.exists(where):
        return "absent"
    status = store.getFileStatus(where)
    parts = store.listStatus(where) if status.isDirectory() else [status]
    return f"{sum(s.getLen() for s in parts)}:{max((s.getModificationTime() for s in parts), default=0)}"
