"""Listing and removing folders through Spark's own file systems, so that any store it can write works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``, sorted; none if it doesn't exist."""
    store, path = _located(spark, folder)
    if not store.exists(path):
        return []
    return sorted(f.getPath().getName() for f in store.listStatus(path) if f.isDirectory())


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The number of files in a folder and all folders in it, and their bytes."""
    store, path = _located(spark, folder)
    summary = store.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder and all in it. Callers pass only folders that they made themselves."""
    store, path = _located(spark, folder)
    store.delete(path, True)
