"""Folders in whatever file system their path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    system, path = _located(spark, path)
    return system.exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, path = _located(spark, path)
    return system.exists(path) and system.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    system, path = _located(spark, path)
    system.mkdirs(path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Give a finished folder its final name; if another run was faster, its folder stays."""
    system, draft = _located(spark, draft)
    if not system.exists(final := _located(spark, path)[1]):
        system.rename(draft, final)
