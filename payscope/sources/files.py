"""Looking at files through the file system that a path names, local or shared, as Spark's readers do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _open(spark, path)
    return system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    system, target = _open(spark, path)
    return system.exists(target) and system.getFileStatus(target).isFile()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in ``folder``; none when it is missing."""
    system, target = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(target)) if system.exists(target) else []


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, which every file system does in one step; an existing file is an error."""
    system, target = _open(spark, path)
    system.create(target, False).close()
