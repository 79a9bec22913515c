"""Small helpers over the Hadoop file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``Path`` of ``path`` and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging table), recursively."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing file rather than a folder."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in the folder ``path``; none if it doesn't exist."""
    p, fs = hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
