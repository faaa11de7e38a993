"""File-system checks through Spark's Hadoop configuration (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write has finished, in order; none if it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(marker))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all it holds; nothing happens if it does not exist.  Only for folders that the caller made."""
    hadoop_path, fs = _filesystem(spark, path)
    fs.delete(hadoop_path, True)
