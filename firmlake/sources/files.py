"""File and folder utilities for any file system that Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path_str: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path_str)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob, or an empty list if it does not exist."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, str(folder))
    return file_system.getContentSummary(path).getLength()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for code that does not share Spark's file system defaults."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise FileExistsError(f"Cannot create {folder} anew")
    file_system.deleteOnExit(path)
