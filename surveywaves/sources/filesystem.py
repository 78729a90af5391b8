"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any file system Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def resolve_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path as readers and writers do. The catalog would resolve it against the warehouse directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of directories that match a glob pattern and contain a `_SUCCESS` marker."""
    file_system, marker_glob = _get_filesystem_and_path(spark, f"{pattern}/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or ()
    ]


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files and directories that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]
