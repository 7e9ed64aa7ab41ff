"""Folder listing and marker file helpers for any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate in the JVM, because one Py4J call per path is slow for long-lived tables.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(joined_paths.split("\n"))


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as `file` or `hdfs`."""
    file_system, _ = _resolve_hadoop_path(spark, path)
    return file_system.getUri().getScheme()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


class FolderAllocator:
    """Allocates unique folder paths and deletes only the folders that it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def new(self, prefix: str) -> str:
        """Allocate a unique path that starts with `prefix`."""
        self._paths.append(f"{prefix}-{uuid.uuid4().hex}")
        return self._paths[-1]

    def remove_older_than(self, kept: str) -> None:
        """Delete the folders allocated before `kept`."""
        if kept in self._paths:
            self.remove_all_but(self._paths[self._paths.index(kept) :])

    def remove_all(self) -> None:
        """Delete all allocated folders."""
        self.remove_all_but(())

    def remove_all_but(self, kept: Collection[str]) -> None:
        """Delete all allocated folders except those in `kept`."""
        for path in [path for path in self._paths if path not in kept]:
            self._paths.remove(path)
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
