"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def publish_file(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename ``source`` to ``destination``, overwriting it. Both must be on the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, destination)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(
        _resolve_hadoop_path(spark, source)[1], hadoop_path, rename_options
    )


def get_uri_encoded_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URI-encoded form of ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by ``remove()`` or on application exit."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "pricewright"
    ) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
