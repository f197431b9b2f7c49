"""Utilities for small files on any Hadoop-compatible file system configured in Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a UTF-8 file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 file atomically."""
    with appearing_whole(spark, location) as temp_path:
        file_system, path = resolve_hadoop_path(spark, temp_path)
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@contextmanager
def appearing_whole(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden temporary path for an atomic write, then rename it to ``location``.

    Raises ``FileExistsError`` if ``location`` already exists or the rename fails.
    """
    temp_path = posixpath.join(
        posixpath.dirname(location), f"_unfinished-{uuid.uuid4().hex}"
    )
    yield temp_path
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], path
    ):
        raise FileExistsError(location)
