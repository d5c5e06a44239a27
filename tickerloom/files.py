"""File utilities for any Hadoop-compatible file system (``file:``, ``hdfs:``, ``s3a:``)."""

import os

from pyspark.sql import SparkSession

Location = str | os.PathLike


def join(root: Location, *segments: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join([os.fspath(root).rstrip("/"), *segments])


def resolve(spark: SparkSession, location: Location):
    """Return the Hadoop file system and path of a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualified(spark: SparkSession, location: Location) -> str:
    """Return the location as an absolute path with its scheme."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith("."))


def create_folder(spark: SparkSession, folder: Location) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = resolve(spark, folder)
    file_system.mkdirs(path)


def create_text(
    spark: SparkSession, location: Location, text: str = "", rewrite: bool = False
) -> None:
    """Create a small text file and its parents; fail if it exists unless ``rewrite`` is set."""
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, rewrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: Location) -> str:
    """Return the content of a small text file."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
