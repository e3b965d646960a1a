"""Utilities for listing and moving files on any Hadoop-compatible file system."""

import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cabstand.errors import SourceError


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    is_folder: bool


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by a catalog."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        raise SourceError(f"no such folder: {folder}")
    entries = []
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            entries.append(Entry(name, f"{folder}/{name}", status.isDirectory()))
    return sorted(entries)


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one Parquet file directly inside the folder, or None if there is none."""
    file_system, pattern = resolve(spark, f"{literal(folder)}/*.parquet")
    matches = file_system.globStatus(pattern)
    return matches[0].getPath().toString() if matches else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system.

    The target must not exist, and its parent folder must already exist.
    """
    file_system, target_path = resolve(spark, target)
    _, source_path = resolve(spark, source)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
