"""Hadoop file system helpers used by the jobs. None of them deletes data."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# File and directory names that Spark readers ignore.
_HIDDEN_NAMES_GLOB = "{_*,.*,*._COPYING_}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for use by other libraries."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def literally(path: str) -> str:
    """Escape glob metacharacters, for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_hidden_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the paths under ``folder`` that Spark readers ignore."""
    file_system, prefix = resolve_path(spark, folder)[0], literally(folder)

    def glob_status(pattern: str):
        return (
            file_system.globStatus(resolve_path(spark, f"{prefix}/{pattern}")[1]) or ()
        )

    while glob_status("*"):
        yield from (
            status.getPath().toString() for status in glob_status(_HIDDEN_NAMES_GLOB)
        )
        prefix += "/*"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
