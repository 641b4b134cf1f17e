"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

import copy
import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for use by other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern))
    return sorted(status.getPath().getName() for status in statuses)


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Set increasing modification times so that a file stream reads the files in name order."""
    for mtime_seconds, name in enumerate(list_names(spark, directory), 1):
        fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, 1000 * mtime_seconds, -1)


def partition_values(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the partition values parsed from ``column=value`` subdirectory names."""
    prefix = f"{column}="
    names = list_names(spark, directory)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory unless the target exists. Return whether it was renamed."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
    return True


class ManagedFolder:
    """A directory with a unique random name. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def part(self, name: str) -> Self:
        """Return a managed subdirectory, creating it if needed."""
        subdir = copy.copy(self)
        subdir.path = f"{self.path}/{name}"
        make_folder(self.spark, subdir.path)
        return subdir

    def move_to(self, target: str) -> bool:
        """Rename this directory unless ``target`` exists. Return whether it was renamed."""
        moved = move_if_absent(self.spark, self.path, target)
        if moved:
            self.path = target
        return moved

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
