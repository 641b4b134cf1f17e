"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hashpulse.session import is_local
from hashpulse.storage.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_default_folder_lock = threading.Lock()


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hashpulse-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local sessions fall back to a temporary directory, which is deleted when Python exits.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _default_folder_lock:
        return _process_temp_folder().name


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch(ManagedFolder):
    """A unique scratch directory in shared storage, deleted on exit if used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{shared_folder(spark)}/hashpulse", prefix)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, truncating lineage and providing size statistics."""
        table_path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(table_path)
        return self.spark.read.schema(rows.schema).parquet(table_path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch files, which are kept because the returned DataFrame reads them."""
    return Scratch(rows.sparkSession, prefix).store(rows)


def store_result(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Use a scratch directory if no path is given."""
    spark = rows.sparkSession
    path = path or Scratch(spark, "output").path
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)
