"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this writes Parquet statistics for data skipping by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each shuffled pane expands into many rows, so even a small partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A micro-batch generates more classes than the default codegen cache holds. With a larger cache
    # and one class loader for all queries, they are compiled once instead of in every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs rebuild their query plans for each micro-batch, so keep debug and explain overhead low.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, the default checkpoint manager spawns several processes to rename one file.
# This manager renames directly, through a file system that maintains its own checksums.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    app_name: str = "hashpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        local_defaults = LOCAL_SETTINGS | {
            SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
