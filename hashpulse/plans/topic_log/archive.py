"""A durable archive of the topic log that stores each record exactly once."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hashpulse.functions.periods import HOUR, MINUTE, hour_label, period_start
from hashpulse.operators.offsets import PARTITION_KEYS, RECORD_KEYS
from hashpulse.sources.tables import SCHEMAS
from hashpulse.storage import files
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.replay import Replay

PARTITION_COLUMNS = ["topic", "hour"]
OFFSET_RANGES = 32


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    archived = spark.read.schema(f"{SCHEMAS['messages']}, hour string").parquet(path)
    # An empty string in a partition column is read back as null.
    return archived.fillna({"topic": ""})


def _archive_pruning_filter(records: DataFrame) -> Column:
    """Build a predicate that prunes the archive to the topics, hours and offsets of ``records``.

    Topic partitions are hashed into a few buckets with one offset range each, which keeps the
    predicate small regardless of the partition count.
    """
    bucket = pmod(xxhash64(*PARTITION_KEYS), lit(OFFSET_RANGES))
    value_sets = [collect_set(name).alias(name) for name in (*PARTITION_KEYS, "hour")]
    offset_bounds = F.min("msg_offset").alias("first"), F.max("msg_offset").alias(
        "last"
    )
    predicate = lit(False)
    for row in records.groupBy(bucket).agg(*value_sets, *offset_bounds).collect():
        conditions = [col(name).isin(row[name]) for name in (*PARTITION_KEYS, "hour")]
        predicate |= reduce(
            and_, conditions, col("msg_offset").between(row.first, row.last)
        )
    return predicate


def add_to_archive(records: DataFrame, path: str) -> None:
    """Append records that are not yet archived, partitioned by topic and UTC hour.

    Duplicates share a timestamp and offset, so only the batch's hours and offset ranges are
    scanned. Deduplicating against the archive itself handles redeliveries, replayed batches and
    partial writes, however late they are, without any streaming state.
    """
    incoming = records.withColumn("hour", hour_label("ts"))
    archived = read_archive(records.sparkSession, path).where(
        _archive_pruning_filter(incoming)
    )
    new_records = incoming.distinct().join(
        archived.select(RECORD_KEYS), RECORD_KEYS, "left_anti"
    )
    ordered = new_records.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, *RECORD_KEYS[1:]
    )
    ordered.write.mode("append").partitionBy(PARTITION_COLUMNS).parquet(path)


def archive_job(setup: JobSetup, messages: DataFrame) -> StreamJob:
    """Build a job that archives topic records to the output directory once a minute."""
    job = StreamJob(messages.sparkSession, setup, MINUTE)
    files.make_folder(job.spark, setup.output_dir)
    job.step(
        "archive", messages, lambda batch, _: add_to_archive(batch, setup.output_dir)
    )
    return job


def archive_topic_log(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Archive the topic log with a restart midway and summarize it per partition and hour."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    replay.run(archive_job, replay.stream("messages"))
    return (
        read_archive(spark, replay.setup.output_dir)
        .groupBy(*PARTITION_KEYS, period_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("msg_value").isNull()).alias("null_values"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        )
    )
