"""Audit topic log offsets and keys to detect lost records, duplicates and producer restarts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from hashpulse.operators.offsets import OFFSET_BLOCK_SIZE, PARTITION_KEYS, RECORD_KEYS
from hashpulse.operators.runs import find_runs
from hashpulse.sources.tables import read_table

SEQUENCE_KEY_PATTERN = r"\A[0-9]{1,18}\z"


def offset_delivery_audit(
    spark: SparkSession, data_dir: str, *, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Return the offset ranges in each partition that are missing or were redelivered."""
    messages = read_table(spark, data_dir, "messages")
    delivery_counts = messages.groupBy(RECORD_KEYS).agg(count("*").alias("n"))

    def is_run_boundary(previous: Column, current: Column) -> Column:
        has_gap = previous.msg_offset < current.msg_offset - 1
        return has_gap | ((previous.n > 1) != (current.n > 1))

    def build_anomaly(
        first: Column, last: Column, kind: str, deliveries: Column
    ) -> Column:
        offset_bounds = first.alias("first_offset"), last.alias("last_offset")
        return struct(
            *offset_bounds, lit(kind).alias("kind"), deliveries.alias("deliveries")
        )

    previous, first, last = (
        col(name).msg_offset for name in ("before", "first", "last")
    )
    anomalies = array(
        when(
            previous + 1 < first,
            build_anomaly(previous + 1, first - 1, "missing", lit(0)),
        ),
        when(col("first.n") > 1, build_anomaly(first, last, "repeated", col("n"))),
    )
    runs = find_runs(
        delivery_counts, PARTITION_KEYS, "msg_offset", block_size, is_run_boundary
    )
    return runs.select(*PARTITION_KEYS, inline(array_compact(anomalies)))


def producer_runs(
    spark: SparkSession, data_dir: str, *, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Return producer runs per partition, split wherever the sequence key does not increase."""
    sequenced_records = (
        read_table(spark, data_dir, "messages")
        .where(col("msg_key").rlike(SEQUENCE_KEY_PATTERN))
        .select(*RECORD_KEYS, "ts", col("msg_key").try_cast("bigint").alias("key"))
        .distinct()
        .withColumn("n", lit(1))
    )

    def is_restart(previous: Column, current: Column) -> Column:
        return current.key <= previous.key

    return find_runs(
        sequenced_records, PARTITION_KEYS, "msg_offset", block_size, is_restart
    ).select(
        *PARTITION_KEYS,
        "run_no",
        col("first.msg_offset").alias("first_offset"),
        col("last.msg_offset").alias("last_offset"),
        col("first.key").alias("first_key"),
        col("last.key").alias("last_key"),
        col("first.ts").alias("started_at"),
        col("n").alias("records"),
    )
