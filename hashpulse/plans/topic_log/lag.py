"""Consumer group lag on the topic log over time.

The backlog is the number of records at or after a consumer's position that arrived before a check
time. Joining every record to every check would multiply the log by the number of checks. Instead,
the log is pre-aggregated once into buckets, keyed by the first check time after a record
(``check``) and the last consumer position at or before its offset (``cut``). Then

    backlog = records at or after the position - records after the check time + early records

where early records have an offset below the position but a timestamp after the check time. The
first two terms are running sums over the buckets. Early records are rare, so they are computed
from the relevant buckets only.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    last,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from hashpulse.functions.periods import MINUTE, period_end_seconds, floor_to
from hashpulse.operators.deliveries import deduplicate_records
from hashpulse.operators.offsets import OFFSET_BLOCK_SIZE, PARTITION_KEYS
from hashpulse.operators.windows import get_period_end_range
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import materialize

CONSUMER_KEYS = ["consumer_group", *PARTITION_KEYS]
# Sentinel position for a consumer group with no committed offset.
LOG_START = -(2**63)


def _consumer_positions(
    messages: DataFrame, commits: DataFrame, check_times: range
) -> DataFrame:
    """Return each consumer group's ``next_offset`` per partition and ``check``.

    ``cut`` is the same offset with nulls replaced by ``LOG_START``.
    """
    first_check = greatest(
        period_end_seconds("committed_at", check_times.step), lit(check_times.start)
    )
    latest_commits = commits.groupBy(*CONSUMER_KEYS, first_check.alias("check")).agg(
        max_by("next_offset", struct("committed_at", "next_offset")).alias(
            "next_offset"
        )
    )
    check_sequence = sequence(
        lit(check_times.start), lit(check_times.stop), lit(check_times.step)
    )
    forward_fill_window = Window.partitionBy(CONSUMER_KEYS).orderBy("check")
    return (
        messages.select(PARTITION_KEYS)
        .distinct()
        .join(commits.select("consumer_group", "topic").distinct(), "topic")
        .withColumn("check", explode(check_sequence))
        .where(col("check") < check_times.stop)
        .join(latest_commits, [*CONSUMER_KEYS, "check"], "left")
        .withColumn(
            "next_offset",
            last("next_offset", ignorenulls=True).over(forward_fill_window),
        )
        .withColumn("cut", coalesce("next_offset", lit(LOG_START)))
    )


def _count_by_offset_and_check(
    messages: DataFrame, boundaries: DataFrame, seconds: int, block_size: int
) -> DataFrame:
    """Return the record count ``n`` and ``oldest`` timestamp per partition, ``cut`` and ``check``.

    Records are assigned a boundary (``cut``) within their offset block. Those before a block's
    first boundary are aggregated first, then forward-filled from the preceding blocks.
    """
    boundary_rows = boundaries.select(
        *PARTITION_KEYS, "cut", col("cut").alias("msg_offset")
    )
    rows = deduplicate_records(messages).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    block = when(col("msg_offset") > LOG_START, floor_to(col("msg_offset"), block_size))
    block_window = Window.partitionBy(*PARTITION_KEYS, "block").orderBy("msg_offset")
    forward_fill_window = Window.partitionBy(PARTITION_KEYS).orderBy(
        "block", asc_nulls_first("cut")
    )
    return (
        rows.withColumn("block", block)
        .withColumn("cut", F.max("cut").over(block_window))
        .groupBy(
            *PARTITION_KEYS,
            "block",
            "cut",
            period_end_seconds("ts", seconds).alias("check"),
        )
        .agg(count("ts").alias("n"), F.min("ts").alias("oldest"))
        .withColumn(
            "cut", coalesce(F.max("cut").over(forward_fill_window), lit(LOG_START))
        )
        .groupBy(*PARTITION_KEYS, "cut", "check")
        .agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))
    )


def _unread_counts_by_offset(bucket_counts: DataFrame) -> DataFrame:
    """Return the ``unread`` count and ``oldest`` timestamp of records at or after each ``cut``.

    ``read_until`` is the latest check time among the records at lower offsets.
    """
    preceding_window = (
        Window.partitionBy(PARTITION_KEYS)
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_desc_window = Window.partitionBy(PARTITION_KEYS).orderBy(desc("cut"))
    return (
        bucket_counts.groupBy(*PARTITION_KEYS, "cut")
        .agg(
            F.sum("n").alias("n"),
            F.min("oldest").alias("oldest"),
            F.max("check").alias("check"),
        )
        .select(
            *PARTITION_KEYS,
            "cut",
            F.sum("n").over(offset_desc_window).alias("unread"),
            F.min("oldest").over(offset_desc_window).alias("oldest"),
            F.max("check").over(preceding_window).alias("read_until"),
        )
    )


def _future_counts_by_check(
    bucket_counts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count the records in each partition that arrive after each check time, as ``to_come``."""
    check_rows = positions.select(*PARTITION_KEYS, "check", lit(0).alias("n"))
    check_desc_window = Window.partitionBy(PARTITION_KEYS).orderBy(desc("check"))
    return (
        bucket_counts.select(check_rows.columns)
        .union(check_rows)
        .groupBy(*PARTITION_KEYS, "check")
        .agg(F.sum("n").alias("n"))
        .select(
            *PARTITION_KEYS,
            "check",
            (F.sum("n").over(check_desc_window) - col("n")).alias("to_come"),
        )
    )


def _early_records(
    bucket_counts: DataFrame, positions: DataFrame, seconds: int
) -> DataFrame:
    """Count ``early`` records per ``cut`` and ``check``, for positions that have any.

    Uses one reverse-chronological running sum per offset, however long a consumer stays there.
    """
    positions_ahead = positions.where(col("read_until") > col("check"))
    check_sequence = sequence(F.min("check"), F.max("read_until"), lit(seconds)).alias(
        "check"
    )
    arrivals = bucket_counts.select(
        *PARTITION_KEYS, "check", col("cut").alias("record_cut"), "n"
    )
    check_desc_window = Window.partitionBy(*PARTITION_KEYS, "cut").orderBy(
        desc("check")
    )
    return (
        positions_ahead.groupBy(*PARTITION_KEYS, "cut")
        .agg(check_sequence)
        .withColumn("check", explode("check"))
        .join(arrivals, [*PARTITION_KEYS, "check"], "left")
        .groupBy(*PARTITION_KEYS, "cut", "check")
        .agg(
            F.sum(when(col("record_cut") < col("cut"), col("n")).otherwise(0)).alias(
                "n"
            )
        )
        .select(
            *PARTITION_KEYS,
            "cut",
            "check",
            (F.sum("n").over(check_desc_window) - col("n")).alias("early"),
        )
    )


def consumer_group_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = 10 * MINUTE,
    block_size: int = OFFSET_BLOCK_SIZE,
) -> DataFrame:
    """Return each consumer group's backlog per partition at ten-minute intervals."""
    messages = read_table(spark, data_dir, "messages")
    commits = read_table(spark, data_dir, "consumer_offsets")
    check_times = get_period_end_range(messages, seconds)
    positions = materialize(
        _consumer_positions(messages, commits, check_times), "positions"
    )
    boundaries = positions.select(*PARTITION_KEYS, "cut").distinct()
    bucket_counts = materialize(
        _count_by_offset_and_check(messages, boundaries, seconds, block_size), "cells"
    )

    positions = positions.join(
        _unread_counts_by_offset(bucket_counts), [*PARTITION_KEYS, "cut"]
    )
    backlog = col("unread") - col("to_come") + coalesce("early", lit(0))
    return (
        positions.join(
            _future_counts_by_check(bucket_counts, positions),
            [*PARTITION_KEYS, "check"],
        )
        .join(
            _early_records(bucket_counts, positions, seconds),
            [*PARTITION_KEYS, "cut", "check"],
            "left",
        )
        .select(
            timestamp_seconds("check").alias("check_at"),
            *CONSUMER_KEYS,
            "next_offset",
            backlog.alias("backlog"),
            when(backlog > 0, col("oldest")).alias("oldest_ts"),
        )
    )
