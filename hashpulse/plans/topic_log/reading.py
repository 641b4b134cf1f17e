"""Profile the topic log before starting a job: unread records, lateness and partition skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from hashpulse.functions.periods import MINUTE, period_end, seconds_between
from hashpulse.functions.text import hashtags, length_or_zero
from hashpulse.operators.deliveries import deduplicate_records
from hashpulse.operators.offsets import (
    OFFSET_BLOCK_SIZE,
    PARTITION_KEYS,
    RECORD_KEYS,
    get_committed_offsets,
    filter_from_offsets,
    with_running_max_ts,
)
from hashpulse.plans.popular.topics import LEADERBOARD_GROUP, LEADERBOARD_TOPICS
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import topic_list

LATENESS_CHOICES = (1, 2, 5, 10, 30, 60, 300)


def unread_records(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = LEADERBOARD_GROUP,
    topics: str | Sequence[str] = LEADERBOARD_TOPICS,
) -> DataFrame:
    """Return the deliveries a consumer group would read on resuming from its committed offsets."""
    messages = read_table(spark, data_dir, "messages")
    subscribed = messages.where(col("topic").isin(topic_list(topics)))
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "consumer_offsets"), group
    )
    return filter_from_offsets(subscribed, committed_offsets).select(
        *RECORD_KEYS, "ts", "msg_value"
    )


def _with_record_lateness(
    messages: DataFrame, block_size: int, *columns: Column
) -> DataFrame:
    """Deduplicate records and add ``behind``: seconds behind the latest ``ts`` at a lower offset."""
    records = with_running_max_ts(deduplicate_records(messages, *columns), block_size)
    return records.withColumn("behind", seconds_between("ts", "newest"))


def lateness_losses(
    spark: SparkSession, data_dir: str, *, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Count late records and tag occurrences per topic and allowed-lateness threshold.

    Partitions are read in offset order, not timestamp order. A record may miss its report if a
    previously read record is newer by more than the allowed lateness. A live job then restates the
    affected windows.
    """
    n_tags = length_or_zero(hashtags("msg_value")).alias("n_tags")
    records = _with_record_lateness(
        read_table(spark, data_dir, "messages"), block_size, n_tags
    )

    def build_lateness_stats(allowed_lateness: int) -> Column:
        is_late = col("behind") > allowed_lateness
        return struct(
            lit(allowed_lateness).alias("lateness"),
            count("*").alias("records"),
            count_if(is_late).alias("late_records"),
            F.sum(when(is_late, col("n_tags")).otherwise(0)).alias("late_tag_uses"),
        )

    return (
        records.groupBy("topic")
        .agg(array(*map(build_lateness_stats, LATENESS_CHOICES)).alias("choices"))
        .select("topic", inline("choices"))
    )


def partition_balance(
    spark: SparkSession, data_dir: str, *, seconds: int = 10 * MINUTE
) -> DataFrame:
    """Measure each topic's partition skew per ten-minute window.

    With one task per partition, the busiest partition determines read time. ``useful_readers`` is
    the resulting speedup limit; to exceed it, a job needs read parallelism above ``partitions``.
    """
    return (
        read_table(spark, data_dir, "messages")
        .groupBy(period_end("ts", seconds).alias("window_end"), *PARTITION_KEYS)
        .count()
        .groupBy("window_end", "topic")
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("deliveries"),
            min_by("partition_id", struct(-col("count"), "partition_id")).alias(
                "busiest"
            ),
            (F.sum("count") / F.max("count")).alias("useful_readers"),
        )
    )
