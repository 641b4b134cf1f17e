"""Measure how duplicates from producer fan-out and redelivery distort tag counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lag, lit, struct

from hashpulse.functions.periods import HOUR, MINUTE, period_start, seconds_between
from hashpulse.functions.text import hashtags, length_or_zero
from hashpulse.operators.deliveries import (
    raw_tag_occurrences,
    deduplicate_records,
    explode_tags,
)
from hashpulse.operators.offsets import RECORD_KEYS
from hashpulse.operators.ranking import (
    RangePartitionedRows,
    order_by_count,
    top_k_per_group,
)
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize

DEDUP_TTL_CHOICES = (10, MINUTE, 5 * MINUTE, 30 * MINUTE, 2 * HOUR)


def fanout_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's count and rank before and after fan-out to one record per hashtag entity."""
    copy_count = length_or_zero("hashtag_entities").alias("copies")
    counts = (
        raw_tag_occurrences(read_table(spark, data_dir, "posts"), "text", copy_count)
        .groupBy("tag")
        .agg(count("*").alias("n_direct"), F.sum("copies").alias("n_published"))
        .withColumn("factor", col("n_published") / col("n_direct"))
    )
    scratch = Scratch(spark, "amplification")
    for count_type in ("direct", "published"):
        ordered = RangePartitionedRows(
            counts, order_by_count(f"n_{count_type}"), scratch
        )
        counts = ordered.rows.select(
            *counts.columns, ordered.position().alias(f"{count_type}_rank")
        )
    return counts


def deduplicate_fanout_records(
    spark: SparkSession, data_dir: str, *, max_gap: int = 1
) -> DataFrame:
    """Recover the original posts by sessionizing records with the same topic and value.

    Consecutive records at most ``max_gap`` seconds apart are treated as copies of one post.
    """
    group_keys = ["topic", "msg_value"]
    messages = read_table(spark, data_dir, "messages").dropna(subset="msg_value")
    # Records in the same ``max_gap`` bucket always belong to one session. Pre-aggregating them
    # leaves even the most frequent value with just one row per bucket for the lag comparison.
    buckets = (
        deduplicate_records(messages, "msg_value")
        .groupBy(*group_keys, period_start("ts", max_gap))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("copies"),
        )
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("first_ts")
    gap = seconds_between(lag("last_ts").over(window_spec), "first_ts")
    return (
        buckets.withColumn("post_no", count_if(gap > max_gap).over(window_spec))
        .groupBy(*group_keys, "post_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("copies").alias("copies"),
        )
        .drop("post_no")
    )


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's top ten tags with and without deduplicating redelivered records."""
    minute_start = period_start("ts", MINUTE).alias("minute_start")
    records = (
        read_table(spark, data_dir, "messages")
        .groupBy(*RECORD_KEYS, minute_start, hashtags("msg_value").alias("tags"))
        .agg(count("*").alias("deliveries"))
    )
    counts = materialize(
        explode_tags(records)
        .groupBy("minute_start", "tag")
        .agg(F.sum("deliveries").alias("n_delivered"), count("*").alias("n_once")),
        "redeliveries",
    )
    top_delivered, top_deduplicated = (
        top_k_per_group(counts, ["minute_start"], order_by_count(count_column))
        for count_column in ("n_delivered", "n_once")
    )
    top_tags = materialize(
        top_delivered.union(top_deduplicated).drop("rank").distinct(), "listed"
    )

    # Each minute has at most 20 top tags. Rank them by counting the tags ahead of them, which
    # avoids sorting the remaining tags.
    def rank_by(count_column: str) -> Column:
        other = col("other")
        tied_at_or_before = (other[count_column] == col(count_column)) & (
            other["tag"] <= col("tag")
        )
        return count_if((other[count_column] > col(count_column)) | tied_at_or_before)

    other_counts = counts.select(
        "minute_start", struct("tag", "n_delivered", "n_once").alias("other")
    )
    return (
        salted_join(
            other_counts,
            top_tags,
            counts.groupBy("minute_start").count(),
            spread_by="other.tag",
        )
        .groupBy(counts.columns)
        .agg(
            rank_by("n_delivered").alias("rank_delivered"),
            rank_by("n_once").alias("rank_once"),
        )
    )


def redelivery_risk_by_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts at risk of double counting, per hour and deduplication TTL (``forget_after``).

    The TTL runs from a post's first arrival. Expiring posts keeps the state small, but a redelivery
    after expiry is treated as a new post. Posts are assigned to the hour of their first arrival.
    """

    def build_risk_metrics(ttl_seconds: int) -> Column:
        return struct(
            lit(ttl_seconds).alias("forget_after"),
            count("*").alias("n_posts"),
            count_if(col("deliveries") > 1).alias("redelivered"),
            count_if(seconds_between("first_ts", "last_ts") > ttl_seconds).alias(
                "at_risk"
            ),
        )

    return (
        read_table(spark, data_dir, "posts")
        .groupBy("post_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("deliveries"),
        )
        .groupBy(period_start("first_ts", HOUR).alias("hour_start"))
        .agg(array(*map(build_risk_metrics, DEDUP_TTL_CHOICES)).alias("choices"))
        .select("hour_start", inline("choices"))
    )
