"""Input volume and data quality metrics, per batch and per minute."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    is_valid_utf8,
    lit,
    octet_length,
    try_divide,
    when,
)

from hashpulse.functions.periods import HOUR, MINUTE, period_end, period_start
from hashpulse.operators.offsets import RECORD_KEYS
from hashpulse.operators.rendering import (
    EVENTS_RECEIVED_TEMPLATE,
    MESSAGES_RECEIVED_TEMPLATE,
    render_received_counts,
)
from hashpulse.operators.samples import SAMPLE_SIZE, sample_batches
from hashpulse.operators.windows import (
    FEED_WINDOWS,
    TOPIC_WINDOWS,
    get_period_end_range,
    instants,
)
from hashpulse.sources.tables import read_table

BATCHED_INPUTS = {
    "flume_events": (FEED_WINDOWS.slide, EVENTS_RECEIVED_TEMPLATE),
    "messages": (TOPIC_WINDOWS.slide, MESSAGES_RECEIVED_TEMPLATE),
}
PAYLOAD_COLUMNS = {"posts": "text", "flume_events": "body", "messages": "msg_value"}
INTERVAL_CHOICES = (1, 2, 5, 10, 30)


def batch_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received per source and batch interval, including empty batches."""
    source_dfs = []
    for source, (interval, template) in BATCHED_INPUTS.items():
        df = read_table(spark, data_dir, source)
        batch_end = period_end("ts", interval).alias("batch_end")
        batch_ends = instants(spark, get_period_end_range(df, interval), "batch_end")
        lines = render_received_counts(
            df.select(batch_end, lit(1).alias("n")), batch_ends, template
        )
        source_dfs.append(lines.select(lit(source).alias("source"), "*"))
    return reduce(DataFrame.union, source_dfs)


def batch_samples(
    spark: SparkSession, data_dir: str, *, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``k`` raw records of each batch in the topic log."""
    messages = read_table(spark, data_dir, "messages")
    return sample_batches(messages, TOPIC_WINDOWS.slide, RECORD_KEYS, k).drop("ts")


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute completeness metrics for the post feed from its deliveries and notices."""
    posts = read_table(spark, data_dir, "posts")
    notices = read_table(spark, data_dir, "feed_notices")
    minute = period_start("ts", MINUTE).alias("minute_start")
    kind = col("kind")

    # ``withheld`` is cumulative per connection, so a value below an earlier one is stale.
    preceding_window = Window.partitionBy("connection_id").orderBy("minute_start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    delta = col("withheld") - greatest(F.max("withheld").over(preceding_window), lit(0))
    missed_counts = (
        notices.where(kind == "limit")
        .groupBy("connection_id", minute)
        .agg(F.max("withheld").alias("withheld"))
        .select("minute_start", greatest(delta, lit(0)).alias("missed"))
    )
    minute_ends = get_period_end_range(
        posts.select("ts").union(notices.select("ts")), MINUTE
    )
    first_arrivals = posts.groupBy("post_id").agg(F.min("ts").alias("ts"))
    metric_dfs = [
        instants(
            spark,
            range(minute_ends.start - MINUTE, minute_ends.stop - MINUTE, MINUTE),
            "minute_start",
        ),
        posts.select(minute, lit(True).alias("delivery")),
        first_arrivals.select(minute, lit(True).alias("new")),
        notices.select(minute, "kind", "percent_full"),
        missed_counts,
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("minute_start")
        .agg(
            count("delivery").alias("deliveries"),
            count("new").alias("new_posts"),
            count_if(kind == "delete").alias("deletes"),
            count_if(kind == "scrub_geo").alias("scrubs"),
            count_if(kind == "stall").alias("stalls"),
            coalesce(F.sum("missed"), lit(0)).alias("missed"),
            F.max(when(kind == "stall", col("percent_full"))).alias("max_percent_full"),
        )
        .withColumn(
            "coverage", try_divide("new_posts", col("new_posts") + col("missed"))
        )
    )


def event_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues for each minute in which the Flume agent delivered events.

    Events are ``empty`` without a body, ``damaged`` if it isn't valid UTF-8, and ``repeated`` if
    it duplicates an earlier body in that minute. The reports don't deduplicate these events.
    """
    has_body = octet_length("body") > 0
    text = col("body").cast("string")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        read_table(spark, data_dir, "flume_events")
        .groupBy(period_start("ts", MINUTE).alias("minute_start"), "body")
        .count()
        .groupBy("minute_start")
        .agg(
            F.sum("count").alias("events"),
            sum_if(col("body").isNull() | ~has_body, col("count")).alias("empty"),
            sum_if(~is_valid_utf8(text), col("count")).alias("damaged"),
            sum_if(has_body, col("count") - 1).alias("repeated"),
        )
    )


def batch_interval_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch size statistics per source, hour and candidate batch interval.

    Use this for cluster sizing: a job keeps up if it processes ``peak_records`` and ``peak_bytes``
    of text within one interval. ``batches`` counts only non-empty intervals.
    """
    source_dfs = [
        read_table(spark, data_dir, source).select(
            lit(source).alias("source"),
            period_start("ts", 1).alias("second"),
            coalesce(octet_length(payload_col), lit(0)).alias("bytes"),
        )
        for source, payload_col in PAYLOAD_COLUMNS.items()
    ]
    hour = period_start("start", HOUR).alias("hour_start")
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy("source", "second")
        .agg(count("*").alias("records"), F.sum("bytes").alias("bytes"))
        .withColumn("batch_seconds", explode(lit(list(INTERVAL_CHOICES))))
        .withColumn("start", period_start("second", col("batch_seconds")))
        .groupBy("source", "batch_seconds", "start")
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
        .groupBy("source", hour, "batch_seconds")
        .agg(
            count("*").alias("batches"),
            avg("records").alias("mean_records"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
        )
    )
