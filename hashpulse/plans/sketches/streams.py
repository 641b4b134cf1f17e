"""Streaming estimates with fixed-size state per window, regardless of tag cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    size,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from hashpulse.functions.periods import MINUTE
from hashpulse.functions.text import hashtags
from hashpulse.operators.offsets import PARTITION_KEYS
from hashpulse.operators.ranking import REPORT_SIZE, order_by_count, top_k_per_group
from hashpulse.operators.windows import (
    TOPIC_WINDOWS,
    SlidingWindows,
    explode_windows,
    clip_spans,
)
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep
from hashpulse.streaming.progress import BY_PARTITION
from hashpulse.streaming.replay import Replay

# 2^12 HyperLogLog registers: 4 KiB, for a standard error of 1.6%.
REGISTER_BITS = 12
# Each window's tags are hashed across 16 frequent-item sketches of 2,000 counters each. The error
# of a count is less than 0.1% of the total occurrences in its sketch.
SHARDS = 16
COUNTERS = 2_000


def _extract_tags(messages: DataFrame) -> DataFrame:
    return messages.select(*PARTITION_KEYS, "ts", hashtags("msg_value").alias("tags"))


def _explode_tags(records: DataFrame) -> DataFrame:
    return records.select("pane_end", explode("tags").alias("tag"))


def distinct_tags_job(
    setup: JobSetup,
    messages: DataFrame,
    length: int = MINUTE,
    slide: int = TOPIC_WINDOWS.slide,
) -> StreamJob:
    """Build a job that writes each window's approximate distinct tag count to ``totals``.

    Each tag is added only to its pane's sketch; a window's sketch is the union of its panes'.
    """
    job = StreamJob(messages.sparkSession, setup, slide)
    schema = "window_end timestamp, occurrences bigint, approx_total bigint"
    totals = job.output("totals", schema, HourlyLog)

    def build_sketches(records: DataFrame) -> DataFrame:
        tag_sketch = hll_sketch_agg("tag", REGISTER_BITS).alias("tags")
        return (
            _explode_tags(records)
            .groupBy("pane_end")
            .agg(count("*").alias("uses"), tag_sketch)
        )

    def write_estimates(due: DueWindows) -> None:
        span_bounds = {"since": col("pane_end"), "until": col("pane_end") + length}
        windows = explode_windows(
            clip_spans(due.panes.withColumns(span_bounds), due.ends), slide
        )
        estimates = windows.groupBy("window_end").agg(
            F.sum("uses").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("approx_total"),
        )
        due.store(totals, estimates)

    PaneStep(
        job,
        _extract_tags(messages),
        SlidingWindows((length,), slide),
        build_sketches,
        write_estimates,
        BY_PARTITION,
    )
    return job


def approx_window_totals(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return exact tag occurrences and approximate distinct tags per 1-minute window (2s slide)."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    return replay.run(distinct_tags_job, replay.stream("messages")).read("totals")


def frequent_tags_job(
    setup: JobSetup,
    messages: DataFrame,
    seconds: int = 10 * MINUTE,
    counters: int = COUNTERS,
) -> StreamJob:
    """Build a job that writes each tumbling window's approximate top ten tags to ``reports``."""
    job = StreamJob(messages.sparkSession, setup, interval=10)
    schema = "window_end timestamp, rank int, tag string, approx_n bigint, occurrences bigint"
    reports = job.output("reports", schema, HourlyLog)

    def build_sketches(records: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("tag"), lit(SHARDS)).alias("shard")
        shards = _explode_tags(records).groupBy("pane_end", shard)
        return shards.agg(
            count("*").alias("uses"),
            expr(f"approx_top_k_accumulate(tag, {counters})").alias("sketch"),
            F.min("tag").alias("witness"),
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("pane_end", "shard").agg(
            F.sum("uses").alias("uses"),
            expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"),
            F.min("witness").alias("witness"),
        )

    def write_reports(due: DueWindows) -> None:
        frequent_items = expr(f"approx_top_k_estimate(sketch, {REPORT_SIZE})")
        # A sketch of only rare tags returns no items. Fall back to an observed tag to fill the report.
        fallback_item = struct(
            col("witness").alias("item"), lit(1).cast("bigint").alias("count")
        )
        top_items = when(size(frequent_items) > 0, frequent_items).otherwise(
            array(fallback_item)
        )
        shards = merge_sketches(due.last_panes()).select(
            timestamp_seconds("pane_end").alias("window_end"),
            "uses",
            top_items.alias("listed"),
        )
        candidates = shards.withColumn(
            "occurrences", F.sum("uses").over(Window.partitionBy("window_end"))
        ).select("window_end", "occurrences", inline("listed").alias("tag", "approx_n"))
        due.store(
            reports,
            top_k_per_group(candidates, ["window_end"], order_by_count("approx_n")),
        )

    windows = SlidingWindows((seconds,), seconds)
    PaneStep(
        job,
        _extract_tags(messages),
        windows,
        build_sketches,
        write_reports,
        BY_PARTITION,
        merge=merge_sketches,
    )
    return job


def approx_top_tags(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return the approximate top ten tags for each ten-minute window of the topic log."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    return replay.run(frequent_tags_job, replay.stream("messages")).read("reports")
