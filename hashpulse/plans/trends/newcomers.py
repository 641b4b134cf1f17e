"""Streaming detection of first-seen hashtags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    struct,
    timestamp_seconds,
    when,
)

from hashpulse.functions.periods import MINUTE, period_end_seconds
from hashpulse.functions.text import hashtags
from hashpulse.operators.ranking import RangePartitionedRows
from hashpulse.operators.windows import SlidingWindows
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import Scratch
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep, union_by_name
from hashpulse.streaming.replay import Replay


def _minute_tag_counts(batch: DataFrame) -> DataFrame:
    """Count occurrences per minute and tag. ``debut`` is the end of the tag's first-seen minute."""
    grouped = batch.dropna(subset="tag").groupBy("pane_end", "tag")
    counts = grouped.agg(count("ts").alias("n"), F.min("debut").alias("debut"))
    first_seen = F.min("debut").over(Window.partitionBy("tag"))
    return counts.withColumn("debut", first_seen).dropna(subset="pane_end")


def _minute_summaries(
    due: DueWindows, known_count: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return a summary of each due minute and the updated count of known tags."""
    aggregates = F.sum("n").alias("n"), F.min("debut").alias("debut")
    # A tag's first occurrence can arrive out of order, so check all of its available minutes.
    is_new = col("pane_end") == F.min("debut").over(Window.partitionBy("tag"))
    counts = (
        due.panes.groupBy("pane_end", "tag").agg(*aggregates).withColumn("new", is_new)
    )
    minute_start = timestamp_seconds(col("pane_end") - MINUTE).alias("minute_start")
    by_minute = due._replace(panes=counts).last_panes().groupBy(minute_start)
    summaries = by_minute.agg(
        count("*").alias("active_tags"),
        count_if("new").alias("new_tags"),
        F.min(when(col("new"), struct(-col("n"), "tag"))).tag.alias("top_new_tag"),
    )
    ordered = RangePartitionedRows(summaries, ["minute_start"], scratch)
    running_total, new_count = ordered.running_sum("new_tags")
    known_tags = (running_total + known_count).alias("known_tags")
    columns = "minute_start", "active_tags", "new_tags", known_tags, "top_new_tag"
    return ordered.rows.select(*columns), known_count + new_count


def newcomers_job(setup: JobSetup, posts: DataFrame) -> StreamJob:
    """Build a job that writes a summary of each completed minute to ``minutes``.

    Keyed state stores each tag's first-seen minute, so a micro-batch looks up only its own tags. If
    late posts missed the written output, reading ``minutes`` through the job recomputes it.
    """
    job = StreamJob(posts.sparkSession, setup, MINUTE)
    counter = job.carry("known_tags", "id bigint")
    minutes = job.output(
        "minutes",
        "minute_start timestamp, active_tags bigint, new_tags bigint, known_tags bigint, "
        "top_new_tag string",
        HourlyLog,
        time="minute_start",
    )

    def process_windows(due: DueWindows) -> None:
        if due.restated is not None:
            return
        (known_count,) = counter.received_by(due.batch_id).first() or (0,)
        with Scratch(job.spark, "minutes") as scratch:
            summaries, known_count = _minute_summaries(due, known_count, scratch)
            minutes.write(summaries, due.batch_id)
        counter.write(
            job.spark.range(known_count, known_count + 1, numPartitions=1), due.batch_id
        )

    def recompute(due: DueWindows) -> DataFrame:
        return _minute_summaries(due, 0, Scratch(job.spark, "minutes"))[0]

    # Keep untagged posts, with a null tag, because they also advance event time.
    occurrences = posts.select("ts", explode_outer(hashtags("text")).alias("tag"))
    first_seen = occurrences.groupBy("tag").agg(
        F.min(period_end_seconds("ts", MINUTE)).alias("debut")
    )
    lookback = SlidingWindows(((2 + setup.lateness // MINUTE) * MINUTE,), MINUTE)
    step = PaneStep(
        job,
        union_by_name(first_seen, occurrences),
        lookback,
        _minute_tag_counts,
        process_windows,
        mode="update",
    )
    job.readers["minutes"] = lambda: step.corrected(minutes.read(), recompute)
    return job


def new_tags_per_minute(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return active, new and known tag counts and the top new tag per minute, restarting midway."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(newcomers_job, replay.stream("posts")).read("minutes")
