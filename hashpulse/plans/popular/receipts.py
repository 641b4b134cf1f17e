"""Popular hashtags by processing time, ignoring the records' own timestamps.

A backlog is counted in the interval in which it is read, and no window is ever restated. Records
get the micro-batch timestamp, which Spark stores in the checkpoint, so a replayed batch falls in
the same windows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from hashpulse.functions.periods import HOUR, MICROS_PER_SECOND
from hashpulse.operators.offsets import with_running_max_ts
from hashpulse.operators.windows import TOPIC_WINDOWS, WINDOW_KEYS, SlidingWindows
from hashpulse.plans.popular.topics import (
    LEADERBOARD_TOPICS,
    Topics,
    with_group_checkpoint,
    topic_leaderboard,
)
from hashpulse.sources.tables import read_table, table_path
from hashpulse.sources.topics import Subscription, TopicSource, apply_subscription
from hashpulse.storage.scratch import Scratch
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.progress import WatermarkPolicy
from hashpulse.streaming.replay import Replay
from hashpulse.streaming.reports import Leaderboard, add_leaderboard_step


def _build_leaderboard_job(
    setup: JobSetup, records: DataFrame, leaderboard: Leaderboard, **watermark_options
) -> StreamJob:
    job = StreamJob(records.sparkSession, setup, leaderboard.windows.slide)
    # Processing time is monotonic, so no watermark delay is needed.
    add_leaderboard_step(
        job, records, leaderboard, WatermarkPolicy(wait=0, **watermark_options)
    )
    return job


def processing_time_job(
    setup: JobSetup,
    log: TopicSource,
    group: str,
    topics: Topics,
    from_newest: bool = False,
    parallelism: int | None = None,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Rank hashtags across several topics, windowed by processing time.

    Without a checkpoint, the job starts at the earliest offsets, or at the latest offsets if
    ``from_newest`` is set.
    """
    setup = with_group_checkpoint(setup, group)
    subscription = Subscription(topics, group, parallelism)
    if from_newest:
        records = log.from_newest(subscription, setup.checkpoint_dir)
    else:
        records = log.from_beginning(subscription)
    timestamped_records = records.drop("msg_key").withColumn("ts", current_timestamp())
    return _build_leaderboard_job(
        setup, timestamped_records, topic_leaderboard(windows)
    )


def popular_tags_by_processing_time(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Topics = LEADERBOARD_TOPICS,
    start_after: int = HOUR,
    slices: int = 1,
) -> DataFrame:
    """Return all reports, including empty ones, of a processing-time job started an hour into the log.

    Processing time is simulated from the log: the backlog is read at startup, and each later record
    as soon as it and all preceding records in its partition are available.
    """
    messages = read_table(spark, data_dir, "messages")
    leaderboard = topic_leaderboard(TOPIC_WINDOWS)
    (min_ts_micros,) = messages.agg(unix_micros(F.min("ts"))).first()
    start_micros = (min_ts_micros or 0) + start_after * MICROS_PER_SECOND
    records = with_running_max_ts(apply_subscription(messages, Subscription(topics)))
    timestamped_records = records.withColumn(
        "ts", greatest("newest", timestamp_micros(lit(start_micros)))
    )

    def build_replay_job(setup: JobSetup, stream: DataFrame) -> StreamJob:
        return _build_leaderboard_job(
            setup, stream.drop("msg_key"), leaderboard, runs_out=False
        )

    with Scratch(spark, "receipts") as scratch:
        timestamped_records.drop("newest", "msg_key").write.parquet(
            table_path(scratch.path, "messages")
        )
        replay = Replay(spark, scratch.path, "messages", slices=slices)
        replay.tick(start_micros)
        job = replay.run(build_replay_job, replay.stream("messages"))

    window_lengths = explode(lit(list(leaderboard.windows.lengths)))
    all_windows = (
        job.read("received")
        .select(window_lengths, "batch_end", "n")
        .toDF(*WINDOW_KEYS, "received")
    )
    reports = job.read("reports").join(all_windows, WINDOW_KEYS, "right")
    return reports.fillna({"rank": 0, "n": 0, "total": 0})


def wall_clock_job(
    setup: JobSetup, messages: DataFrame, windows: SlidingWindows = TOPIC_WINDOWS
) -> StreamJob:
    """Rank hashtags by wall-clock time for messages that have no timestamp or offset."""
    timestamped_records = messages.select(current_timestamp().alias("ts"), "msg_value")
    return _build_leaderboard_job(
        setup, timestamped_records, replace(topic_leaderboard(windows), sample_ties=())
    )


def wall_clock_top_tags(
    spark: SparkSession, data_dir: str, *, batches: int = 12
) -> DataFrame:
    """Return the top ten tags per 60- and 10-second wall-clock window. Results vary between runs."""
    job = Replay(spark, data_dir, "messages").trickle(
        wall_clock_job, "messages", batches
    )
    return job.read("reports")
