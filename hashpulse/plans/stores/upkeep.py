"""Retention and compaction for the report tables of a long-running leaderboard job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unix_seconds, when

from hashpulse.functions.periods import HOUR, HOUR_LABEL_FORMAT, period_start
from hashpulse.operators.windows import TOPIC_WINDOWS, WINDOW_KEYS, SlidingWindows
from hashpulse.plans.popular.topics import (
    LEADERBOARD_GROUP,
    LEADERBOARD_TOPICS,
    Topics,
    topic_leaderboard,
    topics_job,
)
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import Subscription, TopicSource
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import materialize
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows
from hashpulse.streaming.progress import BY_PARTITION
from hashpulse.streaming.replay import Replay
from hashpulse.streaming.reports import LeaderboardOutput, add_leaderboard_step

RETENTION_SECONDS = 2 * HOUR


def _to_hour_label(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).strftime(HOUR_LABEL_FORMAT)


def expire_and_compact(
    store: HourlyLog, now: int, keep_seconds: int = RETENTION_SECONDS
) -> None:
    """Expire hours that ended at least ``keep_seconds`` before ``now``; compact other closed hours.

    ``now`` is in epoch seconds. The operation is idempotent and safe to interrupt. It only deletes
    files written by this run; files from earlier runs are left to ``store.superseded()``.
    """
    if keep_seconds < 0:
        raise ValueError(f"reports can't be kept for {keep_seconds} seconds")
    store.expire(before=_to_hour_label(now - keep_seconds))
    store.compact(hour for hour in store.hours() if hour < _to_hour_label(now))


def topics_job_with_retention(
    setup: JobSetup,
    source: TopicSource,
    topics: Topics,
    keep_seconds: int = RETENTION_SECONDS,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Build a multi-topic leaderboard job that expires and compacts its tables as each hour ends."""
    records = source.from_beginning(Subscription(topics)).drop("msg_key")
    job = StreamJob(records.sparkSession, setup, windows.slide)

    def run_hourly_maintenance(due: DueWindows, _: LeaderboardOutput) -> None:
        previous_end = due.ends[0] - windows.slide
        now = due.ends[-1]
        if due.restated is None and previous_end // HOUR < now // HOUR:
            for table in job.outputs.values():
                expire_and_compact(table, now, keep_seconds)

    add_leaderboard_step(
        job,
        records,
        topic_leaderboard(windows),
        BY_PARTITION,
        then=run_hourly_maintenance,
    )
    return job


def compact_report_store(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Topics = LEADERBOARD_TOPICS,
    keep_seconds: int = RETENTION_SECONDS,
    slices: int = 3,
) -> DataFrame:
    """Write reports, expire and compact them as of the log's end, and return per-hour statistics."""
    (now,) = (
        read_table(spark, data_dir, "messages").agg(unix_seconds(F.max("ts"))).first()
    )
    now = now or 0
    replay = Replay(spark, data_dir, "messages", slices=slices)
    store = replay.run(topics_job, replay.topics(), LEADERBOARD_GROUP, topics).outputs[
        "reports"
    ]
    hour = period_start("window_end", HOUR).alias("hour_start")
    hourly_counts = store.read().groupBy(hour).agg(count("*").alias("rows_written"))
    written_counts = materialize(hourly_counts, "hours")

    expire_and_compact(store, now, keep_seconds)
    retained_by_hour = store.read().groupBy(hour)
    retained_stats = retained_by_hour.agg(
        count("*").alias("rows_stored"),
        count_distinct(*WINDOW_KEYS).alias("reports_stored"),
        F.sum("n").alias("n_stored"),
    )
    age = now - (unix_seconds("hour_start") + HOUR)
    state = (
        when(age >= keep_seconds, "expired")
        .when(age >= 0, "compacted")
        .otherwise("open")
    )
    hours = written_counts.select("hour_start", state.alias("state"), "rows_written")
    return hours.join(retained_stats, "hour_start", "left").fillna(0)
