"""Popular hashtags from topics, reported every 2 seconds, under different delivery guarantees.

Each ``*_job`` function builds a streaming job on a topic log. The query that follows it replays
the recorded log through that job and returns its output.
"""

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_micros, unix_seconds

from hashpulse.functions.periods import MICROS_PER_SECOND, MINUTE
from hashpulse.operators.offsets import (
    PARTITION_KEYS,
    RECORD_KEYS,
    get_committed_offsets,
)
from hashpulse.operators.rendering import MESSAGES_RECEIVED_TEMPLATE
from hashpulse.operators.windows import (
    TOPIC_WINDOWS,
    SlidingWindows,
    explode_windows,
    spans_ending_in,
)
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import Subscription, TopicSource, pin_positions
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep, tag_sums, with_tags
from hashpulse.streaming.progress import BY_PARTITION
from hashpulse.streaming.replay import Replay
from hashpulse.streaming.reports import Leaderboard, add_leaderboard_step

LEADERBOARD_TOPICS = "trends,sports"
LEADERBOARD_GROUP = "tag_board"
PER_TOPIC_WINDOWS = SlidingWindows((60,), slide=2)

Topics = str | Sequence[str]


def topic_leaderboard(windows: SlidingWindows, **options) -> Leaderboard:
    """Configure a leaderboard with reports, received counts and samples for topic records."""
    return Leaderboard(
        windows,
        "msg_value",
        received=MESSAGES_RECEIVED_TEMPLATE,
        sample_ties=RECORD_KEYS,
        **options,
    )


def _build_leaderboard_job(
    setup: JobSetup, records: DataFrame, leaderboard: Leaderboard
) -> StreamJob:
    job = StreamJob(records.sparkSession, setup, leaderboard.windows.slide)
    add_leaderboard_step(job, records, leaderboard, BY_PARTITION)
    return job


def with_group_checkpoint(setup: JobSetup, group: str) -> JobSetup:
    """Give each consumer group its own progress inside the checkpoint folder."""
    return replace(
        setup, checkpoint_dir=f"{setup.checkpoint_dir}/group-{quote(group, safe='')}"
    )


def topics_job(
    setup: JobSetup,
    log: TopicSource,
    group: str,
    topics: Topics,
    parallelism: int | None = None,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Rank hashtags across several topics read as one stream, starting at the earliest offsets."""
    records = log.from_beginning(Subscription(topics, group, parallelism))
    return _build_leaderboard_job(
        with_group_checkpoint(setup, group),
        records.drop("msg_key"),
        topic_leaderboard(windows),
    )


def popular_tags_from_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Topics = LEADERBOARD_TOPICS,
    slices: int = 1,
) -> DataFrame:
    """Return the top ten tags per 60- and 10-second window in ``topics``, including redeliveries."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    return replay.run(topics_job, replay.topics(), LEADERBOARD_GROUP, topics).read(
        "reports"
    )


def at_least_once_job(
    setup: JobSetup,
    log: TopicSource,
    group: str,
    topics: Topics,
    commits: DataFrame | None = None,
    parallelism: int | None = None,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Resume a consumer group with at-least-once semantics; a report may be appended twice.

    Without a checkpoint, each partition starts at the group's latest committed offset in
    ``commits``, falling back to the earliest offset.
    """
    subscription = Subscription(topics, group, parallelism)
    setup = with_group_checkpoint(setup, group)
    if commits is None:
        records = log.from_beginning(subscription)
    else:
        starting_offsets = pin_positions(
            get_committed_offsets(commits, group), setup.checkpoint_dir
        )
        records = log.from_offsets(subscription, starting_offsets)
    return _build_leaderboard_job(
        setup, records.drop("msg_key"), topic_leaderboard(windows, repeating=True)
    )


def popular_tags_at_least_once(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = LEADERBOARD_GROUP,
    topics: Topics = LEADERBOARD_TOPICS,
    slices: int = 2,
) -> DataFrame:
    """Return a consumer group's reports starting at its committed offsets, with a restart midway."""
    commits = read_table(spark, data_dir, "consumer_offsets")
    replay = Replay(spark, data_dir, "messages", slices=slices)
    job = replay.run(at_least_once_job, replay.topics(), group, topics, commits)
    return job.read("reports").distinct()


def exactly_once_job(
    setup: JobSetup,
    log: TopicSource,
    topics: Topics,
    from_beginning: bool = False,
    parallelism: int | None = None,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Count each record and write each report exactly once.

    The job resumes from its checkpoint if there is one. Otherwise it starts at the latest offsets,
    or at the earliest offsets if ``from_beginning`` is set.
    """
    subscription = Subscription(topics, parallelism=parallelism)
    if from_beginning:
        records = log.from_beginning(subscription)
    else:
        records = log.from_newest(subscription, setup.checkpoint_dir)
    return _build_leaderboard_job(setup, records, topic_leaderboard(windows, once=True))


def popular_tags_exactly_once(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Topics = LEADERBOARD_TOPICS,
    start_after: int = 5 * MINUTE,
    slices: int = 2,
) -> DataFrame:
    """Return the reports of a job first started five minutes into the log, with a restart midway."""
    (min_ts_micros,) = (
        read_table(spark, data_dir, "messages").agg(unix_micros(F.min("ts"))).first()
    )
    start_micros = (min_ts_micros or 0) + start_after * MICROS_PER_SECOND
    replay = Replay(
        spark, data_dir, "messages", slices=slices, start_micros=start_micros
    )
    return replay.run(exactly_once_job, replay.topics(), topics).read("reports")


def per_topic_job(
    setup: JobSetup, messages: DataFrame, windows: SlidingWindows = PER_TOPIC_WINDOWS
) -> StreamJob:
    """Rank hashtags separately for each topic, counting each record once."""
    leaderboard = Leaderboard(windows, "msg_value", by=["topic"], once=True)
    return _build_leaderboard_job(setup, messages.drop("msg_key"), leaderboard)


def top_tags_per_topic(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return each topic's top ten tags over a 60-second window sliding every 2 seconds."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    job = replay.run(per_topic_job, replay.stream("messages"))
    return job.read("reports").drop("window_seconds")


def window_counts_job(
    setup: JobSetup, messages: DataFrame, windows: SlidingWindows = TOPIC_WINDOWS
) -> StreamJob:
    """Write the final count of every tag in every window to the ``counts`` table."""
    job = StreamJob(messages.sparkSession, setup, windows.slide)
    counts_sink = job.output(
        "counts",
        "window_seconds int, window_start timestamp, window_end timestamp, tag string, n bigint",
        HourlyLog,
    )

    def write_counts(due_windows: DueWindows) -> None:
        final_counts = explode_windows(
            spans_ending_in(due_windows.panes, windows, due_windows.ends), windows.slide
        )
        window_start = timestamp_seconds(
            unix_seconds("window_end") - col("window_seconds")
        )
        due_windows.store(
            counts_sink, final_counts.withColumn("window_start", window_start)
        )

    records = with_tags(
        messages.select(*PARTITION_KEYS, "ts", "msg_value"), "msg_value"
    )
    PaneStep(job, records, windows, tag_sums, write_counts, BY_PARTITION)
    return job


def sliding_tag_counts(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return tag counts across all topics for 60- and 10-second windows sliding every 2 seconds."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    return replay.run(window_counts_job, replay.stream("messages")).read("counts")
