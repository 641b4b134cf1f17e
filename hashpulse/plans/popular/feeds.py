"""Popular hashtags from the post feed and the Flume agent, reported every 5 seconds.

Each ``*_job`` function builds a streaming job. The query that follows it replays the recorded
tables through that job and returns its output.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, least, lit

from hashpulse.functions.periods import seconds_between
from hashpulse.functions.text import decode_utf8, hashtags
from hashpulse.operators.deliveries import source_texts
from hashpulse.operators.keywords import (
    Keywords,
    get_topic_keywords,
    build_keyword_filter,
)
from hashpulse.operators.rendering import EVENTS_RECEIVED_TEMPLATE, render_console_lines
from hashpulse.operators.windows import FEED_WINDOWS, SlidingWindows
from hashpulse.sources.tables import read_table
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.arrivals import first_posts
from hashpulse.streaming.job import JobSetup, StreamJob, print_lines
from hashpulse.streaming.panes import DueWindows
from hashpulse.streaming.progress import WatermarkPolicy
from hashpulse.streaming.replay import Replay
from hashpulse.streaming.reports import (
    Leaderboard,
    LeaderboardOutput,
    add_leaderboard_step,
)

MERGED_WINDOWS = SlidingWindows((60,), slide=10)
SOURCE_COUNT_COLUMNS = {
    "posts": "from_posts",
    "flume_events": "from_events",
    "messages": "from_messages",
}


def posts_job(
    setup: JobSetup,
    posts: DataFrame,
    keywords: Keywords = (),
    windows: SlidingWindows = FEED_WINDOWS,
) -> StreamJob:
    """Rank hashtags in posts that match a keyword, or in all posts if no keywords are given.

    Non-matching posts also advance the watermark, so reports for a rare keyword don't stall until
    its next match.
    """
    job = StreamJob(posts.sparkSession, setup, windows.slide)
    leaderboard = Leaderboard(
        windows, keep=build_keyword_filter(job.spark, keywords), sample_ties=["post_id"]
    )
    add_leaderboard_step(job, posts.select("post_id", "ts", "text"), leaderboard)
    return job


def popular_tags_from_posts(
    spark: SparkSession, data_dir: str, *, topic: str = "trends", slices: int = 1
) -> DataFrame:
    """Return the top ten tags per 60- and 10-second window for posts matching a topic's keywords."""
    keywords = get_topic_keywords(read_table(spark, data_dir, "track_rules"), topic)
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(posts_job, replay.stream("posts"), keywords).read("reports")


def _event_texts(events: DataFrame) -> DataFrame:
    return events.select("event_id", "ts", decode_utf8(col("body")).alias("text"))


def _event_leaderboard(windows: SlidingWindows) -> Leaderboard:
    return Leaderboard(
        windows, received=EVENTS_RECEIVED_TEMPLATE, sample_ties=["event_id"]
    )


def events_job(
    setup: JobSetup, events: DataFrame, windows: SlidingWindows = FEED_WINDOWS
) -> StreamJob:
    """Rank hashtags in the decoded bodies of binary Flume events."""
    job = StreamJob(events.sparkSession, setup, windows.slide)
    add_leaderboard_step(job, _event_texts(events), _event_leaderboard(windows))
    return job


def popular_tags_from_events(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return the top ten tags per 60- and 10-second window of Flume events, including redeliveries."""
    replay = Replay(spark, data_dir, "flume_events", slices=slices)
    return replay.run(events_job, replay.stream("flume_events")).read("reports")


def console_job(
    setup: JobSetup,
    events: DataFrame,
    windows: SlidingWindows = FEED_WINDOWS,
    quiet: bool = False,
) -> StreamJob:
    """Print each interval's sample, reports and received count, once and in order.

    The lines are always written to the ``console`` table; ``quiet`` only suppresses printing. Late
    events update that table, but the corrected lines are not reprinted.
    """
    job = StreamJob(events.sparkSession, replace(setup, echo=False), windows.slide)
    schema = "batch_end timestamp, line_no int, line string"
    console = job.output("console", schema, HourlyLog, time="batch_end")

    def write_console_lines(due_windows: DueWindows, output: LeaderboardOutput) -> None:
        lines = due_windows.store(console, render_console_lines(*output))
        if due_windows.restated is None and not quiet:
            print_lines(lines, ["batch_end", "line_no"])

    add_leaderboard_step(
        job,
        _event_texts(events),
        _event_leaderboard(windows),
        WatermarkPolicy(runs_out=False),
        then=write_console_lines,
    )
    return job


def board_console_output(
    spark: SparkSession, data_dir: str, *, echo: bool = False, slices: int = 1
) -> DataFrame:
    """Return the console lines of the events leaderboard, also printing them if ``echo`` is set."""
    replay = Replay(spark, data_dir, "flume_events", slices=slices)
    job = replay.run(console_job, replay.stream("flume_events"), FEED_WINDOWS, not echo)
    return job.read("console")


def event_time_job(
    setup: JobSetup,
    posts: DataFrame,
    max_delay: int = 30,
    windows: SlidingWindows = FEED_WINDOWS,
) -> StreamJob:
    """Rank hashtags in deduplicated posts, windowed by event time (``created_at``).

    Records that arrive more than ``max_delay`` seconds late go to the ``late_posts`` table.
    """
    job = StreamJob(posts.sparkSession, setup, windows.slide)
    is_late = seconds_between("created_at", "ts") > max_delay
    late_posts_sink = job.output("late_posts", posts.schema, HourlyLog, time="ts")
    job.step("late_posts", posts.where(is_late), late_posts_sink.write)

    tags_text = array_join(hashtags("text"), " ").alias("text")
    on_time_posts = posts.where(~is_late).select(
        "post_id", "ts", "created_at", tags_text
    )
    # A future-dated post must not advance the watermark past windows that are still receiving data.
    deduplicated_posts = first_posts(job, on_time_posts).withColumn(
        "ts", least("ts", "created_at")
    )
    watermark_policy = WatermarkPolicy(
        wait=setup.lateness + max_delay, event_time="created_at"
    )
    # It also must not trigger an empty report for every window up to its event time.
    add_leaderboard_step(
        job, deduplicated_posts, Leaderboard(windows, empty_too=False), watermark_policy
    )
    return job


def event_time_top_tags(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return the top ten tags by event time, excluding duplicates and posts over 30 seconds late."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(event_time_job, replay.stream("posts")).read("reports")


def merged_sources_job(
    setup: JobSetup,
    posts: DataFrame,
    events: DataFrame,
    messages: DataFrame,
    windows: SlidingWindows = MERGED_WINDOWS,
) -> StreamJob:
    """Rank hashtags over the union of all three sources, with counts broken down by source.

    Each report waits for the slowest active source.
    """
    job = StreamJob(posts.sparkSession, setup, windows.slide)
    count_columns = list(SOURCE_COUNT_COLUMNS.values())
    inputs = []
    for source, texts in source_texts(posts, events, messages).items():
        source_indicators = {
            column: lit(int(column == SOURCE_COUNT_COLUMNS[source]))
            for column in count_columns
        }
        inputs.append(texts.withColumns(source_indicators))
    merged = reduce(DataFrame.unionByName, inputs)
    add_leaderboard_step(
        job,
        merged,
        Leaderboard(windows, shares=count_columns),
        WatermarkPolicy(lanes=count_columns),
    )
    return job


def merged_sources_top_tags(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return the last minute's top ten tags across posts, events and topics, every 10 seconds."""
    replay = Replay(spark, data_dir, *SOURCE_COUNT_COLUMNS, slices=slices)
    job = replay.run(merged_sources_job, *map(replay.stream, SOURCE_COUNT_COLUMNS))
    return job.read("reports").drop("window_seconds")
