"""Detect posts stuffed with trending hashtags, a common spam tactic to gain visibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.operators.ranking import order_by_count
from hashpulse.operators.skew import salted_join
from hashpulse.operators.windows import (
    LAST_MINUTE,
    SlidingWindows,
    spans_ending_in,
    top_k_per_window,
)
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.arrivals import first_posts
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import (
    DueWindows,
    PaneStep,
    union_by_name,
    tag_sums,
    with_tags,
)
from hashpulse.streaming.replay import Replay

SLIDE = LAST_MINUTE.slide
# Posts are checked against the window ending at their pane's start, so retain one extra slide.
LOOKBACK_WINDOWS = SlidingWindows((LAST_MINUTE.longest + SLIDE,), SLIDE)
FLAGGED_SCHEMA = """
    post_id bigint, user_id bigint, ts timestamp, board_end timestamp,
    trending_tags array<string>, n_tags int, batch_end timestamp"""


def _trending_tags_by_pane(due: DueWindows) -> DataFrame:
    """Return the top tags (``board``) as of the start of each due pane, keyed by ``pane_end``."""
    window_ends = range(due.ends.start - SLIDE, due.ends.stop - SLIDE, SLIDE)
    top_tags = top_k_per_window(
        spans_ending_in(due.panes, LAST_MINUTE, window_ends), SLIDE, order_by_count()
    )
    leaderboard = sort_array(collect_list(struct("rank", "tag")))["tag"].alias("board")
    return top_tags.groupBy((unix_seconds("window_end") + SLIDE).alias("pane_end")).agg(
        leaderboard
    )


def trend_riding_job(setup: JobSetup, posts: DataFrame, min_tags: int = 3) -> StreamJob:
    """Write posts with at least ``min_tags`` distinct tags in the current top ten to ``flagged``.

    Each post is checked against the one-minute leaderboard as of its arrival, so it cannot affect
    that ranking. Only posts with enough tags are buffered, and a salted join handles bursts.
    """
    job = StreamJob(posts.sparkSession, setup, SLIDE)
    flagged = job.output("flagged", FLAGGED_SCHEMA, HourlyLog, time="batch_end")

    def summarize_batch(batch: DataFrame) -> DataFrame:
        post = struct("post_id", "user_id", "ts", array_distinct("tags").alias("tags"))
        candidates = batch.select("pane_end", post.alias("post")).where(
            size("post.tags") >= min_tags
        )
        return union_by_name(tag_sums(batch), candidates)

    def flag_posts(due: DueWindows) -> None:
        candidates = due.last_panes().dropna(subset="post").select("pane_end", "post.*")
        key_counts = candidates.groupBy("pane_end").count()
        enriched = salted_join(
            candidates, _trending_tags_by_pane(due), key_counts, spread_by="post_id"
        )
        output_cols = {
            "trending_tags": F.filter("board", lambda tag: array_contains("tags", tag)),
            "n_tags": size("tags"),
            "board_end": timestamp_seconds(col("pane_end") - SLIDE),
            "batch_end": timestamp_seconds("pane_end"),
        }
        due.store(
            flagged,
            enriched.withColumns(output_cols).where(size("trending_tags") >= min_tags),
        )

    deduplicated_posts = first_posts(
        job, with_tags(posts.select("post_id", "ts", "user_id", "text"))
    )
    PaneStep(job, deduplicated_posts, LOOKBACK_WINDOWS, summarize_batch, flag_posts)
    return job


def trend_riding_posts(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return posts with three or more tags that were in the top ten when the post arrived."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return (
        replay.run(trend_riding_job, replay.stream("posts"))
        .read("flagged")
        .drop("batch_end")
    )
