"""Detect two kinds of hashtag manipulation: flooding, and posting then quickly deleting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.functions.periods import HOUR, MINUTE, floor_to, hour_label, period_end
from hashpulse.functions.text import hashtags, length_or_zero
from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.hourly import distinct_hours
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import Scratch, cached
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import union_by_name
from hashpulse.streaming.replay import Replay

POST_COLUMNS = ["posted_at", "user_id", "n_tags"]


def tag_flooding_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = 10 * MINUTE,
    min_posts: int = 5,
) -> DataFrame:
    """Find accounts with at least ``min_posts``, and at least half, of a tag's posts per window."""
    author_counts = (
        explode_tags(tagged_posts(read_table(spark, data_dir, "posts"), "user_id"))
        .groupBy(period_end("ts", seconds).alias("window_end"), "tag", "user_id")
        .agg(count("*").alias("user_posts"))
    )
    flooded_tags = (
        author_counts.groupBy("window_end", "tag")
        .agg(
            F.max("user_posts").alias("user_posts"),
            F.sum("user_posts").alias("tag_posts"),
            (count("*") - 1).alias("other_authors"),
        )
        .where(
            (col("user_posts") >= min_posts)
            & (2 * col("user_posts") >= col("tag_posts"))
        )
    )
    # An author with at least half of a tag's posts also has the maximum count, so join on it.
    return author_counts.join(flooded_tags, ["window_end", "tag", "user_posts"]).select(
        *author_counts.columns, "tag_posts", "other_authors"
    )


def _posted_at_plus(seconds: int) -> Column:
    return col("posted_at") + expr(f"INTERVAL {seconds} SECONDS")


def _with_post_state(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Union delivery and deletion events with one aggregated state row per referenced post.

    The state row holds the earliest delivery's ``POST_COLUMNS`` and the ``deliveries`` and
    ``deletions`` counts. Partial aggregation before the shuffle prevents skew from a hot post.
    """
    n_tags = length_or_zero(hashtags("text")).alias("n_tags")
    deliveries = posts.select("post_id", "ts", "user_id", n_tags)
    deletions = notices.where((col("kind") == "delete") & col("post_id").isNotNull())
    deleted_at = col("ts").alias("deleted_at")
    events = union_by_name(
        deliveries, deletions.select("post_id", "notice_id", deleted_at)
    )
    state = events.groupBy("post_id").agg(
        F.min("ts").alias("posted_at"),
        min_by("user_id", "ts").alias("user_id"),
        min_by("n_tags", "ts").alias("n_tags"),
        count("ts").alias("deliveries"),
        count("notice_id").alias("deletions"),
    )
    return union_by_name(state, events.drop("user_id", "n_tags"))


def _deleted_posts(batch: DataFrame) -> DataFrame:
    """Return the batch's deleted posts; ``overtaken`` marks new ones deleted in a prior batch."""
    is_new = count("ts") == F.max("deliveries")
    is_late = (is_new & (count("notice_id") < F.max("deletions"))).alias("overtaken")
    state_cols = [F.max(name).alias(name) for name in (*POST_COLUMNS, "deletions")]
    return batch.groupBy("post_id").agg(is_late, *state_cols).where("deletions > 0")


def _read_pending_deletions(
    posts: DataFrame, pending_log: HourlyLog, before: int, after: int
) -> DataFrame:
    """Read pending deletions from only the hourly partitions in the posts' matching intervals."""
    earliest = unix_seconds(_posted_at_plus(-before))
    latest = unix_seconds(_posted_at_plus(after))
    hour_starts = explode(sequence(floor_to(earliest, HOUR), latest, lit(HOUR))).alias(
        "second"
    )
    hour = hour_label(timestamp_seconds("second")).alias("hour")
    return pending_log.read(distinct_hours(posts.select(hour_starts).select(hour)))


def quick_deletions_job(
    setup: JobSetup,
    posts: DataFrame,
    notices: DataFrame,
    before: int = MINUTE,
    after: int = 10 * MINUTE,
) -> StreamJob:
    """Write deletions that arrive shortly before or after their tagged post to ``matches``.

    There is no watermark, so either stream may lag by any amount. Keyed state holds a few values
    per post, against which each deletion is matched on arrival. Only deletions whose post has not
    arrived yet are buffered, in ``waiting``, and they are matched once it does.
    """
    job = StreamJob(posts.sparkSession, setup, interval=5)
    deletion_schema = "post_id bigint, notice_id bigint, deleted_at timestamp"
    pending_log = job.output("waiting", deletion_schema, HourlyLog, time="deleted_at")
    matches = job.output(
        "matches",
        "post_id bigint, notice_id bigint, user_id bigint, posted_at timestamp, "
        "deleted_at timestamp, n_tags int",
        HourlyLog,
        time="deleted_at",
    )
    is_tagged = col("n_tags") > 0
    is_quick = col("deleted_at").between(
        _posted_at_plus(-before), _posted_at_plus(after)
    )

    def match_deletions(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), Scratch(job.spark, "deleted") as scratch:
            deleted_posts = scratch.store(_deleted_posts(batch))
            late_posts = deleted_posts.where(col("overtaken") & is_tagged)
            key_counts = deleted_posts.select("post_id", "deletions")
            new_deletions = batch.dropna(subset="notice_id").select(
                pending_log.schema.names
            )
            new_deletions = salted_join(
                new_deletions, deleted_posts, key_counts, spread_by="notice_id"
            )
            pending_deletions = _read_pending_deletions(
                late_posts, pending_log, before, after
            )
            pending_deletions = salted_join(
                pending_deletions, late_posts, key_counts, spread_by="notice_id"
            )
            matches.write(
                new_deletions.unionByName(pending_deletions).where(
                    is_tagged & is_quick
                ),
                batch_id,
            )
            pending_log.write(new_deletions.where(col("posted_at").isNull()), batch_id)

    job.step(
        "matches", _with_post_state(posts, notices), match_deletions, mode="update"
    )
    return job


def quickly_deleted_posts(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return tagged posts deleted within ten minutes, with one row per deletion notice."""
    replay = Replay(spark, data_dir, "posts", "feed_notices", slices=slices)
    job = replay.run(
        quick_deletions_job, replay.stream("posts"), replay.stream("feed_notices")
    )
    return job.read("matches")
