"""Count tables maintained incrementally by streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, first, lit, min_by, struct

from hashpulse.functions.periods import MINUTE, period_start
from hashpulse.functions.text import hashtags
from hashpulse.operators.deliveries import explode_tags_with_first_flag
from hashpulse.operators.offsets import RECORD_KEYS
from hashpulse.storage.batches import KeyedTable
from hashpulse.streaming.arrivals import on_first_arrivals
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.replay import Replay

UPDATE_INTERVAL = 10


def totals_job(setup: JobSetup, messages: DataFrame) -> StreamJob:
    """Build a job that deduplicates records and upserts all-time tag counts into ``totals``."""
    job = StreamJob(messages.sparkSession, setup, UPDATE_INTERVAL)
    totals = job.output(
        "totals",
        "tag string, n bigint, records bigint, first_ts timestamp, last_ts timestamp",
        KeyedTable,
        keys=["tag"],
        merged=[
            F.sum("n").alias("n"),
            F.sum("records").alias("records"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        ],
    )

    def upsert_totals(new_records: DataFrame, batch_id: int) -> None:
        deltas = explode_tags_with_first_flag(new_records).select(
            "tag",
            lit(1).alias("n"),
            col("first").cast("int").alias("records"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
        )
        totals.write(deltas, batch_id)

    tagged_messages = messages.where(col("msg_value").contains("#"))
    records = tagged_messages.select(
        *RECORD_KEYS, "ts", hashtags("msg_value").alias("tags")
    )
    on_first_arrivals(job, "totals", records, RECORD_KEYS, upsert_totals, dense=True)
    return job


def upsert_tag_totals(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Replay the topic log with a restart midway and return the stored all-time total per tag."""
    replay = Replay(spark, data_dir, "messages", slices=slices)
    return replay.run(totals_job, replay.stream("messages")).read("totals")


def retraction_job(setup: JobSetup, posts: DataFrame, notices: DataFrame) -> StreamJob:
    """Build a job that maintains per-minute tag counts in ``counts``, retracting deleted posts.

    A deletion can arrive any time before or after its post, so state holds each post's tags and
    the delivery counts of both the post and its deletion. A post or deletion is new if all of its
    deliveries are in the current micro-batch.
    """
    job = StreamJob(posts.sparkSession, setup, UPDATE_INTERVAL)
    counts = job.output(
        "counts",
        "minute_start timestamp, tag string, n_seen bigint, n_retracted bigint, n_net bigint",
        KeyedTable,
        keys=["minute_start", "tag"],
        merged=[F.sum(name).alias(name) for name in ("n_seen", "n_retracted", "n_net")],
    )
    deletions = notices.where((col("kind") == "delete") & col("post_id").isNotNull())
    deliveries = posts.select("post_id", "ts", hashtags("text").alias("tags"))
    events = deliveries.withColumn("deletes", lit(False)).unionByName(
        deletions.select("post_id", lit(True).alias("deletes")),
        allowMissingColumns=True,
    )
    post_count = count_if(~col("deletes"))
    deletion_count = count_if("deletes")
    post_state = events.groupBy("post_id").agg(
        min_by(struct("ts", "tags"), "ts").alias("first"),
        post_count.alias("posted"),
        deletion_count.alias("deleted"),
    )

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        is_new_post = post_count == F.max("posted")
        is_new_deletion = deletion_count == F.max("deleted")
        should_retract = (F.max("deleted") > 0) & (is_new_post | is_new_deletion)
        post_deltas = batch.groupBy("post_id").agg(
            first("first", ignorenulls=True).alias("first"),
            is_new_post.cast("int").alias("n_seen"),
            should_retract.cast("int").alias("n_retracted"),
        )
        tag_deltas = post_deltas.where(col("n_seen") + col("n_retracted") > 0).select(
            period_start("first.ts", MINUTE).alias("minute_start"),
            explode("first.tags").alias("tag"),
            "n_seen",
            "n_retracted",
            (col("n_seen") - col("n_retracted")).alias("n_net"),
        )
        counts.write(tag_deltas, batch_id)

    state_and_events = post_state.unionByName(
        events.select("post_id", "deletes"), allowMissingColumns=True
    )
    job.step("counts", state_and_events, upsert_counts, mode="update")
    return job


def retract_deleted_tags(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return the stored counts per minute and tag, before and after retracting deleted posts."""
    replay = Replay(spark, data_dir, "posts", "feed_notices", slices=slices)
    job = replay.run(
        retraction_job, replay.stream("posts"), replay.stream("feed_notices")
    )
    return job.read("counts")
