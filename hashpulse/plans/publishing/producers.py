"""Jobs that turn the post stream into topic records.

Each ``*_job`` function builds a streaming job. The query that follows it replays the recorded
posts through that job into file-backed topics and returns the published records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    when,
)

from hashpulse.functions.text import length_or_zero
from hashpulse.operators.keywords import Keywords, match_rules, get_topic_keywords
from hashpulse.operators.offsets import PARTITION_KEYS
from hashpulse.operators.ranking import RangePartitionedRows
from hashpulse.operators.rendering import MESSAGES_RECEIVED_TEMPLATE
from hashpulse.operators.windows import TOPIC_WINDOWS, SlidingWindows
from hashpulse.plans.publishing.logs import PUBLISH_INTERVAL, add_producer_step
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import Subscription, TopicFolder, TopicLog, topic_list
from hashpulse.storage.scratch import Scratch, cached
from hashpulse.streaming.arrivals import on_first_arrivals
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.progress import BY_PARTITION
from hashpulse.streaming.replay import Replay
from hashpulse.streaming.reports import Leaderboard, add_leaderboard_step


def _with_entities(posts: DataFrame, *columns: Column | str) -> DataFrame:
    tagged_posts = posts.where(length_or_zero("hashtag_entities") > 0)
    return tagged_posts.select("post_id", "ts", *columns)


def _create_topic_folder(replay: Replay) -> TopicFolder:
    return TopicFolder.create(replay.spark, f"{replay.setup.output_dir}/topics")


def fan_out(
    posts: DataFrame, first_key: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return one record per hashtag entity, keyed in arrival order, and the next available key.

    Posts are numbered before they are exploded, so the copies are never shuffled.
    """
    tagged_posts = _with_entities(
        posts, "text", length_or_zero("hashtag_entities").alias("copies")
    )
    # Range partitioning samples its input first, so cache it to avoid filtering twice. The unique
    # ID prevents skew by letting many identical deliveries spread across partitions.
    with cached(
        tagged_posts.withColumn("delivery", monotonically_increasing_id())
    ) as posts_with_ids:
        ordered = RangePartitionedRows(
            posts_with_ids, ["ts", "post_id", "delivery"], scratch, places="copies"
        )
    keys = sequence("key", col("key") + col("copies") - 1)
    records = (
        ordered.rows.withColumn("key", ordered.position() - 1 + first_key)
        .select(
            explode(keys).alias("msg_key"),
            col("text").alias("msg_value"),
            "post_id",
            "ts",
        )
        .withColumn("msg_key", col("msg_key").cast("string"))
    )
    return records, first_key + ordered.last_position()


def producer_job(
    setup: JobSetup,
    posts: DataFrame,
    log: TopicLog,
    topic: str,
    keywords: Keywords = (),
    notices: DataFrame | None = None,
) -> StreamJob:
    """Publish the text of each matching post once per hashtag entity, with sequential keys.

    If the feed's ``notices`` are provided or ``echo`` is enabled, the job also logs its activity.
    """
    topic_list([topic])
    job = StreamJob(posts.sparkSession, setup, PUBLISH_INTERVAL)
    next_key_state = job.carry("next_key", "id bigint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        (first_key,) = next_key_state.received_by(batch_id).first() or (0,)
        with Scratch(job.spark, "keys") as scratch:
            records, next_key = fan_out(batch, first_key, scratch)
            log.publish(records.withColumn("topic", lit(topic)), batch_id)
        next_key_state.write(
            job.spark.range(next_key, next_key + 1, numPartitions=1), batch_id
        )

    add_producer_step(job, posts, notices, keywords, publish)
    return job


def publish_tagged_posts(
    spark: SparkSession, data_dir: str, *, topic: str = "trends", slices: int = 2
) -> DataFrame:
    """Return the records published for a topic's keywords, one per hashtag entity."""
    keywords = get_topic_keywords(read_table(spark, data_dir, "track_rules"), topic)
    replay = Replay(spark, data_dir, "posts", slices=slices)
    log = _create_topic_folder(replay)
    replay.run(producer_job, replay.stream("posts"), log, topic, keywords)
    return log.read(
        "topic string, msg_key string, msg_value string, post_id bigint, ts timestamp"
    )


def producer_and_consumer_job(
    setup: JobSetup,
    posts: DataFrame,
    log: TopicLog,
    topic: str,
    keywords: Keywords = (),
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> StreamJob:
    """Run the producer together with a consumer that ranks the hashtags in its topic."""
    job = producer_job(setup, posts, log, topic, keywords)
    job.then()
    records = log.from_beginning(Subscription([topic])).select(
        *PARTITION_KEYS, "ts", "msg_value"
    )
    add_leaderboard_step(
        job,
        records,
        Leaderboard(windows, "msg_value", received=MESSAGES_RECEIVED_TEMPLATE),
        BY_PARTITION,
    )
    return job


def publish_then_rank_tags(
    spark: SparkSession, data_dir: str, *, topic: str = "trends", slices: int = 1
) -> DataFrame:
    """Return the top ten tags consumed from the producer's topic, with counts inflated by fan-out."""
    keywords = get_topic_keywords(read_table(spark, data_dir, "track_rules"), topic)
    replay = Replay(spark, data_dir, "posts", slices=slices)
    posts = replay.stream("posts")
    log = _create_topic_folder(replay)
    return replay.run(producer_and_consumer_job, posts, log, topic, keywords).read(
        "reports"
    )


def router_job(
    setup: JobSetup, posts: DataFrame, log: TopicLog, rules: DataFrame
) -> StreamJob:
    """Publish each post that has hashtag entities once to every topic with a matching rule."""
    job = StreamJob(posts.sparkSession, setup, PUBLISH_INTERVAL)

    def publish(new_posts: DataFrame, batch_id: int) -> None:
        matches = match_rules(new_posts.dropna(subset="msg_value"), rules, "msg_value")
        routed = matches.groupBy("topic", *new_posts.columns).agg(
            F.min("rule_id").alias("rule_id")
        )
        log.publish(
            routed.withColumn("msg_key", col("post_id").cast("string")), batch_id
        )

    # Posts without entities are still tracked for deduplication, but their text isn't shuffled.
    msg_value = when(length_or_zero("hashtag_entities") > 0, col("text")).alias(
        "msg_value"
    )
    on_first_arrivals(
        job, "router", posts.select("post_id", "ts", msg_value), ["post_id"], publish
    )
    return job


def route_posts_to_topics(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return the records routed from one post stream to topics by keyword, with a restart midway."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    log = _create_topic_folder(replay)
    replay.run(
        router_job,
        replay.stream("posts"),
        log,
        read_table(spark, data_dir, "track_rules"),
    )
    return log.read(
        "topic string, post_id bigint, ts timestamp, rule_id bigint, msg_value string"
    )


def tag_producer_job(
    setup: JobSetup, posts: DataFrame, log: TopicLog, topic: str = "tags"
) -> StreamJob:
    """Publish each hashtag entity as its own record, keyed by post ID and position in the post."""
    topic_list([topic])
    job = StreamJob(posts.sparkSession, setup, PUBLISH_INTERVAL)

    def publish(new_posts: DataFrame, batch_id: int) -> None:
        entities = new_posts.select(
            "*", posexplode("hashtag_entities").alias("place", "msg_value")
        )
        msg_key = concat_ws("-", "post_id", "place").alias("msg_key")
        records = entities.select(lit(topic).alias("topic"), msg_key, "msg_value", "ts")
        log.publish(records.dropna(subset="msg_value"), batch_id)

    post_entities = posts.select("post_id", "ts", "hashtag_entities")
    on_first_arrivals(job, "tag_producer", post_entities, ["post_id"], publish)
    return job


def publish_tag_records(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return one record per hashtag entity, with keys that stay stable across a restart midway."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    log = _create_topic_folder(replay)
    replay.run(tag_producer_job, replay.stream("posts"), log)
    return log.read("topic string, msg_key string, msg_value string, ts timestamp")
