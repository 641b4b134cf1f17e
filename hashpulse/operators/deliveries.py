"""Deduplicate redelivered posts and records, and extract their tag occurrences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from hashpulse.functions.text import decode_utf8, entity_tags, hashtags
from hashpulse.operators.offsets import RECORD_KEYS


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``post_id``, ``ts`` and ``columns`` from each post's earliest delivery.

    Projecting first limits the shuffle to these columns, and map-side aggregation removes
    duplicates within each task before the shuffle.
    """
    projected = posts.select("post_id", "ts", *columns)
    earliest = min_by(struct(*projected.columns[1:]), "ts").alias("first")
    return projected.groupBy("post_id").agg(earliest).select("post_id", "first.*")


def deduplicate_records(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct topic log records with their ``RECORD_KEYS``, ``ts`` and ``columns``."""
    return messages.select(*RECORD_KEYS, "ts", *columns).distinct()


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode the ``tags`` array into one ``tag`` row per element."""
    # With a bare column, Spark infers a non-empty filter and pushes it down to the scan, which
    # extracts the tags three times. The coalesce prevents this.
    return df.withColumn("tag", explode(coalesce("tags", array()))).drop("tags")


def explode_tags_with_first_flag(df: DataFrame) -> DataFrame:
    """Like ``explode_tags``, but flag each tag's first occurrence in an input row as ``first``.

    The flag allows counting input rows without grouping.
    """
    return (
        df.withColumn("tags", sort_array("tags"))
        .select("*", posexplode(coalesce("tags", array())).alias("place", "tag"))
        .withColumn("first", ~col("tag").eqNullSafe(get("tags", col("place") - 1)))
        .drop("tags", "place")
    )


def raw_tag_occurrences(
    df: DataFrame, text: Column | str, *columns: Column | str
) -> DataFrame:
    """Return ``ts``, ``columns`` and ``tag`` for every tag occurrence, without deduplication."""
    return df.select("ts", *columns, explode(hashtags(text)).alias("tag"))


def post_tag_occurrences(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate posts and return one row per tag occurrence in ``text``."""
    return explode_tags(
        deduplicate_posts(posts, *columns, hashtags("text").alias("tags"))
    )


def record_tag_occurrences(messages: DataFrame) -> DataFrame:
    """Deduplicate records and return one row per tag occurrence in ``msg_value``."""
    return explode_tags(
        deduplicate_records(messages, hashtags("msg_value").alias("tags"))
    )


def tagged_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate posts and add ``tags``: distinct lowercased hashtag entities, possibly empty."""
    return deduplicate_posts(
        posts, *columns, entity_tags("hashtag_entities").alias("tags")
    )


def source_texts(
    posts: DataFrame, flume_events: DataFrame, messages: DataFrame
) -> dict[str, DataFrame]:
    """Project the three sources to ``ts`` and ``text``, keyed by table name."""
    return {
        "posts": posts.select("ts", "text"),
        "flume_events": flume_events.select(
            "ts", decode_utf8(col("body")).alias("text")
        ),
        "messages": messages.select("ts", col("msg_value").alias("text")),
    }
