"""Queries for maintaining each topic's keyword list. Counts are deduplicated by post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    size,
)

from hashpulse.functions.text import length_or_zero, prose_words
from hashpulse.operators.deliveries import explode_tags, deduplicate_posts, tagged_posts
from hashpulse.operators.keywords import (
    match_rules,
    get_topic_keywords,
    build_keyword_filter,
)
from hashpulse.operators.ranking import REPORT_SIZE, order_by_count, top_k_per_group
from hashpulse.operators.tag_words import count_tag_words
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize


def tracked_posts(
    spark: SparkSession, data_dir: str, *, topic: str = "trends"
) -> DataFrame:
    """Return the deliveries that match a topic's keyword list, to preview a job's input."""
    keywords = get_topic_keywords(read_table(spark, data_dir, "track_rules"), topic)
    posts = read_table(spark, data_dir, "posts")
    return build_keyword_filter(spark, keywords)(posts.select("post_id", "ts", "text"))


def keyword_rule_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matched posts, their records, and matches unique to it within its topic."""
    rules = read_table(spark, data_dir, "track_rules")
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        "text",
        length_or_zero("hashtag_entities").alias("copies"),
    )
    match_stats = (
        match_rules(posts, rules)
        .groupBy("post_id", "copies", "topic")
        .agg(collect_list("rule_id").alias("rules"))
        .select(
            explode("rules").alias("rule_id"),
            (size("rules") == 1).alias("alone"),
            "copies",
        )
        .groupBy("rule_id")
        .agg(
            count("*").alias("matched"),
            count_if("alone").alias("sole"),
            F.sum("copies").alias("records"),
        )
    )
    all_rule_stats = rules.select("rule_id", "topic").join(
        match_stats, "rule_id", "left"
    )
    return all_rule_stats.fillna({"matched": 0, "sole": 0, "records": 0})


def keyword_suggestions(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Suggest tags to add to a topic that matches at least half, but not all, of their posts."""
    posts = read_table(spark, data_dir, "posts")
    tag_counts = (
        explode_tags(tagged_posts(posts)).groupBy("tag").agg(count("*").alias("posts"))
    )
    posts_with_tags = tagged_posts(posts, "text").where(size("tags") > 0)
    matches = match_rules(posts_with_tags, read_table(spark, data_dir, "track_rules"))
    candidates = (
        explode_tags(matches.select("topic", "post_id", "tags").distinct())
        .groupBy("topic", "tag")
        .agg(count("*").alias("caught"))
        .where(col("caught") >= 2)
        .join(tag_counts, "tag")
        .withColumn("missed", col("posts") - col("caught"))
        .where(col("missed").between(1, col("caught")))
    )
    suggestions = top_k_per_group(
        candidates, ["topic"], [desc("missed"), *order_by_count("caught")], k
    )
    return suggestions.select("topic", "rank", "tag", "caught", "missed")


def tag_context_words(
    spark: SparkSession, data_dir: str, *, min_posts: int = 10, k: int = 5
) -> DataFrame:
    """Return each common tag's top ``k`` words that are frequent in its posts and rare elsewhere."""
    posts = tagged_posts(
        read_table(spark, data_dir, "posts"), prose_words("text").alias("words")
    )
    with Scratch(spark, "context") as scratch:
        tags, pairs = count_tag_words(
            scratch.store(posts.drop("ts")), min_posts, 2, scratch
        )
        score = col("shared").cast("double") * col("shared") / col("word_posts")
        scores = pairs.where(col("shared") >= 2).withColumn("score", score)
        top_words = top_k_per_group(
            scores, ["cohort"], order_by_count("score", "word"), k
        ).join(tags, "cohort")
        return materialize(
            top_words.select("tag", "rank", "word", "shared", "score"), "context"
        )
