"""Suggest hashtags for a text, using word-tag associations learned from tagged posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, ceil, col, explode, size, when

from hashpulse.functions.text import distinct_words, remove_tokens_containing
from hashpulse.operators.deliveries import deduplicate_posts, tagged_posts
from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.operators.skew import salted_join
from hashpulse.operators.tag_words import count_tag_words
from hashpulse.plans.models.holdout import holdout_cutoff
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize

NUMBER_SIGNS = ["#", "\N{FULLWIDTH NUMBER SIGN}"]
# Sentinel word appended to every text. It votes for the most frequent tags.
WILDCARD_WORD = ""
# Pseudo-count of posts without the tag, which shrinks a rare word's votes towards zero.
SHRINKAGE = 3
# Minimum share of a word's posts that a tag needs to get its vote. Bounds the tags per word.
MIN_SHARE = 0.02
# Votes are scaled to integers so their sum is independent of aggregation order.
VOTE_SCALE = 10**9


def learn_votes(posts: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Compute each ``word``'s ``vote`` for a ``tag``: the smoothed P(tag | word), squared.

    Squaring lets one specific word outweigh several generic ones. A word only votes for tags whose
    probability it lifts well above their base rate.
    """
    tags, pairs = count_tag_words(
        scratch.store(posts.where(size("tags") > 0)), 1, 1, scratch
    )
    is_wildcard = col("word") == WILDCARD_WORD
    share = col("shared") / (col("word_posts") + SHRINKAGE)
    frequent_pairs = pairs.where(
        is_wildcard | ((col("shared") >= 2) & (share >= MIN_SHARE))
    )
    shares = scratch.store(frequent_pairs.withColumn("share", share))
    (tagged_count,) = shares.agg(F.max("word_posts")).first()
    # All tags in a cohort get equal votes, so only its first k can ever be suggested.
    candidates = shares.join(
        top_k_per_group(tags.drop("posts"), ["cohort"], ["tag"], k), "cohort"
    )
    high_lift = candidates.where(
        col("share") > 1.5 * (col("posts") / ((tagged_count or 0) + SHRINKAGE))
    )
    selected = high_lift.union(
        candidates.where(is_wildcard).orderBy(*order_by_count("share")).limit(k)
    )
    return selected.select(
        "word", "tag", ceil(col("share") ** 2 * VOTE_SCALE).alias("vote")
    )


def suggest_tags(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Suggest ``k`` tags for each post in the last 30 minutes, from its text with tags removed."""
    raw_posts = read_table(spark, data_dir, "posts")
    words = array_append(
        distinct_words(remove_tokens_containing("text", NUMBER_SIGNS)), WILDCARD_WORD
    )
    is_holdout = col("ts") >= holdout_cutoff(raw_posts)
    train_posts = tagged_posts(raw_posts.where(~is_holdout), words.alias("words"))
    query_posts = deduplicate_posts(raw_posts, when(is_holdout, words).alias("words"))
    with Scratch(spark, "suggestions") as scratch:
        votes = scratch.store(learn_votes(train_posts, k, scratch))
        post_words = scratch.store(
            query_posts.select("post_id", explode("words").alias("word"))
        )
        post_votes = salted_join(
            post_words, votes, post_words.groupBy("word").count(), spread_by="post_id"
        )
        scores = post_votes.groupBy("post_id", "tag").agg(F.sum("vote").alias("votes"))
        top_tags = top_k_per_group(scores, ["post_id"], order_by_count("votes"), k)
        return materialize(top_tags.select("post_id", "rank", "tag"), "suggestions")
