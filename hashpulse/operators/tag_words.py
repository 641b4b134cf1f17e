"""Tag-word co-occurrence counts that avoid a cross product of each post's tags and words.

Tags that appear in exactly the same posts form a *cohort* and have identical counts. Words are only
joined to cohorts, after rare tags and words are filtered out. A post with thousands of unique tags
therefore costs one row per word. If many cohorts remain, salting spreads its words across tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    lit,
    size,
    xxhash64,
)

from hashpulse.operators.deliveries import explode_tags
from hashpulse.operators.skew import salted_join
from hashpulse.storage.scratch import Scratch


class TagWordCounts(NamedTuple):
    """Post counts. Both DataFrames read from the scratch directory used to build them.

    Attributes:
        tags: One row per ``tag``, with its ``cohort`` and post count (``posts``).
        pairs: One row per co-occurring ``cohort`` and ``word``, with post counts for the cohort
            (``posts``), the word (``word_posts``) and both together (``shared``).
    """

    tags: DataFrame
    pairs: DataFrame


def count_tag_words(
    posts: DataFrame, min_tag_posts: int, min_word_posts: int, scratch: Scratch
) -> TagWordCounts:
    """Count tag-word co-occurrences.

    ``posts`` must be materialized, with ``post_id`` and arrays of distinct ``tags`` and ``words``.
    """
    occurrences = explode_tags(
        posts.select("post_id", "tags", size("words").alias("n_words"))
    )
    cohort_hashes = [bit_xor(xxhash64(lit(seed), "post_id")) for seed in (1, 2)]
    counts = occurrences.groupBy("tag").agg(
        concat_ws(" ", *cohort_hashes).alias("cohort"), count("*").alias("posts")
    )
    tags = scratch.store(counts.where(col("posts") >= min_tag_posts))
    representative_tags = tags.groupBy("cohort", "posts").agg(F.min("tag").alias("tag"))
    cohorts = scratch.store(
        salted_join(
            occurrences, representative_tags, tags.select("tag", "posts"), "post_id"
        )
    )

    def explode_words(df: DataFrame) -> DataFrame:
        return df.select("post_id", explode("words").alias("word"))

    counts = explode_words(posts).groupBy("word").agg(count("*").alias("word_posts"))
    frequent_words = scratch.store(counts.where(col("word_posts") >= min_word_posts))
    words = salted_join(
        explode_words(posts.where(size("tags") > 0)),
        frequent_words,
        frequent_words,
        "post_id",
    )
    pairs_per_post = cohorts.groupBy("post_id").agg(F.sum("n_words").alias("pairs"))
    cooccurrences = salted_join(
        words, cohorts.select("post_id", "cohort", "posts"), pairs_per_post, "word"
    )
    pairs = cooccurrences.groupBy("cohort", "posts", "word", "word_posts").agg(
        count("*").alias("shared")
    )
    return TagWordCounts(tags, pairs)
