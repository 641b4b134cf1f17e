"""Find hashtags with similar word contexts, whether or not they co-occur in a post."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    log,
    log1p,
    pandas_udf,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from hashpulse.functions.text import prose_words
from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.nearest import find_nearest_tags
from hashpulse.operators.skew import salted_join
from hashpulse.operators.tag_words import count_tag_words
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize, store_result

DIMENSIONS = 256
# A word that appears in only one post can't link tags that never co-occur.
MIN_WORD_POSTS = 2


def _to_dense_vector(sparse_entries: Column) -> Column:
    """Convert an array of ``(dimension, weight)`` entries to a dense vector."""

    @pandas_udf("array<float>")
    def densify(dimensions: pd.Series, weights: pd.Series) -> pd.Series:
        matrix = np.zeros((len(dimensions), DIMENSIONS), np.float32)
        row_indices = np.arange(len(dimensions)).repeat(dimensions.map(len))
        matrix[row_indices, np.concatenate(dimensions.tolist())] = np.concatenate(
            weights.tolist()
        )
        return pd.Series(list(matrix))

    return densify(sparse_entries["dimension"], sparse_entries["weight"])


def tag_vectors(posts: DataFrame, min_posts: int, scratch: Scratch) -> DataFrame:
    """Return each tag's ``posts`` count and a feature ``vector`` of its associated words.

    Words are weighted by positive pointwise mutual information (PMI) with the tag, damped for low
    counts. Signed feature hashing maps them to dimensions, roughly preserving cosine similarity.
    """
    tags, pairs = count_tag_words(posts, min_posts, MIN_WORD_POSTS, scratch)
    pmi = log(col("shared") / col("posts") * posts.count() / col("word_posts"))
    sign = when(xxhash64("word") < 0, -1).otherwise(1)
    # Fixed-point weights (thousandths) make the sum independent of aggregation order.
    weight = floor(1000 * pmi * log1p("shared")) * sign
    return (
        pairs.where(pmi > 0)
        .groupBy("cohort", pmod(F.hash("word"), lit(DIMENSIONS)).alias("dimension"))
        .agg(F.sum(weight).alias("weight"))
        .where(col("weight") != 0)
        .groupBy("cohort")
        .agg(collect_list(struct("dimension", "weight")).alias("cells"))
        .join(tags, "cohort")
        .select("tag", "posts", _to_dense_vector(col("cells")).alias("vector"))
    )


def _count_shared_posts(posts: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    """Count the posts containing both tags, for each co-occurring pair in ``similar_pairs``."""
    post_tags = explode_tags(posts.where(size("tags") > 1).select("post_id", "tags"))
    return (
        salted_join(
            post_tags,
            similar_pairs,
            post_tags.groupBy("tag").count(),
            spread_by="post_id",
        )
        .join(post_tags.toDF("post_id", "similar_tag"), ["post_id", "similar_tag"])
        .groupBy("tag", "similar_tag")
        .agg(count("*").alias("shared_posts"))
    )


def similar_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    min_posts: int = 1,
    k: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each tag with context words, and shared post counts.

    The tag vectors are also stored as a table for downstream use.
    """
    posts = tagged_posts(
        read_table(spark, data_dir, "posts"), prose_words("text").alias("words")
    )
    with Scratch(spark, "likeness") as scratch:
        posts = scratch.store(posts.where(size("tags") > 0).drop("ts"))
        vectors = store_result(tag_vectors(posts, min_posts, scratch), output_dir)
        neighbours = scratch.store(find_nearest_tags(vectors, k, scratch))
        result = (
            neighbours.join(
                _count_shared_posts(posts, neighbours), ["tag", "similar_tag"], "left"
            )
            .fillna({"shared_posts": 0})
            .select("tag", "rank", "similar_tag", "similarity", "shared_posts")
        )
        return materialize(result, "similar-tags")
