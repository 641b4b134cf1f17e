"""Extract and reconcile the two representations of a post's hashtags: tokens and entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from hashpulse.functions.text import entities_in, normalize_tag, hashtags, tokens
from hashpulse.operators.deliveries import deduplicate_posts, post_tag_occurrences
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import store_result

# Suffix that the post service appends to truncated text.
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"


def build_tag_occurrences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store and return every tag occurrence in every delivery, with its token position."""
    exploded_tokens = posexplode(tokens("text")).alias("token_no", "tag")
    occurrences = (
        read_table(spark, data_dir, "posts")
        .where(col("text").contains("#"))
        .select("post_id", "ts", exploded_tokens)
        .where(col("tag").startswith("#"))
    )
    return store_result(occurrences, output_dir)


def extract_hashtag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's service-supplied entities, falling back to those parsed from its text."""
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        coalesce("hashtag_entities", entities_in("text")).alias("entities"),
        col("hashtag_entities").isNotNull().alias("supplied"),
    )
    entities = posexplode("entities").alias("entity_no", "entity")
    return posts.select("post_id", entities, "supplied")


def entity_token_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per tag between space-delimited tokens and service-supplied entities."""
    entity_names = array_compact("hashtag_entities")
    entity_tags = transform(entity_names, lambda name: concat(lit("#"), name))
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        coalesce(hashtags("text"), array()).alias("tokens"),
        entity_tags.alias("entities"),
    )
    categories = {
        "in_both": array_intersect("tokens", "entities"),
        "token_only": array_except("tokens", "entities"),
        "entity_only": array_except("entities", "tokens"),
    }
    return (
        posts.dropna(subset="entities")
        .select(posexplode(array(*categories.values())).alias("side", "tags"))
        .select("side", explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(
            *[
                count_if(col("side") == index).alias(name)
                for index, name in enumerate(categories)
            ]
        )
        .where(col("token_only") + col("entity_only") > 0)
    )


def repair_truncated_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tags truncated at the end of a repost's text (``stump``) to their full ``tag``.

    Reports count a truncated tag as a separate tag. The full tag is recovered from the post's
    entities, and is null unless exactly one entity matches the truncated prefix.
    """
    last_token = substring_index("text", " ", -1)
    is_truncated = last_token.startswith("#") & last_token.endswith(ELLIPSIS)
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        when(is_truncated, last_token).alias("stump"),
        when(is_truncated, array_distinct("hashtag_entities")).alias("entities"),
    )
    prefix = substring("stump", 2, length("stump") - 2)
    matches = F.filter("entities", lambda entity: entity.startswith(prefix))
    full_tag = when(size(matches) == 1, concat(lit("#"), get(matches, 0)))
    return (
        posts.dropna(subset="stump")
        .groupBy("stump", full_tag.alias("tag"))
        .agg(count("*").alias("n_posts"))
    )


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags after merging their case, accent-encoding and punctuation variants."""
    variants = (
        post_tag_occurrences(read_table(spark, data_dir, "posts"))
        .groupBy("tag")
        .count()
    )
    # Dropping empty strings with a filter would make Spark evaluate the Python UDF twice per tag.
    normalized_tag = explode(array_remove(array(normalize_tag("tag")), ""))
    return (
        variants.withColumn("folded", normalized_tag)
        .groupBy("folded")
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("variants"),
            min_by("tag", struct(-col("count"), "tag")).alias("main_variant"),
            F.max("count").alias("main_n"),
        )
    )
