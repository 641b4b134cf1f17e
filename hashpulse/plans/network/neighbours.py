"""Find co-occurring tags. A post's tags are its distinct, lower-cased entities."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
)

from hashpulse.operators.cooccurrence import (
    TagCooccurrence,
    elements_after_position,
    count_posts_per_tag,
    tag_sets,
)
from hashpulse.operators.deliveries import explode_tags
from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize


def related_tags(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return each tag's ``k`` nearest neighbours by the Jaccard similarity of their posts."""
    scratch = Scratch(spark, "tag-sets")
    cooccurrence = TagCooccurrence(
        tag_sets(read_table(spark, data_dir, "posts"), scratch), scratch
    )
    neighbours = cooccurrence.closest(k).select(
        col("a").alias("tag"),
        col("b").alias("related_tag"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )
    order = [desc("similarity"), *order_by_count("shared", "related_tag")]
    return top_k_per_group(neighbours, ["tag"], order, k).select(
        "tag", "rank", *neighbours.columns[1:]
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``bundle`` by each tag in ``options``, keeping only later tags as candidates."""
    return (
        itemsets.select("*", posexplode("options").alias("place", "tag"))
        .withColumn("bundle", array_append("bundle", col("tag")))
        .select("bundle", elements_after_position("options").alias("options"), "posts")
        .where(size("options") > 0)
    )


def frequent_tag_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = 4,
    min_posts: int = 3,
    one_post_in: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of two to four tags in at least 3 posts and 1/2000 of tagged posts.

    Itemsets grow by one tag per iteration. Within a post, an itemset is only extended by tags that
    were frequent together with its prefix, which avoids enumerating every combination.
    """
    with Scratch(spark, "bundles") as scratch:
        sets = tag_sets(read_table(spark, data_dir, "posts"), scratch)
        (tagged_count,) = sets.agg(F.sum("posts")).first()
        min_support = max(min_posts, math.ceil((tagged_count or 0) / one_post_in))
        frequent_tags = scratch.store(
            count_posts_per_tag(sets).where(col("posts") >= min_support)
        )
        itemsets = (
            explode_tags(sets.where(size("tags") > 1))
            .join(frequent_tags, "tag", "left_semi")
            .groupBy("set_id", "posts")
            .agg(sort_array(collect_list("tag")).alias("options"))
            .withColumn("bundle", array().cast("array<string>"))
        )
        levels = []
        for _ in range(2, max_size + 1):
            extended = (
                _extend_itemsets(itemsets)
                .groupBy("bundle", "options")
                .agg(F.sum("posts").alias("posts"))
            )
            itemsets = scratch.store(extended)
            frequent_itemsets = materialize(
                itemsets.select("bundle", explode("options").alias("tag"), "posts")
                .groupBy("bundle", "tag")
                .agg(F.sum("posts").alias("support"))
                .where(col("support") >= min_support),
                "frequent",
            )
            levels.append(frequent_itemsets)
            extensions = frequent_itemsets.groupBy("bundle").agg(
                collect_list("tag").alias("viable")
            )
            candidates = array_intersect("options", "viable")
            key_counts = itemsets.groupBy("bundle").count()
            itemsets = salted_join(
                itemsets, extensions, key_counts, "options"
            ).withColumn("options", candidates)
    items = array_append("bundle", col("tag"))
    return reduce(DataFrame.union, levels).select(
        array_join(items, " ").alias("tags"), size(items).alias("n_tags"), "support"
    )
