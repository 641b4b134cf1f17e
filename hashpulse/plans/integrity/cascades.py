"""Trace reposts to their origin to distinguish one viral post from many independent ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, min_by, struct, when

from hashpulse.functions.periods import MINUTE, period_end
from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.graphs import find_roots
from hashpulse.operators.ranking import REPORT_SIZE, order_by_count, top_k_per_group
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize


def _has_parent() -> Column:
    return col("parent") < col("node")


def _resolve_parent_cascades(
    posts: DataFrame, repost_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Resolve the root, depth and cascade size of each post that was reposted."""
    parents = scratch.store(posts.join(repost_counts.toDF("node", "reposts"), "node"))
    parent_ids = parents.select(col("node").alias("parent"))
    edges = scratch.store(
        parents.where(_has_parent()).join(parent_ids, "parent", "left_semi")
    )
    resolved = scratch.store(
        parents.join(find_roots(edges, scratch), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .fillna({"depth": 0})
    )
    cascades = resolved.groupBy("root").agg(
        count("*").alias("parents"),
        (F.sum("reposts") + 1).alias("cascade_posts"),
        min_by("is_repost", "depth").alias("cut_off"),
    )
    enriched = salted_join(
        resolved, cascades, cascades.select("root", "parents"), spread_by="node"
    )
    return enriched.select("node", "root", "depth", "cascade_posts", "cut_off")


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's root, depth and cascade size.

    A repost's parent must be a known post with a smaller id. A cascade is ``cut_off`` if its
    root is itself a repost, meaning the true origin is unknown.

    Only posts that were reposted are traversed. Leaf posts are resolved from their parent in one
    salted join, which spreads the reposts of a viral post across many tasks.
    """
    posts = materialize(
        read_table(spark, data_dir, "posts")
        .groupBy(col("post_id").alias("node"))
        .agg(min_by("repost_of", "ts").alias("repost_of"))
        .select(
            "node",
            # A post without a parent points to itself, so null doesn't become another hot key.
            least("repost_of", "node").alias("parent"),
            col("repost_of").isNotNull().alias("is_repost"),
        ),
        "posts",
    )
    repost_counts = materialize(
        posts.where(_has_parent()).groupBy("parent").count(), "reposts"
    )
    with Scratch(spark, "ancestors") as scratch:
        parents = materialize(
            _resolve_parent_cascades(posts, repost_counts, scratch), "parents"
        )

    leaves = salted_join(
        posts.join(parents, "node", "left_anti"),
        parents.withColumnRenamed("node", "parent"),
        repost_counts,
        spread_by="node",
        how="left",
    )
    return leaves.select(
        col("node").alias("post_id"),
        coalesce("root", "node").alias("root_id"),
        coalesce(col("depth") + 1, lit(0)).alias("depth"),
        coalesce("cascade_posts", lit(1)).alias("cascade_posts"),
        coalesce("cut_off", "is_repost").alias("cut_off"),
    ).union(parents)


def repost_driven_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = 10 * MINUTE,
    k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` tags by post count per tumbling window, with their repost counts.

    ``top_parent`` is the most reposted post, with ties broken by lowest id, and ``top_reposts`` is
    its repost count. A tag with few other posts reflects one viral post rather than a topic.
    """
    repost_count = when(col("repost_of").isNotNull(), col("count")).otherwise(0)
    tag_stats = (
        explode_tags(tagged_posts(read_table(spark, data_dir, "posts"), "repost_of"))
        .groupBy(period_end("ts", seconds).alias("window_end"), "tag", "repost_of")
        .count()
        .groupBy("window_end", "tag")
        .agg(
            F.sum("count").alias("n_posts"),
            F.sum(repost_count).alias("reposts"),
            min_by("repost_of", struct(-repost_count, "repost_of")).alias("top_parent"),
            F.max(repost_count).alias("top_reposts"),
        )
    )
    top_tags = top_k_per_group(tag_stats, ["window_end"], order_by_count("n_posts"), k)
    return top_tags.select("window_end", "rank", *tag_stats.columns[1:])
