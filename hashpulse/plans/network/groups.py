"""Group tags by connected components of high-similarity edges and by community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from hashpulse.operators.cooccurrence import TagCooccurrence, symmetrize_pairs, tag_sets
from hashpulse.operators.graphs import communities, connected_components
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize


def tag_components(
    spark: SparkSession, data_dir: str, *, one_post_in: int = 20
) -> DataFrame:
    """Find connected components, linking tags with 2+ shared posts and Jaccard index >= 1/20."""
    with Scratch(spark, "components") as scratch:
        cooccurrence = TagCooccurrence(
            tag_sets(read_table(spark, data_dir, "posts"), scratch), scratch
        )
        # A tag linked to any cohort member also links to the least used, preserving connectivity.
        edges = cooccurrence.closest(1).where(
            col("shared") * one_post_in >= col("either")
        )
        nodes = cooccurrence.link_counts(one_post_in).withColumnRenamed("tag", "node")
        members = materialize(connected_components(nodes, edges, scratch), "components")
    sizes = members.groupBy("root").agg(count("*").alias("component_size"))
    return salted_join(members, sizes, sizes, spread_by="node").select(
        col("node").alias("tag"),
        col("root").alias("component"),
        "component_size",
        "links",
    )


def _tag_set_edges(sets: DataFrame) -> DataFrame:
    """Build bipartite edges between each multi-tag set and its tags, weighted by post count.

    This avoids enumerating tag pairs. Set IDs contain a capital letter, so never collide with tags.
    """
    set_node = concat(lit("Post "), xxhash64("tags"))
    edges = sets.where(size("tags") > 1).select(explode("tags"), set_node, "posts")
    return symmetrize_pairs(edges.toDF("a", "b", "weight"))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all co-occurring tags into communities with high modularity.

    Each community is named after its most connected tag. Popular tags don't merge communities,
    because modularity only counts edge weight above what node degrees alone would predict.
    """
    with Scratch(spark, "communities") as scratch:
        edges = scratch.store(
            _tag_set_edges(tag_sets(read_table(spark, data_dir, "posts"), scratch))
        )
        tags = communities(edges, scratch).where(~col("node").startswith("Post "))
        members = materialize(tags, "communities")
    summary = members.groupBy("root").agg(
        min_by("node", struct(-col("volume"), "node")).alias("community"),
        count("*").alias("community_size"),
    )
    labelled = salted_join(
        members, summary, summary.select("root", "community_size"), spread_by="node"
    )
    return labelled.select(col("node").alias("tag"), "community", "community_size")
