"""Recommend hashtags to accounts using item-based collaborative filtering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
)

from hashpulse.functions.periods import MINUTE, seconds_between
from hashpulse.operators.cooccurrence import (
    TILE_SIZE,
    symmetrize_pairs,
    narrow_set_pairs,
)
from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.ranking import (
    REPORT_SIZE,
    RangePartitionedRows,
    order_by_count,
    top_k_per_group,
)
from hashpulse.operators.skew import salted_join
from hashpulse.plans.models.holdout import holdout_cutoff
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize

# An account's latest use of a tag adds to its popularity, decaying exponentially to a baseline.
HALF_LIFE = 5 * MINUTE
BASELINE_POPULARITY_WEIGHT = 0.02
# Number of neighbours each tag votes for, and of popular tags that get a vote from every account.
MAX_NEIGHBOURS = 50
# Weight of popularity votes relative to neighbour votes.
POPULARITY_VOTE_WEIGHT = 0.3
# Pseudo-count of accounts with no other tags, which shrinks a rare tag's votes towards zero.
SHRINKAGE = 10
# Fixed-point weights (millionths) make sums independent of aggregation order.
FIXED_POINT_SCALE = 10**6


def _to_fixed_point(value: Column) -> Column:
    return ceil(value * FIXED_POINT_SCALE)


def _neighbour_votes(
    profiles: DataFrame, tag_stats: DataFrame, mean_recency: float
) -> DataFrame:
    """Compute each tag ``a``'s ``vote`` for tags its accounts also use, boosted by recency."""
    grouped = narrow_set_pairs(profiles).groupBy("a", "b")
    pairs = grouped.agg(
        count("*").alias("n"), F.sum(_to_fixed_point(1 / size("tags"))).alias("weight")
    )
    recency_boost = sqrt(col("heat") / col("accounts") / mean_recency)
    account_counts = tag_stats.select("tag", "accounts")
    source_tags = account_counts.toDF("a", "accounts")
    candidates = tag_stats.select("tag", recency_boost.alias("rising"))
    edges = symmetrize_pairs(pairs.where("n >= 2")).withColumnRenamed("b", "tag")
    joined = salted_join(
        salted_join(edges, source_tags, source_tags, "tag"),
        candidates,
        account_counts,
        "a",
    )
    vote = (
        col("weight")
        / FIXED_POINT_SCALE
        / (col("accounts") + SHRINKAGE)
        * col("rising")
    )
    votes = joined.select("a", "tag", vote.alias("vote"))
    return top_k_per_group(votes, ["a"], order_by_count("vote"), MAX_NEIGHBOURS).drop(
        "rank"
    )


def _popularity_votes(
    user_tags: DataFrame, ranked_tags: DataFrame, k: int
) -> DataFrame:
    """Return votes for enough popular tags to leave ``k`` after excluding an account's own."""
    depths = user_tags.groupBy("user_id").agg(
        (count("*") + max(k, MAX_NEIGHBOURS)).alias("depth")
    )
    user_ranks = depths.select(
        "user_id", explode(sequence(lit(1), "depth")).alias("place")
    )
    candidates = salted_join(
        user_ranks, ranked_tags, user_ranks.groupBy("place").count(), "user_id"
    )
    return candidates.select("user_id", "tag", "vote")


def recommend_tags_to_accounts(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Recommend ``k`` tags each account hasn't used, holding out the last 30 minutes.

    An account's profile is capped at its 32 most used tags, so accounts that repost everything
    don't link unrelated tags. Profile tags vote for their neighbours; popular tags fill the rest.
    """
    posts = read_table(spark, data_dir, "posts")
    cutoff = holdout_cutoff(posts)
    occurrences = explode_tags(tagged_posts(posts.where(col("ts") < cutoff), "user_id"))
    with Scratch(spark, "recommendations") as scratch:
        usage_aggs = count("*").alias("n"), F.max("ts").alias("ts")
        user_tags = scratch.store(
            occurrences.groupBy("user_id", "tag").agg(*usage_aggs)
        )
        recency_weight = _to_fixed_point(
            F.pow(0.5, seconds_between("ts", cutoff) / HALF_LIFE)
            + BASELINE_POPULARITY_WEIGHT
        )
        tag_aggs = count("*").alias("accounts"), F.sum(recency_weight).alias("heat")
        tag_stats = scratch.store(user_tags.groupBy("tag").agg(*tag_aggs))
        user_tag_count, total_popularity = (
            total or 1 for total in tag_stats.groupBy().sum("accounts", "heat").first()
        )

        profile_tags = top_k_per_group(
            user_tags, ["user_id"], [desc("n"), *order_by_count("ts")], TILE_SIZE
        )
        profile_size = count("*").over(Window.partitionBy("user_id")).alias("width")
        profile_tags = scratch.store(
            profile_tags.select("user_id", col("tag").alias("a"), profile_size)
        )
        profiles = profile_tags.groupBy("user_id").agg(
            sort_array(collect_list("a")).alias("tags")
        )
        votes = scratch.store(
            _neighbour_votes(profiles, tag_stats, total_popularity / user_tag_count)
        )
        user_votes = salted_join(
            profile_tags, votes, profile_tags.groupBy("a").count(), "user_id"
        )

        by_popularity = RangePartitionedRows(tag_stats, order_by_count("heat"), scratch)
        popularity_vote = (
            POPULARITY_VOTE_WEIGHT * col("heat") / total_popularity
        ).alias("vote")
        ranked_tags = by_popularity.rows.select(
            by_popularity.position().alias("place"), "tag", popularity_vote
        )
        scores = (
            _popularity_votes(user_tags, ranked_tags, k)
            .union(user_votes.select("user_id", "tag", col("vote") / sqrt("width")))
            .groupBy("user_id", "tag")
            .agg(F.sum(_to_fixed_point(col("vote"))).alias("score"))
            .join(user_tags, ["user_id", "tag"], "left_anti")
        )
        top_tags = top_k_per_group(scores, ["user_id"], order_by_count("score"), k)
        return materialize(top_tags.select("user_id", "rank", "tag"), "recommendations")
