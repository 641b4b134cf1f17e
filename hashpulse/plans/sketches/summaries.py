"""Approximate aggregations and sampling over stored posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from hashpulse.functions.periods import (
    HOUR,
    MINUTE,
    period_end,
    period_start,
    seconds_between,
)
from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.ranking import top_k_per_group
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import store_result

# 2^13 HyperLogLog registers: at most 8 KiB, for a standard error of 1.1%.
REGISTER_BITS = 13
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def reach_summaries(posts: DataFrame) -> DataFrame:
    """Return ``n_posts`` and a mergeable HyperLogLog sketch of ``authors`` per tag and hour."""
    return (
        explode_tags(tagged_posts(posts, "user_id"))
        .groupBy("tag", period_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_posts"),
            hll_sketch_agg("user_id", REGISTER_BITS).alias("authors"),
        )
    )


def approx_tag_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate hourly and cumulative distinct authors per tag from stored sketches."""
    summaries = store_result(
        reach_summaries(read_table(spark, data_dir, "posts")), output_dir
    )
    cumulative_sketch = hll_union_agg("authors").over(
        Window.partitionBy("tag").orderBy("hour_start")
    )
    return summaries.select(
        "tag",
        "hour_start",
        "n_posts",
        hll_sketch_estimate("authors").alias("authors_in_hour"),
        hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, *, seconds: int = 10 * MINUTE
) -> DataFrame:
    """Estimate post arrival delay quantiles per ten-minute window, for tuning allowed lateness."""
    delay = seconds_between("created_at", "ts")
    quantiles = percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "posts")
        .groupBy(period_end("ts", seconds).alias("window_end"))
        .agg(
            count("*").alias("deliveries"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(delay).alias("max_delay"),
        )
    )


def sample_posts_per_tag(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = 0
) -> DataFrame:
    """Sample ``k`` posts per tag by lowest hash, which is unbiased and deterministic."""
    posts = explode_tags(tagged_posts(read_table(spark, data_dir, "posts"), "text"))
    sample_hash = xxhash64(lit(seed), "tag", "post_id")
    return (
        top_k_per_group(posts, ["tag"], [sample_hash, "post_id"], k)
        .withColumn(
            "sample_no", row_number().over(Window.partitionBy("tag").orderBy("post_id"))
        )
        .join(posts.groupBy("tag").agg(count("*").alias("tag_posts")), "tag")
        .select("tag", "sample_no", "post_id", "text", "tag_posts")
    )
