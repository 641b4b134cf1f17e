"""Cluster hashtags by their usage pattern over time, such as spikes, ramps or steady use."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    unix_micros,
)

from hashpulse.operators.deliveries import post_tag_occurrences
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import materialize

PROFILE_BINS = 10
MAX_ATTEMPTS = 10


def usage_profiles(occurrences: DataFrame, min_uses: int) -> DataFrame:
    """Return each tag's count ``n`` and ``profile``, a normalized histogram over its lifespan."""
    events = occurrences.select("tag", "post_id", unix_micros("ts").alias("at"))
    tag_stats = events.groupBy("tag").agg(
        count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    frequent_tags = materialize(tag_stats.where(col("n") >= min_uses), "lives")
    lifespans = frequent_tags.where(col("first") < col("last"))
    bin_index = least(
        expr(f"(at - first) * {PROFILE_BINS} div (last - first)"), lit(PROFILE_BINS - 1)
    )
    shares = [count_if(bin_index == index) / col("n") for index in range(PROFILE_BINS)]
    joined = salted_join(
        events, lifespans, frequent_tags.select("tag", "n"), spread_by="post_id"
    )
    return joined.groupBy("tag", "n").agg(array(*shares).alias("profile"))


def assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster`` using k-means. No cluster is empty if there are enough distinct profiles."""
    features = array_to_vector(col("profile"))
    distinct_profiles = (
        profiles.groupBy("profile").count().withColumn("features", features)
    )
    k = distinct_profiles.limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    # K-means occasionally leaves a cluster empty, so retry with a different seed.
    k_means = KMeans(k=k, maxIter=100, weightCol="count", predictionCol="cluster")
    for seed in range(MAX_ATTEMPTS):
        model = k_means.setSeed(seed).fit(distinct_profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"k-means found no {k} clusters in {MAX_ATTEMPTS} attempts")


def tag_shape_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, min_uses: int = 10
) -> DataFrame:
    """Return each tag's usage profile cluster and its Euclidean distance from the centroid."""
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"))
    tags = assign_clusters(
        materialize(usage_profiles(occurrences, min_uses), "profiles"), clusters
    )
    shares = [col("profile")[index] for index in range(PROFILE_BINS)]
    centroids = tags.groupBy("cluster").agg(array(*map(avg, shares)).alias("mean"))
    squared_diffs = [
        (share - col("mean")[index]) ** 2 for index, share in enumerate(shares)
    ]
    distance = sqrt(reduce(add, squared_diffs)).alias("distance")
    # The centroids are small enough to broadcast: one short row per cluster.
    return tags.join(broadcast(centroids), "cluster").select(
        "tag", "n", "cluster", distance
    )
