"""Compare trends across the three sources and identify which source detects each first."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hashpulse.functions.periods import MINUTE, period_start, seconds_between
from hashpulse.operators.deliveries import raw_tag_occurrences, source_texts
from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.sources.tables import INPUTS, read_table


def _top_tags_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per ``source`` and minute, including redeliveries."""
    texts = source_texts(*[read_table(spark, data_dir, source) for source in INPUTS])
    source_dfs = [df.withColumn("source", lit(name)) for name, df in texts.items()]
    occurrences = raw_tag_occurrences(
        reduce(DataFrame.union, source_dfs), "text", "source"
    )
    counts = occurrences.groupBy(
        period_start("ts", MINUTE).alias("minute_start"), "source", "tag"
    ).count()
    return top_k_per_group(counts, ["minute_start", "source"], order_by_count("count"))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-minute overlap of the top ten tags for each pair of sources."""

    def collect_top_tags(source: str) -> Column:
        ranked_tags = collect_list(when(col("source") == source, struct("rank", "tag")))
        return sort_array(ranked_tags)["tag"].alias(source)

    def compare_sources(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            size(a).alias("size_a"),
            size(b).alias("size_b"),
            size(array_intersect(a, b)).alias("shared"),
            get(a, 0).eqNullSafe(get(b, 0)).alias("same_leader"),
        )

    comparisons = array(
        *[compare_sources(a, b) for a, b in combinations(sorted(INPUTS), 2)]
    )
    return (
        _top_tags_by_source(spark, data_dir)
        .groupBy("minute_start")
        .agg(*map(collect_top_tags, INPUTS))
        .select("minute_start", inline(comparisons))
        .where(col("size_a") + col("size_b") > 0)
    )


def trend_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's lag behind the earliest, for tags in several sources' top ten.

    Rankings are per minute. The result shows which source to monitor for early warnings.
    """
    tag_window = Window.partitionBy("tag")
    lag_seconds = seconds_between(
        F.min("first_minute").over(tag_window), "first_minute"
    )
    return (
        _top_tags_by_source(spark, data_dir)
        .groupBy("tag", "source")
        .agg(
            F.min("minute_start").alias("first_minute"),
            count("*").alias("minutes_listed"),
            F.min("rank").alias("best_rank"),
        )
        .withColumn("minutes_behind", floor(lag_seconds / MINUTE))
        .withColumn("sources", count("*").over(tag_window))
        .where(col("sources") > 1)
    )
