"""Rankings and counts of tags in deduplicated posts, by tumbling window, language and location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from hashpulse.functions.periods import DAY, HOUR, MINUTE, period_end, period_start
from hashpulse.functions.text import hashtags
from hashpulse.operators.deliveries import (
    explode_tags,
    explode_tags_with_first_flag,
    deduplicate_posts,
    post_tag_occurrences,
)
from hashpulse.operators.ranking import (
    REPORT_SIZE,
    RangePartitionedRows,
    order_by_count,
    top_k_per_group,
    top_k_with_total,
)
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, store_result

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def overall_tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's all-time rank and the cumulative share of occurrences up to that rank."""
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"))
    counts = occurrences.groupBy("tag").agg(count("*").alias("n"))
    ordered = RangePartitionedRows(counts, order_by_count(), Scratch(spark, "ranking"))
    cumulative_count, total = ordered.running_sum("n")
    return ordered.rows.select(
        "tag",
        ordered.position().alias("rank"),
        "n",
        (cumulative_count / total).alias("cumulative_share"),
    )


def top_tags_by_language(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = 10 * MINUTE,
    k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` tags per language and window, with the language's share of each tag's count."""
    primary_lang = lower(substring_index("lang", "-", 1))
    lang_code = (
        when(primary_lang != "", primary_lang).otherwise("und").alias("lang_code")
    )
    counts = (
        post_tag_occurrences(read_table(spark, data_dir, "posts"), lang_code)
        .groupBy(period_end("ts", seconds).alias("window_end"), "lang_code", "tag")
        .agg(count("*").alias("n"))
    )
    tag_totals = counts.groupBy("window_end", "tag").agg(F.sum("n").alias("everywhere"))
    lang_share = (col("n") / col("everywhere")).alias("lang_share")
    return (
        top_k_per_group(counts, ["window_end", "lang_code"], order_by_count(), k)
        .join(tag_totals, ["window_end", "tag"])
        .select("window_end", "lang_code", "rank", "tag", "n", lang_share)
    )


def top_tags_by_place(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the hourly top ``k`` tags per one-degree grid cell, excluding (0, 0) as unknown."""
    lat, lon = col("geo.lat"), col("geo.lon")
    has_valid_location = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    # Most posts have no location, so skip hashtag extraction for them.
    tags = when(has_valid_location, hashtags("text")).alias("tags")
    counts = (
        explode_tags(
            deduplicate_posts(read_table(spark, data_dir, "posts"), "geo", tags)
        )
        .groupBy(
            period_start("ts", HOUR).alias("hour_start"),
            floor(lat).cast("int").alias("cell_lat"),
            floor(lon).cast("int").alias("cell_lon"),
            "tag",
        )
        .agg(count("*").alias("n"))
    )
    return top_k_with_total(counts, ["hour_start", "cell_lat", "cell_lon"], k)


def tag_count_rollups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return each tag's occurrence, post and author counts by minute, hour and day.

    An author is counted only in the first minute they use the tag in each period, which makes the
    distinct author counts additive too.
    """
    posts = read_table(spark, data_dir, "posts")
    tagged_posts = deduplicate_posts(posts, "user_id", hashtags("text").alias("tags"))
    author_day_window = Window.partitionBy(
        "tag", "user_id", period_start("minute", DAY)
    ).orderBy("minute")

    def build_partial_aggregate(grain: str, seconds: int) -> Column:
        start = period_start("minute", seconds)
        new_authors = count("*") - count_if(col("minute_before") >= start)
        return struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            new_authors.alias("n_authors"),
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_posts")]
    rollups = (
        explode_tags_with_first_flag(tagged_posts)
        .groupBy("tag", "user_id", period_start("ts", MINUTE).alias("minute"))
        .agg(count("*").alias("n"), count_if("first").alias("n_posts"))
        .withColumn("minute_before", lag("minute").over(author_day_window))
        .groupBy("tag", "minute")
        .agg(
            *sum_exprs,
            array([build_partial_aggregate(*grain) for grain in GRAINS.items()]).alias(
                "parts"
            )
        )
        .select("*", inline("parts"))
        .groupBy("grain", "period_start", "tag")
        .agg(*sum_exprs, F.sum("n_authors").alias("n_authors"))
    )
    return store_result(rollups, output_dir, partition_by=["grain"])
