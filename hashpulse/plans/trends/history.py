"""Batch analysis of hashtag trends over the stored posts, deduplicated by post."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hashpulse.functions.periods import HOUR, period_end_seconds, period_start
from hashpulse.operators.deliveries import post_tag_occurrences
from hashpulse.operators.ranking import REPORT_SIZE, order_by_count
from hashpulse.operators.skew import salted_join
from hashpulse.operators.windows import (
    FEED_WINDOWS,
    LAST_MINUTE,
    SlidingWindows,
    sum_overlapping_spans,
    aggregate_panes,
    pane_counts,
    panes_to_spans,
    streak,
    tag_spans,
    top_k_per_window,
)
from hashpulse.sources.tables import read_table

SLIDE = LAST_MINUTE.slide
WINDOW_CHOICES = SlidingWindows((10, 30, 60, 300), SLIDE)


def _minute_reports(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"))
    return top_k_per_window(
        tag_spans(occurrences, LAST_MINUTE), SLIDE, order_by_count(), k=k
    )


def rising_tags(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank tags every 5 seconds by how far their 10-second rate exceeds their 1-minute rate."""
    panes = pane_counts(
        post_tag_occurrences(read_table(spark, data_dir, "posts")), SLIDE
    )
    count_cols = {
        f"n{length}": when(col("window_seconds") == length, col("n")).otherwise(0)
        for length in (10, 60)
    }
    rising = (
        sum_overlapping_spans(
            panes_to_spans(panes, FEED_WINDOWS).withColumns(count_cols),
            ["tag"],
            list(count_cols),
        )
        .withColumns({"excess": 6 * col("n10") - col("n60"), "window_seconds": lit(10)})
        .where((col("n10") >= 2) & (col("excess") > 0))
    )
    top_tags = top_k_per_window(rising, SLIDE, order_by_count("excess"), k=k)
    return top_tags.select("window_end", "rank", "tag", "n10", "n60", "excess")


def _previous_and_current_ranks(reports: DataFrame) -> DataFrame:
    """Return the previous and current rank per window and tag, null where unranked."""
    # Emit each rank twice: as new_rank in its own report and as old_rank in the next.
    report_offset = explode(lit([0, SLIDE])).alias("ahead")
    report_end = timestamp_seconds(unix_seconds("window_end") + col("ahead"))
    return (
        reports.select("*", report_offset)
        .groupBy("window_seconds", report_end.alias("window_end"), "tag")
        .agg(
            F.max(when(col("ahead") > 0, col("rank"))).alias("old_rank"),
            F.max(when(col("ahead") == 0, col("rank"))).alias("new_rank"),
        )
    )


def rank_movements(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the entries, exits and rank changes between consecutive 1-minute top-k reports."""
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    ranks = _previous_and_current_ranks(_minute_reports(spark, data_dir, k)).drop(
        "window_seconds"
    )
    return ranks.where(~old_rank.eqNullSafe(new_rank)).withColumn("movement", movement)


def top_ten_turnover(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Compute top-k turnover per hour and candidate window length.

    ``turnover`` is the fraction of ranked tags that weren't in the report 5 seconds earlier. Use it
    to choose the shortest window that keeps a leaderboard stable enough to read.
    """
    spans = tag_spans(
        post_tag_occurrences(read_table(spark, data_dir, "posts")), WINDOW_CHOICES
    )
    old_rank = col("old_rank")
    is_leader = col("new_rank") == 1
    return (
        _previous_and_current_ranks(
            top_k_per_window(spans, SLIDE, order_by_count(), k=k)
        )
        .dropna(subset="new_rank")
        .groupBy("window_seconds", period_start("window_end", HOUR).alias("hour_start"))
        .agg(
            count_if(is_leader).alias("reports"),
            count_if(old_rank.isNull()).alias("entries"),
            count_if(is_leader & ~old_rank.eqNullSafe(1)).alias("new_leaders"),
            (count_if(old_rank.isNull()) / count("*")).alias("turnover"),
        )
    )


def top_ten_streaks(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Return each tag's streaks of consecutive appearances in the 1-minute top-k reports."""
    return (
        _minute_reports(spark, data_dir, k)
        .withColumn("streak", streak(SLIDE))
        .groupBy("tag", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("reports"),
            F.min("rank").alias("best_rank"),
            F.max("n").alias("peak_n"),
        )
        .drop("streak")
    )


def _median_use_time(occurrences: DataFrame, panes: DataFrame) -> DataFrame:
    """Compute each tag's median occurrence time, ``half_ts``, sorting only the median's pane."""
    preceding_count = F.sum("n").over(
        Window.partitionBy("tag").orderBy("pane_end")
    ) - col("n")
    median_rank = ceil(F.sum("n").over(Window.partitionBy("tag")) / 2)
    median_panes = (
        panes.withColumn("place", median_rank - preceding_count)
        .where(col("place").between(1, col("n")))
        .select("tag", "pane_end", "place")
    )
    with_pane = occurrences.select(
        "tag", "ts", "post_id", period_end_seconds("ts", SLIDE).alias("pane_end")
    )
    return (
        salted_join(with_pane, median_panes, panes, spread_by="post_id")
        .groupBy("tag", "place", "ts")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(Window.partitionBy("tag").orderBy("ts"))
        )
        .where(col("so_far") >= col("place"))
        .groupBy("tag")
        .agg(F.min("ts").alias("half_ts"))
    )


def tag_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's count, first author, peak, and first, median and last occurrence times."""
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"), "user_id")
    panes = pane_counts(occurrences, SLIDE)
    tag_stats = occurrences.groupBy("tag").agg(
        count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        min_by("user_id", struct("ts", "post_id")).alias("first_user_id"),
        F.max("ts").alias("last_ts"),
    )
    earliest_peak = min_by("since", struct(-col("n"), "since"))
    peaks = (
        aggregate_panes(panes, LAST_MINUTE)
        .groupBy("tag")
        .agg(
            F.max("n").alias("peak_n"),
            timestamp_seconds(earliest_peak).alias("peak_end"),
        )
    )
    return (
        tag_stats.join(_median_use_time(occurrences, panes), "tag")
        .join(peaks, "tag")
        .select(
            "tag",
            "n",
            "first_ts",
            "first_user_id",
            "half_ts",
            "last_ts",
            "peak_n",
            "peak_end",
        )
    )
