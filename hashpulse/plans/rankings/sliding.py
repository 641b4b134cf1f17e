"""Sliding-window rankings and totals, computed from stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    posexplode,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.functions.periods import MINUTE
from hashpulse.operators.deliveries import raw_tag_occurrences, post_tag_occurrences
from hashpulse.operators.ranking import (
    REPORT_SIZE,
    order_by_count,
    rank_within_groups,
    top_k_with_total,
)
from hashpulse.operators.rendering import render_reports, report_text
from hashpulse.operators.windows import (
    FEED_WINDOWS,
    LAST_MINUTE,
    SPAN_KEYS,
    TOPIC_WINDOWS,
    WINDOW_KEYS,
    SlidingWindows,
    sum_overlapping_spans,
    all_windows,
    aggregate_panes,
    explode_windows,
    get_period_end_range,
    clip_spans,
    pane_counts,
    tag_spans,
    top_tags,
    top_k_per_window,
    window_totals,
)
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, materialize

LONG_WINDOWS = SlidingWindows((5 * MINUTE, 15 * MINUTE, 60 * MINUTE), slide=MINUTE)


def long_window_top_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: SlidingWindows = LONG_WINDOWS,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` tags for 5-, 15- and 60-minute windows sliding every minute."""
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"))
    return top_tags(tag_spans(occurrences, windows), windows.slide, k=k)


def full_window_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of every tag in every 60-second window, so that any tag can be looked up."""
    occurrences = raw_tag_occurrences(read_table(spark, data_dir, "posts"), "text")
    counts = explode_windows(
        tag_spans(occurrences, LAST_MINUTE), LAST_MINUTE.slide
    ).drop("window_seconds")
    ranked = rank_within_groups(
        counts, ["window_end"], order_by_count(), Scratch(spark, "ranking")
    )
    return ranked.select("window_end", "rank", "tag", "n", "total")


def latest_top_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: SlidingWindows = TOPIC_WINDOWS,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` tags in the topic log's latest window of each length."""
    messages = read_table(spark, data_dir, "messages")
    window_end = get_period_end_range(messages, windows.slide).stop - windows.slide
    # Use a literal bound so that predicate pushdown lets the scan skip older data.
    recent_messages = messages.where(
        col("ts") >= timestamp_seconds(lit(window_end - windows.longest))
    )
    counts = (
        raw_tag_occurrences(recent_messages, "msg_value")
        .withColumn("window_seconds", explode(lit(list(windows.lengths))))
        .where(unix_seconds("ts") + col("window_seconds") >= window_end)
        .groupBy(
            "window_seconds",
            timestamp_seconds(lit(window_end)).alias("window_end"),
            "tag",
        )
        .agg(count("*").alias("n"))
    )
    return top_k_with_total(counts, WINDOW_KEYS, k)


def window_tag_totals(
    spark: SparkSession, data_dir: str, *, windows: SlidingWindows = TOPIC_WINDOWS
) -> DataFrame:
    """Return the distinct tag count and occurrence count per window, zero-filling empty windows."""
    messages = read_table(spark, data_dir, "messages")
    spans = tag_spans(raw_tag_occurrences(messages, "msg_value"), windows)
    totals = window_totals(spans, windows.slide)
    window_spine = all_windows(
        spark, get_period_end_range(messages, windows.slide), windows
    )
    return window_spine.join(totals, WINDOW_KEYS, "left").fillna(
        {"total": 0, "occurrences": 0}
    )


def report_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: SlidingWindows = FEED_WINDOWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the report lines for every window, including empty ones, and write them as text files."""
    posts = read_table(spark, data_dir, "posts")
    window_ends = get_period_end_range(posts, windows.slide)
    spans = clip_spans(
        tag_spans(raw_tag_occurrences(posts, "text"), windows), window_ends
    )
    rendered = materialize(
        render_reports(
            top_tags(spans, windows.slide), all_windows(spark, window_ends, windows)
        ),
        "reports",
    )
    report_text(rendered).write.text(output_dir or Scratch(spark, "report-text").path)
    return rendered.select(*WINDOW_KEYS, posexplode("lines").alias("line_no", "line"))


def top_tags_by_authors(
    spark: SparkSession, data_dir: str, *, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` tags per 60-second window, ranked by distinct author count.

    Counting authors prevents a single high-volume account from dominating the ranking.
    """
    occurrences = post_tag_occurrences(read_table(spark, data_dir, "posts"), "user_id")
    tag_author_keys = ["tag", "user_id"]
    # An author's spans for a tag never overlap, so counting spans counts distinct authors.
    span_counts = (
        aggregate_panes(
            pane_counts(occurrences, LAST_MINUTE.slide, tag_author_keys),
            LAST_MINUTE,
            tag_author_keys,
        )
        .groupBy("tag", "block", *SPAN_KEYS)
        .agg(count("*").alias("n_authors"), F.sum("n").alias("n"))
    )
    spans = sum_overlapping_spans(
        span_counts, ["tag", "window_seconds"], ["n_authors", "n"]
    )
    ranked = top_k_per_window(
        spans, LAST_MINUTE.slide, order_by_count("n_authors"), k=k
    )
    return ranked.select("window_end", "rank", "tag", "n_authors", "n")
