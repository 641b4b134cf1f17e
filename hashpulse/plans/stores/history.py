"""Report history: backfill missing reports and restate those affected by late data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.functions.periods import (
    HOUR,
    HOUR_LABEL_FORMAT,
    MINUTE,
    hour_label,
    period_start,
)
from hashpulse.operators.deliveries import post_tag_occurrences, record_tag_occurrences
from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.operators.windows import (
    TOPIC_WINDOWS,
    SlidingWindows,
    clip_spans,
    tag_spans,
    top_tags,
)
from hashpulse.sources.tables import read_table
from hashpulse.storage.hourly import HourlyTable
from hashpulse.storage.scratch import Scratch

REPORT_SCHEMA = "window_seconds int, window_end timestamp, rank int, tag string, n bigint, total bigint"
MINUTE_REPORT_SCHEMA = "minute_start timestamp, rank int, tag string, n bigint, on_time_n bigint, provisional_rank int"


def _epoch_second(hour: str) -> int:
    return int(
        datetime.strptime(hour, HOUR_LABEL_FORMAT).replace(tzinfo=UTC).timestamp()
    )


def backfill(
    messages: DataFrame,
    table: HourlyTable,
    hours: tuple[str, str] | None = None,
    windows: SlidingWindows = TOPIC_WINDOWS,
) -> None:
    """Rebuild reports whose windows end in a range of UTC hours (by default, the entire log).

    ``hours`` is an inclusive range, such as ``("2024-03-14T22", "2024-03-14T23")``. Only those
    hours of the log are read, plus a lookback of one window length. Other hours are left unchanged.
    """
    if hours is None:
        spans = tag_spans(record_tag_occurrences(messages), windows)
        hours_to_clear = []
    else:
        window_ends = range(
            _epoch_second(hours[0]), _epoch_second(hours[1]) + HOUR, windows.slide
        )
        if not window_ends:
            raise ValueError(f"the first hour lies after the last: {hours}")
        if HOUR % windows.slide:
            raise ValueError(
                f"to rebuild single hours, the slide must divide an hour: {windows}"
            )
        start_ts = timestamp_seconds(lit(window_ends.start - windows.longest))
        end_ts = timestamp_seconds(lit(window_ends.stop))
        messages_in_range = messages.where(
            (col("ts") >= start_ts) & (col("ts") < end_ts)
        )
        spans = clip_spans(
            tag_spans(record_tag_occurrences(messages_in_range), windows), window_ends
        )
        hours_to_clear = [
            hour for hour in table.hours() if _epoch_second(hour) in window_ends
        ]
    reports = top_tags(spans, windows.slide)
    table.replace_hours(
        reports.withColumn("hour", hour_label("window_end")), hours_to_clear
    )


def backfill_report_history(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: tuple[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the report table from the deduplicated topic log and return its contents.

    After a full backfill the latest hour is reprocessed, as the log may have grown in the meantime.
    """
    table = HourlyTable(
        spark, output_dir or Scratch(spark, "reports").path, REPORT_SCHEMA
    )
    backfill(read_table(spark, data_dir, "messages"), table, hours)
    if hours is None and (stored_hours := table.hours()):
        backfill(
            read_table(spark, data_dir, "messages"),
            table,
            (stored_hours[-1], stored_hours[-1]),
        )
    return table.read().drop("hour")


def minute_counts(posts: DataFrame, grace: int) -> DataFrame:
    """Count total and on-time occurrences per creation minute and tag.

    A post is on time if it arrives before the end of its minute plus ``grace`` seconds.
    """
    minute_start = period_start("created_at", MINUTE)
    is_on_time = unix_seconds("ts") < unix_seconds(minute_start) + MINUTE + grace
    return (
        post_tag_occurrences(posts, "created_at")
        .groupBy(minute_start.alias("minute_start"), "tag")
        .agg(count("*").alias("n"), count_if(is_on_time).alias("on_time_n"))
    )


def publish_provisional(counts: DataFrame, table: HourlyTable) -> None:
    """Write each minute's provisional top ten tags, based on on-time posts only."""
    on_time_counts = counts.where(col("on_time_n") > 0).withColumn(
        "n", col("on_time_n")
    )
    provisional = top_k_per_group(on_time_counts, ["minute_start"], order_by_count())
    table.replace_hours(
        provisional.withColumns(
            {"provisional_rank": col("rank"), "hour": hour_label("minute_start")}
        )
    )


def restate(counts: DataFrame, table: HourlyTable) -> None:
    """Replace the full report for each minute with late posts, leaving other minutes unchanged."""
    minute_keys = ["minute_start"]
    late_minutes = (
        counts.where(col("n") > col("on_time_n")).select(minute_keys).distinct()
    )
    late_minutes = late_minutes.withColumn("hour", hour_label("minute_start"))
    on_time_counts = counts.where(col("on_time_n") > 0)
    provisional = top_k_per_group(
        on_time_counts,
        minute_keys,
        order_by_count("on_time_n"),
        rank="provisional_rank",
    )
    # Rank before joining so that the joins process only each minute's top tags.
    final = top_k_per_group(counts, minute_keys, order_by_count()).join(
        late_minutes, minute_keys
    )
    table.replace_rows(
        minute_keys,
        stale=late_minutes,
        fresh=final.join(provisional, counts.columns, "left"),
    )


def restate_late_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    grace: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the final top ten tags per creation minute, with provisional counts and ranks."""
    table = HourlyTable(
        spark, output_dir or Scratch(spark, "reports").path, MINUTE_REPORT_SCHEMA
    )
    with Scratch(spark, "counts") as scratch:
        counts = scratch.store(
            minute_counts(read_table(spark, data_dir, "posts"), grace)
        )
        publish_provisional(counts, table)
        restate(counts, table)
    return table.read().drop("hour")
