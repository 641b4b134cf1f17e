"""Alerts for hashtags that account for a large share of the stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, when

from hashpulse.operators.ranking import order_by_count
from hashpulse.operators.windows import (
    LAST_MINUTE,
    WINDOW_KEYS,
    spans_ending_in,
    streak,
    top_k_per_window,
    window_totals,
)
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep, tag_sums, with_tags
from hashpulse.streaming.replay import Replay

SLIDE = LAST_MINUTE.slide
# An alert opens once a tag has 5 occurrences and 1/20 of the last minute's total, and stays open
# down to 1/50. This hysteresis prevents alert flapping for tags near the threshold.
MIN_USES = 5
ALERT_OPEN_ONE_IN = 20
ALERT_SUSTAIN_ONE_IN = 50


def _tags_above_threshold(due: DueWindows) -> DataFrame:
    """Return each window's tags that can sustain an alert, with ``opened_at`` if they can open one."""
    spans = spans_ending_in(due.panes, LAST_MINUTE, due.ends)
    # At most 50 tags can each have 1/50 of the occurrences.
    top_tags = top_k_per_window(spans, SLIDE, order_by_count(), k=ALERT_SUSTAIN_ONE_IN)
    tag_count = col("n")
    total_count = col("occurrences")
    opens_alert = (tag_count >= MIN_USES) & (
        tag_count * ALERT_OPEN_ONE_IN >= total_count
    )
    return (
        top_tags.join(window_totals(spans, SLIDE), WINDOW_KEYS)
        .where(tag_count * ALERT_SUSTAIN_ONE_IN >= total_count)
        .select(
            "tag",
            "window_end",
            when(opens_alert, col("window_end")).alias("opened_at"),
            "n",
        )
    )


def _build_alerts(above_threshold: DataFrame, due: DueWindows) -> DataFrame:
    """Return one row per above-threshold streak that opens an alert, up to its last window."""
    streak_window = Window.partitionBy("tag", "streak").orderBy("window_end")
    return (
        above_threshold.withColumn("streak", streak(SLIDE))
        .withColumn("opened_at", F.min("opened_at").over(streak_window))
        .dropna(subset="opened_at")
        .groupBy("tag", "opened_at")
        .agg(F.max("window_end").alias("window_end"), F.max("n").alias("n"))
        .withColumn("open", unix_seconds("window_end") == due.ends[-1])
    )


def _closed_alerts(alerts: DataFrame) -> DataFrame:
    closed_at = timestamp_seconds(unix_seconds("window_end") + SLIDE).alias("closed_at")
    closed = alerts.where("not open")
    return closed.select("tag", "opened_at", closed_at, col("n").alias("peak_n"))


def surge_job(setup: JobSetup, posts: DataFrame) -> StreamJob:
    """Build a job that writes each surge to ``opened`` when it starts and ``alerts`` when it ends.

    Emitted alerts are never retracted. If late posts missed the written output, reading
    ``alerts`` through the job recomputes it.
    """
    job = StreamJob(posts.sparkSession, setup, SLIDE)
    surge_state = job.carry(
        "surges",
        "tag string, window_end timestamp, opened_at timestamp, n bigint, open boolean",
    )
    opened = job.output(
        "opened", "tag string, opened_at timestamp", HourlyLog, time="opened_at"
    )
    schema = "tag string, opened_at timestamp, closed_at timestamp, peak_n bigint"
    alerts = job.output("alerts", schema, HourlyLog, time="closed_at")

    def process_windows(due: DueWindows) -> None:
        if due.restated is not None:
            return
        # An open alert's previous windows are represented by a single window with its peak count.
        open_alerts = surge_state.received_by(due.batch_id).where("open").drop("open")
        current_alerts = surge_state.write(
            _build_alerts(_tags_above_threshold(due).unionByName(open_alerts), due),
            due.batch_id,
        )
        due.store(
            opened, current_alerts.where(unix_seconds("opened_at") >= due.ends.start)
        )
        due.store(alerts, _closed_alerts(current_alerts))

    def recompute(due: DueWindows) -> DataFrame:
        return _closed_alerts(_build_alerts(_tags_above_threshold(due), due))

    step = PaneStep(
        job,
        with_tags(posts.select("ts", "text")),
        LAST_MINUTE,
        tag_sums,
        process_windows,
    )
    job.readers["alerts"] = lambda: step.corrected(alerts.read(), recompute)
    return job


def tag_surge_alerts(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return one alert per tag surge, with its open and close times, restarting midway."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(surge_job, replay.stream("posts")).read("alerts")
