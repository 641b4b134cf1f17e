"""Sessionization of hashtag activity by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros

from hashpulse.functions.periods import MICROS_PER_SECOND, MINUTE
from hashpulse.operators.deliveries import explode_tags
from hashpulse.operators.skew import salted_join
from hashpulse.operators.windows import SlidingWindows
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import Scratch
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep, with_tags
from hashpulse.streaming.replay import Replay

SPAN_SCHEMA = "first_ts timestamp, last_ts timestamp, n bigint"
AUTHOR_KEYS = ["pane_end", "tag", "user_id"]


def _span_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts"), "n": F.sum("n")}


def _merge_spans_by(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans into one per key, with the input row count in ``rows``."""
    aggregates = [expr.alias(name) for name, expr in _span_aggregates().items()]
    return spans.groupBy(*keys).agg(*aggregates, count("*").alias("rows"))


def _spans_by_author(posts: DataFrame) -> DataFrame:
    occurrences = explode_tags(posts).withColumns(
        {"first_ts": col("ts"), "last_ts": col("ts")}
    )
    return _merge_spans_by(occurrences, *AUTHOR_KEYS).drop("rows")


def _session_authors(
    spans: DataFrame, gap: int, now: int, scratch: Scratch
) -> DataFrame:
    """Return one span per session and author, in the session's last pane, with an ``ended`` flag."""
    panes = scratch.store(_merge_spans_by(spans, "tag", "pane_end"))
    tag_window = Window.partitionBy("tag").orderBy("pane_end")
    session_window = Window.partitionBy("tag", "nth")
    expiry_micros = unix_micros("last_ts") + gap * MICROS_PER_SECOND
    sessions = (
        panes.withColumn(
            "starts", unix_micros("first_ts") > lag(expiry_micros).over(tag_window)
        )
        .withColumn("nth", count_if("starts").over(tag_window))
        .select(
            "tag",
            "pane_end",
            F.max("pane_end").over(session_window).alias("last_pane"),
            (F.max(expiry_micros).over(session_window) < now * MICROS_PER_SECOND).alias(
                "ended"
            ),
        )
    )
    sessionized = salted_join(
        spans, sessions, panes.select("tag", "pane_end", "rows"), "user_id"
    )
    rekeyed = sessionized.withColumn("pane_end", col("last_pane"))
    return scratch.store(_merge_spans_by(rekeyed, *AUTHOR_KEYS, "ended"))


def _ended_sessions(author_spans: DataFrame) -> DataFrame:
    sessions = _merge_spans_by(author_spans.where("ended"), "tag", "pane_end")
    return sessions.drop("pane_end").withColumnRenamed("rows", "n_authors")


def sessions_job(setup: JobSetup, posts: DataFrame, gap: int = MINUTE) -> StreamJob:
    """Build a job that writes a tag's session to ``sessions`` after ``gap`` seconds of inactivity.

    Occurrences within one pane of ``gap`` seconds always share a session, so sessions are built by
    merging panes. An open session keeps only one row of state per author. If late posts missed the
    written output, reading ``sessions`` through the job recomputes it.
    """
    job = StreamJob(posts.sparkSession, setup, interval=10)
    session_state = job.carry(
        "authors", f"pane_end bigint, tag string, user_id bigint, {SPAN_SCHEMA}"
    )
    schema = f"tag string, {SPAN_SCHEMA}, n_authors bigint"
    sessions = job.output("sessions", schema, HourlyLog, time="last_ts")

    def process_windows(due: DueWindows) -> None:
        if due.restated is not None:
            return
        spans = due.last_panes().unionByName(session_state.received_by(due.batch_id))
        with Scratch(job.spark, "sessions") as scratch:
            author_spans = _session_authors(spans, gap, due.ends[-1], scratch)
            session_state.write(author_spans.where("not ended"), due.batch_id)
            sessions.write(_ended_sessions(author_spans), due.batch_id)

    def recompute(due: DueWindows) -> DataFrame:
        scratch = Scratch(job.spark, "sessions")
        return _ended_sessions(
            _session_authors(due.last_panes(), gap, due.ends[-1], scratch)
        )

    posts_with_tags = with_tags(posts.select("ts", "user_id", "text"))
    step = PaneStep(
        job,
        posts_with_tags,
        SlidingWindows((gap,), gap),
        _spans_by_author,
        process_windows,
    )
    job.readers["sessions"] = lambda: step.corrected(sessions.read(), recompute)
    return job


def tag_sessions(spark: SparkSession, data_dir: str, *, slices: int = 1) -> DataFrame:
    """Return each tag's sessions with their author counts, split on gaps of over a minute."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(sessions_job, replay.stream("posts")).read("sessions")
