"""Detect outages in which a source delivers no records for longer than a full window."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from hashpulse.functions.periods import MINUTE, period_start, seconds_between
from hashpulse.sources.tables import INPUTS
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.replay import Replay

CHECK_INTERVAL = 5


def silence_job(
    setup: JobSetup,
    posts: DataFrame,
    events: DataFrame,
    messages: DataFrame,
    limit: int = MINUTE,
) -> StreamJob:
    """Write a row to ``outages`` as soon as a source resumes after a gap of over ``limit`` seconds.

    Gaps are measured on each source's own timestamps, so a lagging source triggers no alert.
    """
    inputs = zip(INPUTS, (posts, events, messages))
    source_dfs = [df.select(lit(name).alias("source"), "ts") for name, df in inputs]
    arrivals = reduce(DataFrame.union, source_dfs)
    job = StreamJob(arrivals.sparkSession, setup, CHECK_INTERVAL)
    activity_state = job.carry(
        "alive", "source string, first_ts timestamp, last_ts timestamp"
    )
    outages = job.output(
        "outages",
        "source string, silent_from timestamp, resumed_at timestamp, silent_seconds double",
    )

    def detect_outages(batch: DataFrame, batch_id: int) -> None:
        last_seen = (
            activity_state.received_by(batch_id)
            .groupBy("source")
            .agg(F.max("last_ts").alias("ts"))
        )
        # No outage fits within a ``limit``-second period, so only its min and max ``ts`` matter.
        periods = (
            last_seen.union(batch)
            .groupBy("source", period_start("ts", limit))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )
        prev_ts = lag("last_ts").over(Window.partitionBy("source").orderBy("first_ts"))
        gaps = (
            activity_state.write(periods, batch_id)
            .select(
                "source",
                prev_ts.alias("silent_from"),
                col("first_ts").alias("resumed_at"),
            )
            .withColumn("silent_seconds", seconds_between("silent_from", "resumed_at"))
            .where(col("silent_seconds") > limit)
        )
        # Late records must not trigger alerts for a time range that was already checked.
        already_checked = (gaps.source == last_seen.source) & (
            gaps.silent_from < last_seen.ts
        )
        outages.write(gaps.join(last_seen, already_checked, "left_anti"), batch_id)

    job.step("outages", arrivals, detect_outages)
    return job


def source_silence_alerts(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Return every gap of over 60 seconds in posts, events or topic records."""
    replay = Replay(spark, data_dir, *INPUTS, slices=slices)
    return replay.run(silence_job, *map(replay.stream, INPUTS)).read("outages")
