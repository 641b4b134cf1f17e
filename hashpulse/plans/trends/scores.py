"""Hashtag popularity scores that use exponential decay instead of a hard window cutoff.

Decayed weights are additive once normalized to a common reference time, so a score is a running
sum. The sum runs over one row per tag and second, regardless of the tag's volume. Individual
occurrences are scored only in the few seconds that could contain the tag's peak.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hashpulse.functions.periods import MICROS_PER_SECOND, MINUTE, floor_to
from hashpulse.operators.deliveries import raw_tag_occurrences
from hashpulse.operators.skew import salted_join
from hashpulse.storage.batches import KeyedTable
from hashpulse.storage.scratch import Scratch, cached
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.replay import Replay

# After this many half-lives an occurrence no longer changes a double-precision score.
MEMORY_HALF_LIVES = 128
# Hash tags into this many state keys: the call overhead per key equals about a hundred tags' work.
STATE_BUCKETS = 4_096


def _growth_factor(ts_col: str, half_life: int) -> Column:
    """Return the factor that normalizes a weight at ``ts_col`` to the start of its second."""
    return F.pow(
        2.0,
        pmod(unix_micros(ts_col), lit(MICROS_PER_SECOND))
        / MICROS_PER_SECOND
        / half_life,
    )


def _aggregate_by_second(weights: DataFrame, half_life: int) -> DataFrame:
    return weights.groupBy("tag", unix_seconds("ts").alias("second")).agg(
        F.sum(col("weight") * _growth_factor("ts", half_life)).alias("value"),
        count("*").alias("uses"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _peak_candidate_seconds(per_second: DataFrame, half_life: int) -> DataFrame:
    """Return the seconds that may contain a tag's peak score or its last occurrence.

    ``carried`` is the decayed score from earlier seconds, ``score`` is the score at the second's
    last occurrence, and ``ceiling`` is an upper bound within the second. The running sum covers
    only the current and previous time bucket (``era``), so the powers of two don't overflow.
    """
    era_seconds = half_life * MEMORY_HALF_LIVES
    era_start = floor_to(col("second"), era_seconds)
    scale_factor = F.pow(2.0, (col("second") - col("era")) / half_life)
    running_window = Window.partitionBy("tag", "era").orderBy("second")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_sum = F.sum(col("value") * scale_factor)
    total = scaled_sum.over(running_window) / scale_factor
    scored = (
        per_second.withColumn("era", explode(array(era_start, era_start + era_seconds)))
        .withColumns(
            {
                "carried": coalesce(
                    scaled_sum.over(preceding_window) / scale_factor, lit(0.0)
                ),
                "total": total,
                "last_ts": F.max("last_ts").over(running_window),
            }
        )
        .where(col("era") == era_start)
        .withColumn("score", col("total") / _growth_factor("last_ts", half_life))
        .withColumn("ceiling", col("total") / _growth_factor("first_ts", half_life))
    )
    may_contain_peak = col("ceiling") >= F.max("score").over(full_window)
    is_last = col("second") == F.max("second").over(full_window)
    candidates = scored.withColumn("crest", may_contain_peak | is_last).where("crest")
    return candidates.select("tag", "second", "last_ts", "carried", "score", "ceiling")


def _scores_within_seconds(
    candidates: DataFrame, weights: DataFrame, key_counts: DataFrame, half_life: int
) -> DataFrame:
    """Return ``tag`` and its score at each occurrence within the candidate seconds."""
    running_sum = F.sum("value").over(Window.partitionBy("tag", "second").orderBy("ts"))
    return (
        salted_join(
            weights.withColumn("second", unix_seconds("ts")),
            candidates,
            key_counts,
            "use_no",
        )
        .groupBy("tag", "carried", "ts")
        .agg((F.sum("weight") * _growth_factor("ts", half_life)).alias("value"))
        .withColumn("second", unix_seconds("ts"))
        .select("tag", (col("carried") + running_sum) / _growth_factor("ts", half_life))
    )


def _previous_scores(occurrences: DataFrame, half_life: int, buckets: int) -> DataFrame:
    """Return the pre-batch score of each known tag in a micro-batch, using Spark's keyed state.

    Each score is emitted as the ``weight`` of a single occurrence at the tag's last timestamp.
    """

    def sum_decayed_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        last_micros = pdf.groupby("tag")["micros"].transform("max")
        decayed = pdf["weight"] * 0.5 ** (
            (last_micros - pdf["micros"]) / (half_life * MICROS_PER_SECOND)
        )
        normalized = pdf.assign(micros=last_micros, weight=decayed)
        return normalized.groupby(["tag", "micros"], as_index=False).sum()

    def merge_scores(
        left: tuple[int, float], right: tuple[int, float]
    ) -> tuple[int, float]:
        (older_micros, older_weight), (newer_micros, newer_weight) = sorted(
            [left, right]
        )
        return newer_micros, newer_weight + older_weight * 0.5 ** (
            (newer_micros - older_micros) / (half_life * MICROS_PER_SECOND)
        )

    def update_state(
        _bucket: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tags, micros, weights = state.get if state.exists else ([], [], [])
        scores, updates = dict(zip(map(bytes, tags), zip(micros, weights))), {}
        for pdf in pdfs:
            for tag, incoming in zip(pdf["tag"], zip(pdf["micros"], pdf["weight"])):
                current = updates.get(tag) or scores.get(tag)
                updates[tag] = merge_scores(current, incoming) if current else incoming
        if previous_rows := [(tag, *scores[tag]) for tag in updates if tag in scores]:
            yield pd.DataFrame(previous_rows, columns=["tag", "micros", "weight"])
        scores |= updates
        state.update((list(scores), *map(list, zip(*scores.values()))))

    output_schema = "tag binary, micros bigint, weight double"
    state_schema = "tags array<binary>, micros array<bigint>, weights array<double>"
    # Cast tags to binary, because pandas would group strings only up to a NUL character.
    encoded = occurrences.select(
        col("tag").cast("binary"), unix_micros("ts").alias("micros"), "weight"
    )
    # Pre-aggregate within each task to avoid shuffling every occurrence of a hot tag.
    partial_sums = encoded.mapInPandas(
        lambda batches: map(sum_decayed_weights, batches), output_schema
    )
    bucketed = partial_sums.withColumn("bucket", pmod(xxhash64("tag"), lit(buckets)))
    previous_scores = bucketed.groupBy("bucket").applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    ts = timestamp_micros("micros").alias("ts")
    return previous_scores.select(ts, "weight", col("tag").cast("string"))


def _updated_scores(weights: DataFrame, half_life: int, scratch: Scratch) -> DataFrame:
    """Return candidate rows to merge into each tag's ``last_ts``, ``score`` and ``peak_score``."""
    per_second = scratch.store(_aggregate_by_second(weights, half_life))
    candidates = scratch.store(_peak_candidate_seconds(per_second, half_life))
    unresolved = candidates.where(col("ceiling") > col("score")).select(
        "tag", "second", "carried"
    )
    weights_with_id = weights.withColumn("use_no", monotonically_increasing_id())
    subsecond_scores = _scores_within_seconds(
        unresolved,
        weights_with_id,
        per_second.select("tag", "second", "uses"),
        half_life,
    )
    last_ts_scores = candidates.withColumn("peak_score", col("score"))
    return last_ts_scores.unionByName(
        subsecond_scores.toDF("tag", "peak_score"), allowMissingColumns=True
    )


def scores_job(
    setup: JobSetup,
    posts: DataFrame,
    half_life: int = MINUTE,
    buckets: int = STATE_BUCKETS,
) -> StreamJob:
    """Build a job that upserts each micro-batch's changed tags into the ``scores`` table.

    A batch loads the state of the buckets that its tags hash to. ``buckets`` can't change after
    the first start, and should be large enough to limit each bucket to a few thousand tags.
    """
    job = StreamJob(posts.sparkSession, setup, interval=5)
    scores = job.output(
        "scores",
        "tag string, last_ts timestamp, score double, peak_score double",
        KeyedTable,
        keys=["tag"],
        merged=[
            F.max("last_ts").alias("last_ts"),
            F.max(struct("last_ts", "score")).score.alias("score"),
            F.max("peak_score").alias("peak_score"),
        ],
    )

    def upsert_scores(weights: DataFrame, batch_id: int) -> None:
        with cached(weights), Scratch(job.spark, "seconds") as scratch:
            scores.write(_updated_scores(weights, half_life, scratch), batch_id)

    occurrences = raw_tag_occurrences(posts, "text", lit(1.0).alias("weight"))
    previous_scores = _previous_scores(occurrences, half_life, buckets)
    job.step(
        "scores", previous_scores.unionByName(occurrences), upsert_scores, mode="update"
    )
    return job


def decayed_tag_scores(
    spark: SparkSession, data_dir: str, *, slices: int = 2
) -> DataFrame:
    """Return each tag's score at its last occurrence and at its peak, with a 1-minute half-life."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    return replay.run(scores_job, replay.stream("posts")).read("scores")
