"""Streaming deduplication that detects redeliveries no matter how late they arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
)

from hashpulse.storage.batches import empty_dataframe
from hashpulse.streaming.job import BatchWriter, StreamJob

COUNTERS_PER_ROW = 32


def _packed_counters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``deliveries`` per key, packing adjacent values of the last key into one state row."""
    *prefix_keys, dense_key = keys
    slot = pmod(dense_key, lit(COUNTERS_PER_ROW))
    counts = [count_if(col("place") == index) for index in range(COUNTERS_PER_ROW)]
    return (
        df.select(
            *prefix_keys, slot.alias("place"), (col(dense_key) - slot).alias("base")
        )
        .groupBy(*prefix_keys, "base")
        .agg(array(counts).alias("counts"))
        .select("*", posexplode("counts").alias("place", "deliveries"))
        .where(col("deliveries") > 0)
        .select(
            *prefix_keys, (col("base") + col("place")).alias(dense_key), "deliveries"
        )
    )


def _not_recently_seen(
    df: DataFrame, keys: Sequence[str], ttl_seconds: int
) -> DataFrame:
    """Return keys not seen within ``ttl_seconds`` of processing time, flagged as ``unknown``."""
    timestamped_df = df.select(*keys, current_timestamp().alias("read_at"))
    watermarked_df = timestamped_df.withWatermark("read_at", f"{ttl_seconds} seconds")
    return watermarked_df.dropDuplicatesWithinWatermark([*keys]).select(
        *keys, lit(True).alias("unknown")
    )


def on_first_arrivals(
    job: StreamJob,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    write_batch: BatchWriter,
    dense: bool = False,
) -> None:
    """Add a deduplication step that passes the earliest row of each new key to ``write_batch``.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    Instead, state counts deliveries per key, which allows partial aggregation and stores no payload.
    A key is new if all of its deliveries are in the current micro-batch. There is no watermark, so
    late rows are never dropped and state keeps one counter per key. If the last key is ``dense``
    (e.g. log offsets), the counters are packed and take little more than eight bytes each.

    If ``job.setup.forget_after`` is set, it acts as the state TTL. The TTL uses processing time,
    so a row's event time does not affect whether it is dropped.
    """
    payload_cols = [column for column in df.columns if column not in keys]
    is_new = count("ts") == F.max("deliveries")
    if job.setup.forget_after is not None:
        state_df, is_new = _not_recently_seen(df, keys, job.setup.forget_after), F.max(
            "unknown"
        )
    elif dense:
        state_df = _packed_counters(df, keys)
    else:
        state_df = df.groupBy(*keys).agg(count("*").alias("deliveries"))

    def write_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        earliest_payload = min_by(struct(*payload_cols), "ts").alias("first")
        deduplicated_df = batch_df.groupBy(*keys).agg(
            earliest_payload, is_new.alias("new")
        )
        write_batch(deduplicated_df.where("new").select(*keys, "first.*"), batch_id)

    job.step(
        name,
        state_df.unionByName(df, allowMissingColumns=True),
        write_deduplicated,
        mode="update",
    )


def first_posts(
    job: StreamJob,
    posts_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return a stream of posts deduplicated by ``post_id``, for downstream stateful steps.

    New posts go through ``transform`` and are staged in the job's ``first_posts`` table.
    """
    table = job.output(
        "first_posts", transform(empty_dataframe(job.spark, posts_df.schema)).schema
    )

    def write_batch(new_posts_df: DataFrame, batch_id: int) -> None:
        table.write(transform(new_posts_df), batch_id)

    on_first_arrivals(job, "first_posts", posts_df, ["post_id"], write_batch)
    job.then()
    return table.stream()
