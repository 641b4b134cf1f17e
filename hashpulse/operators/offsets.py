"""Offset tracking for a partitioned topic log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    shiftright,
    struct,
)

from hashpulse.functions.periods import floor_to

PARTITION_KEYS = ["topic", "partition_id"]
RECORD_KEYS = [*PARTITION_KEYS, "msg_offset"]
# Maximum number of offsets from one partition that are sorted together.
OFFSET_BLOCK_SIZE = 2**15
# Maximum number of start offsets inlined in the query plan. The rest are applied with a join.
POSITIONS_IN_SCAN = 64


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``, one past its highest offset."""
    return messages.groupBy(PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return the ``next_offset`` of a consumer group's latest commit for each partition."""
    latest_offset = max_by("next_offset", struct("committed_at", "next_offset"))
    group_commits = commits.where(col("consumer_group") == group)
    return group_commits.groupBy(PARTITION_KEYS).agg(latest_offset.alias("next_offset"))


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's start offset, or all records if it has none.

    The highest start offsets are also pushed down as a filter, so the scan skips consumed records.
    """
    highest_offsets = start_offsets.orderBy(desc("next_offset"), *PARTITION_KEYS).take(
        POSITIONS_IN_SCAN
    )
    scan_filter = lit(True)
    for start in highest_offsets:
        is_other_partition = (col("topic") != start.topic) | (
            col("partition_id") != start.partition_id
        )
        scan_filter &= is_other_partition | (col("msg_offset") >= start.next_offset)
    messages = messages.where(scan_filter)
    if len(highest_offsets) < POSITIONS_IN_SCAN:
        return messages
    is_unread = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    return (
        messages.join(start_offsets, PARTITION_KEYS, "left")
        .where(is_unread)
        .select(messages.columns)
    )


def _bitmap_base() -> Column:
    return shiftright("msg_offset", 6).alias("base")


def _bitmap_mask() -> Column:
    return expr("shiftleft(1L, int(msg_offset & 63))")


def build_offset_bitmaps(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Encode offsets as one ``bits`` bitmap of 64 consecutive offsets per partition and ``base``."""
    return records.groupBy(*by, *PARTITION_KEYS, _bitmap_base()).agg(
        bit_or(_bitmap_mask()).alias("bits")
    )


def filter_unseen_records(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Deduplicate records and drop those already in ``bitmaps`` (see ``build_offset_bitmaps``)."""
    seen = bitmaps.groupBy(*PARTITION_KEYS, "base").agg(bit_or("bits").alias("bits"))
    joined = records.select("*", _bitmap_base()).join(
        seen, [*PARTITION_KEYS, "base"], "left"
    )
    is_unseen = coalesce("bits", lit(0)).bitwiseAND(_bitmap_mask()) == 0
    return joined.where(is_unseen).select(records.columns).distinct()


def with_running_max_ts(
    records: DataFrame, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Add ``newest``, the maximum ``ts`` in a record's partition up to and including its offset.

    The running maximum is computed within blocks of offsets, then across one row per block.
    """
    block_keys = [*PARTITION_KEYS, "block"]
    bucketed = records.withColumn("block", floor_to(col("msg_offset"), block_size))
    partition_window = Window.partitionBy(PARTITION_KEYS).orderBy("block")
    preceding_blocks = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    block_maxima = bucketed.groupBy(block_keys).agg(F.max("ts").alias("newest"))
    return (
        bucketed.withColumn(
            "own",
            F.max("ts").over(Window.partitionBy(block_keys).orderBy("msg_offset")),
        )
        .join(
            block_maxima.withColumn("newest", F.max("newest").over(preceding_blocks)),
            block_keys,
        )
        .select(*records.columns, greatest("newest", "own").alias("newest"))
    )
