"""Top-k and full rankings that avoid shuffling a whole group into a single task."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from hashpulse.storage.scratch import Scratch

REPORT_SIZE = 10
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROWS_PER_TASK = 2**33

SortOrder = Sequence[Column | str]


def order_by_count(count_col: str = "n", name_col: str = "tag") -> SortOrder:
    """Order by descending count, breaking ties in code point order for deterministic rankings."""
    return [desc(count_col), asc(name_col)]


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int = REPORT_SIZE,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark rewrites the filter as a window group limit that also runs before the shuffle, so each
    task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= k)


def top_k_with_total(
    counts: DataFrame,
    by: Sequence[str],
    k: int = REPORT_SIZE,
    shares: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` tags by ``n``, with the group's tag count as ``total``."""
    # Both sides use ``n``, so column pruning is identical and Spark computes the counts once.
    totals = counts.groupBy(*by).agg(count_if(col("n") > 0).alias("total"))
    top = top_k_per_group(counts, by, order_by_count(), k)
    return top.join(totals, list(by)).select(*by, "rank", "tag", "n", *shares, "total")


def row_index_in_partition() -> Column:
    """Return a row's 0-based index within its partition."""
    return monotonically_increasing_id() % ROWS_PER_TASK


class RangePartitionedRows:
    """Globally sorted rows, range-partitioned so that tasks can number them independently.

    The sorted partitions are materialized, so their boundaries are stable across later passes and
    executor loss. Only one value per partition is collected to compute the partition offsets.

    Each row occupies one position, or as many as the small positive integer in column ``places``.
    """

    def __init__(
        self,
        df: DataFrame,
        order: SortOrder,
        scratch: Scratch,
        places: str | None = None,
    ):
        sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        index_cols = {
            "_range": spark_partition_id(),
            "_place": row_index_in_partition(),
        }
        if places:
            # Numbering exploded copies of each row gives a running sum without another shuffle.
            exploded = sorted_df.withColumn("_copy", explode(sequence(lit(1), places)))
            numbered = (
                exploded.withColumns(index_cols).where(col("_copy") == 1).drop("_copy")
            )
        else:
            numbered = sorted_df.withColumns(index_cols)
        self.rows = scratch.store(numbered)
        self._places = col(places) if places else lit(1)

    def position(self) -> Column:
        """Return each row's 1-based start position in the global order."""
        partition_offset, _ = self._counted
        return partition_offset + col("_place") + 1

    def last_position(self) -> int:
        _, total = self._counted
        return total

    def running_sum(self, column: str) -> tuple[Column, int]:
        """Return the inclusive running sum of an integer column and its grand total."""
        partition_offset, total = self._in_earlier_ranges(col(column))
        window = Window.partitionBy("_range").orderBy("_place")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return partition_offset + F.sum(column).over(window), total

    @cached_property
    def _counted(self) -> tuple[Column, int]:
        return self._in_earlier_ranges(self._places)

    def _in_earlier_ranges(self, value: Column) -> tuple[Column, int]:
        sums = dict(self.rows.groupBy("_range").agg(F.sum(value)).collect())
        ordered_sums = (sums.get(index, 0) for index in range(max(sums, default=0) + 1))
        *offsets, total = accumulate(ordered_sums, initial=0)
        lookup = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        return get(lookup, "_range"), total


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order: SortOrder, scratch: Scratch
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the group size as ``total``.

    Large groups are spread across as many tasks as needed.
    """
    ordered = RangePartitionedRows(df, [*by, *order], scratch)
    numbered = ordered.rows.withColumn("position", ordered.position())
    range_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by)
    range_stats = numbered.groupBy(range_keys).agg(
        F.min("position").alias("first"), count("*").alias("total")
    )
    group_stats = {
        "first": F.min("first").over(group_window),
        "total": F.sum("total").over(group_window),
    }
    rank = (col("position") - col("first") + 1).alias("rank")
    ranked = numbered.join(
        scratch.store(range_stats.withColumns(group_stats)), range_keys
    )
    return ranked.select(*df.columns, rank, "total")
