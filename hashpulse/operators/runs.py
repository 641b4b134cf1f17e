"""Split ordered rows into runs (gaps and islands) without sorting a whole key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, max_by, min_by, struct

from hashpulse.functions.periods import floor_to
from hashpulse.storage.scratch import materialize


def find_runs(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    block_size: int,
    is_boundary: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per key and run, with a 1-based ``run_no`` and the run's sum of ``n``.

    The structs ``first``, ``last`` and ``before`` hold the run's first, last and preceding rows.
    ``order_col`` is an integer column that orders a key's rows and is unique within the key.
    A run starts at a key's first row and wherever ``is_boundary(previous, current)`` is true.

    A single pass aggregates run segments within blocks of ``block_size`` positions. One summary
    row per block is then used to merge segments across block boundaries and number the runs.
    """
    block_keys = [*by, "_block"]
    fields = [name for name in df.columns if name not in by]
    block_window = Window.partitionBy(block_keys).orderBy(order_col)
    row = struct(fields)
    segments = materialize(
        df.withColumn("_block", floor_to(col(order_col), block_size))
        .withColumn("_previous", lag(row).over(block_window))
        .withColumn(
            "_piece", count_if(is_boundary(col("_previous"), row)).over(block_window)
        )
        .groupBy(*block_keys, "_piece")
        .agg(
            struct([min_by(name, order_col).alias(name) for name in fields]).alias(
                "first"
            ),
            struct([max_by(name, order_col).alias(name) for name in fields]).alias(
                "last"
            ),
            F.sum("n").alias("n"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy(block_keys).orderBy("_piece"))
        ),
        "runs",
    )

    start = col("first")[order_col]
    endpoints = min_by("first", start).alias("first"), max_by("last", start).alias(
        "last"
    )
    key_window = Window.partitionBy(*by).orderBy("_block")
    starts_run = col("_before").isNull() | is_boundary(col("_before"), col("first"))
    first_run_no = F.sum(starts_run.cast("bigint") + col("_inner")).over(
        key_window
    ) - col("_inner")
    block_summaries = (
        segments.groupBy(block_keys)
        .agg(*endpoints, F.max("_piece").alias("_inner"))
        .withColumn("_before", lag("last").over(key_window))
        .select(*block_keys, "_before", first_run_no.alias("_first_run"))
    )
    preceding_row = min_by(coalesce("before", "_before"), start).alias("before")
    return (
        segments.join(block_summaries, block_keys)
        .groupBy(*by, (col("_first_run") + col("_piece")).alias("run_no"))
        .agg(*endpoints, preceding_row, F.sum("n").alias("n"))
    )
