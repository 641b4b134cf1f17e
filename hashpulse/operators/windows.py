"""Sliding-window counts whose cost is independent of window overlap.

A tag occurrence falls in 30 windows of 60 seconds with a 2-second slide, but is not replicated
30 times:

1. Occurrences are pre-aggregated per *pane*, an interval one slide long.
2. A tag's count changes only when a pane enters or leaves the window. A running sum over these
   deltas gives *spans*: ranges of window ends, ``since <= end < until``, with a constant count.
3. Rankings and totals are computed on spans. Only the remaining rows are exploded into windows.

Pane and span boundaries are epoch seconds. Time is also partitioned into *blocks*, which bounds the
number of rows that even the hottest tag sends to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.functions.periods import period_end_seconds, floor_to
from hashpulse.operators.ranking import (
    REPORT_SIZE,
    SortOrder,
    order_by_count,
    top_k_per_group,
    top_k_with_total,
)

WINDOW_KEYS = ["window_seconds", "window_end"]
SPAN_KEYS = ["window_seconds", "since", "until"]
# Block length in windows, large enough that few panes extend into a second block.
WINDOWS_PER_BLOCK = 20
# Up to this many window ends, summing panes directly is cheaper than sorting their deltas.
MAX_DIRECT_WINDOW_ENDS = 6
TIMESTAMPS_PER_TASK = 500_000


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[end - length, end)`` that end at every multiple of ``slide`` epoch seconds."""

    lengths: tuple[int, ...]
    slide: int

    def __post_init__(self):
        if (
            self.slide < 1
            or not self.lengths
            or len(set(self.lengths)) < len(self.lengths)
        ):
            raise ValueError(
                f"expected a positive slide and different lengths, got {self}"
            )
        if any(length < 1 or length % self.slide for length in self.lengths):
            raise ValueError(
                f"every length must be a positive multiple of the slide, got {self}"
            )

    @property
    def longest(self) -> int:
        return max(self.lengths)


# The standard report covers the last minute and the last ten seconds.
FEED_WINDOWS = SlidingWindows((60, 10), slide=5)
TOPIC_WINDOWS = SlidingWindows((60, 10), slide=2)
LAST_MINUTE = SlidingWindows((60,), slide=5)


def pane_counts(
    occurrences: DataFrame, slide: int, keys: Sequence[str] = ("tag",)
) -> DataFrame:
    """Count rows per key and ``pane_end`` as ``n``."""
    pane_end = period_end_seconds("ts", slide).alias("pane_end")
    return occurrences.groupBy(*keys, pane_end).agg(count("*").alias("n"))


def panes_to_spans(
    panes: DataFrame, windows: SlidingWindows, keys: Sequence[str] = ("tag",)
) -> DataFrame:
    """Return the span of window ends each pane contributes to, per window length and block."""
    block_seconds = windows.longest * WINDOWS_PER_BLOCK
    pane_end = col("pane_end")
    block = col("block")
    last_end = pane_end + windows.longest - windows.slide
    blocks = sequence(
        floor_to(pane_end, block_seconds),
        floor_to(last_end, block_seconds),
        lit(block_seconds),
    )
    # Repartition here so each pane is shuffled once; rows derived from it stay in their partition.
    partitioned = panes.withColumn("block", explode(blocks)).repartition(*keys, "block")
    return (
        partitioned.withColumn("window_seconds", explode(lit(list(windows.lengths))))
        .withColumn("since", greatest(pane_end, block))
        .withColumn(
            "until", least(pane_end + col("window_seconds"), block + block_seconds)
        )
        .where(col("since") < col("until"))
    )


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum overlapping spans per key into disjoint ones; keep those with a positive first measure."""

    def delta_at(boundary_col: str, sign: int) -> Column:
        signed_measures = [(col(measure) * sign).alias(measure) for measure in measures]
        return struct(col(boundary_col).alias("since"), *signed_measures)

    boundary_deltas = array(delta_at("since", 1), delta_at("until", -1))
    deltas = spans.select(*keys, "block", inline(boundary_deltas))
    window_spec = Window.partitionBy(*keys, "block").orderBy("since")
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = deltas.select(
        *keys,
        "block",
        "since",
        lead("since").over(window_spec).alias("until"),
        *[F.sum(measure).over(cumulative_frame).alias(measure) for measure in measures],
    )
    return running_totals.where((col("since") < col("until")) & (col(measures[0]) > 0))


def aggregate_panes(
    panes: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str] = ("tag",),
    measures: Sequence[str] = ("n",),
) -> DataFrame:
    """Sum ``measures`` per key and window, returning spans."""
    return sum_overlapping_spans(
        panes_to_spans(panes, windows, keys), [*keys, "window_seconds"], measures
    )


def tag_spans(occurrences: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count occurrences per tag and window as ``n``, returning spans."""
    return aggregate_panes(pane_counts(occurrences, windows.slide), windows)


def clip_spans(spans: DataFrame, window_ends: range) -> DataFrame:
    """Clip spans to a range of window ends."""
    since = greatest("since", lit(window_ends.start))
    until = least("until", lit(window_ends.stop))
    return spans.where(since < until).withColumns({"since": since, "until": until})


def _aggregate_at_window_ends(
    panes: DataFrame,
    windows: SlidingWindows,
    window_ends: range,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum panes per key directly for a few window ends, returning single-window spans."""
    pane_age = col("since") - col("pane_end")
    return (
        panes.withColumn("since", explode(lit(list(window_ends)).cast("array<bigint>")))
        .withColumn("window_seconds", explode(lit(list(windows.lengths))))
        .where((pane_age >= 0) & (pane_age < col("window_seconds")))
        .groupBy(*keys, "window_seconds", "since")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .withColumn("until", col("since") + windows.slide)
    )


def spans_ending_in(
    panes: DataFrame,
    windows: SlidingWindows,
    window_ends: range,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = ("n",),
) -> DataFrame:
    """Sum ``measures`` per tag for a range of window ends, returning spans. Drop null tags."""
    panes = panes.dropna(subset="tag")
    keys = ["tag", *group_cols]
    if len(window_ends) <= MAX_DIRECT_WINDOW_ENDS:
        return _aggregate_at_window_ends(panes, windows, window_ends, keys, measures)
    return clip_spans(aggregate_panes(panes, windows, keys, measures), window_ends)


def explode_windows(spans: DataFrame, slide: int) -> DataFrame:
    """Explode each span into one row per ``window_end``."""
    window_ends = sequence("since", col("until") - slide, lit(slide))
    return (
        spans.withColumn("window_end", explode(window_ends))
        .withColumn("window_end", timestamp_seconds("window_end"))
        .drop("block", "since", "until")
    )


def top_k_per_window(
    spans: DataFrame,
    slide: int,
    order: SortOrder,
    group_cols: Sequence[str] = (),
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` tags per window, with their ``rank``.

    Spans with equal boundaries cover the same windows, so only their top ``k`` can rank in any of
    them. Pruning first bounds the rows exploded per window, regardless of tag cardinality.
    """
    candidates = top_k_per_group(spans, [*group_cols, *SPAN_KEYS], order, k).drop(
        "rank"
    )
    return top_k_per_group(
        explode_windows(candidates, slide), [*group_cols, *WINDOW_KEYS], order, k
    )


def window_totals(
    spans: DataFrame, slide: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count distinct tags (``total``) and their ``occurrences`` in each non-empty window."""
    span_totals = spans.groupBy(*group_cols, *SPAN_KEYS).agg(
        count("*").alias("tags"), F.sum("n").alias("n")
    )
    return (
        explode_windows(span_totals, slide)
        .groupBy(*group_cols, *WINDOW_KEYS)
        .agg(F.sum("tags").alias("total"), F.sum("n").alias("occurrences"))
    )


def top_tags(
    spans: DataFrame,
    slide: int,
    group_cols: Sequence[str] = (),
    extra_measures: Sequence[str] = (),
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Build the popular-hashtag report: the top ``k`` tags and distinct tag count per window."""
    ranked_tags = top_k_per_window(spans, slide, order_by_count(), group_cols, k)
    reports = ranked_tags.join(
        window_totals(spans, slide, group_cols), [*group_cols, *WINDOW_KEYS]
    )
    return reports.select(
        *group_cols, *WINDOW_KEYS, "rank", "tag", "n", *extra_measures, "total"
    )


def reports_ending_in(
    panes: DataFrame,
    windows: SlidingWindows,
    window_ends: range,
    group_cols: Sequence[str] = (),
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Compute ``top_tags`` for ``window_ends``: one or two in a live job, many after a backlog."""
    spans = spans_ending_in(
        panes, windows, window_ends, group_cols, ["n", *extra_measures]
    )
    if len(window_ends) > MAX_DIRECT_WINDOW_ENDS:
        return top_tags(spans, windows.slide, group_cols, extra_measures)
    counts = spans.withColumn("window_end", timestamp_seconds("since"))
    return top_k_with_total(counts, [*group_cols, *WINDOW_KEYS], shares=extra_measures)


def streak(slide: int) -> Column:
    """Return a gaps-and-islands key for each run of consecutive ``window_end`` rows per ``tag``."""
    row_number = F.row_number().over(Window.partitionBy("tag").orderBy("window_end"))
    return unix_seconds("window_end") - row_number.cast("bigint") * slide


def get_period_end_range(df: DataFrame, seconds: int) -> range:
    """Return the range of period ends covering the minimum through the maximum ``ts``."""
    ts_bounds = F.min("ts"), F.max("ts")
    first, last = df.agg(
        *[period_end_seconds(bound, seconds) for bound in ts_bounds]
    ).first()
    return (
        range(0, 0, seconds) if first is None else range(first, last + seconds, seconds)
    )


def instants(spark: SparkSession, epoch_seconds: range, col_name: str) -> DataFrame:
    """Build a time spine from a range of epoch seconds, to join sparse results onto."""
    num_partitions = 1 + len(epoch_seconds) // TIMESTAMPS_PER_TASK
    range_df = spark.range(
        epoch_seconds.start, epoch_seconds.stop, epoch_seconds.step, num_partitions
    )
    return range_df.select(timestamp_seconds("id").alias(col_name))


def with_window_lengths(window_ends: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return one row per ``window_end`` and window length."""
    lengths = explode(lit(list(windows.lengths))).alias("window_seconds")
    return window_ends.select(lengths, "window_end")


def all_windows(
    spark: SparkSession, window_ends: range, windows: SlidingWindows
) -> DataFrame:
    """Return one row per window length and end, including empty windows."""
    return with_window_lengths(instants(spark, window_ends, "window_end"), windows)
