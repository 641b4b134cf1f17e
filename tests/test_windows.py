"""Pane- and span-based windows match Spark's built-in sliding windows, which replicate rows."""

import random

import pytest
from pyspark.sql.functions import timestamp_micros, window

from hashpulse.operators.windows import (
    MAX_DIRECT_WINDOW_ENDS,
    TOPIC_WINDOWS,
    SlidingWindows,
    explode_windows,
    pane_counts,
    spans_ending_in,
    tag_spans,
    top_tags,
)
from tests.brute_force import SECOND, reports
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def uses(spark):
    """Tag occurrences before and after the epoch, many tied or exactly on a window boundary."""
    rng = random.Random(11)
    rows = [
        (
            rng.randrange(-150, 150) * SECOND - rng.randrange(2),
            f"#{int(rng.paretovariate(0.4))}",
        )
        for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "ts bigint, tag string")
    return df.withColumn("ts", timestamp_micros("ts"))


@pytest.mark.parametrize("length, slide", [(60, 2), (10, 5), (7, 7), (3, 1), (600, 30)])
def test_span_counts_match_builtin_sliding_windows(uses, length, slide):
    counts_df = explode_windows(
        tag_spans(uses, SlidingWindows((length,), slide)), slide
    )
    expected_df = uses.groupBy(
        window("ts", f"{length} seconds", f"{slide} seconds"), "tag"
    ).count()
    assert_same_rows(
        counts_df.select("window_end", "tag", "n"),
        expected_df.select("window.end", "tag", "count"),
    )


def test_multiple_window_lengths_with_shared_panes_match_brute_force(uses):
    top_df = top_tags(tag_spans(uses, SlidingWindows((3, 12, 30), slide=3)), slide=3)
    assert_same_rows(top_df, reports(collect_rows(uses), (3, 12, 30), slide=3))


@pytest.mark.parametrize(
    "how_many", [1, MAX_DIRECT_WINDOW_ENDS, MAX_DIRECT_WINDOW_ENDS + 1]
)
def test_reports_match_brute_force_regardless_of_window_end_count(uses, how_many):
    ends = range(-4, -4 + 2 * how_many, 2)
    top_df = top_tags(
        spans_ending_in(pane_counts(uses, 2), TOPIC_WINDOWS, ends), slide=2
    )
    expected = [
        row for row in reports(collect_rows(uses), slide=2) if row[1] // SECOND in ends
    ]
    assert_same_rows(top_df, expected)


@pytest.mark.parametrize(
    "lengths, slide", [((7,), 2), ((), 2), ((4, 4), 2), ((0,), 2), ((4,), 0)]
)
def test_rejects_invalid_window_config(lengths, slide):
    with pytest.raises(ValueError):
        SlidingWindows(lengths, slide)
