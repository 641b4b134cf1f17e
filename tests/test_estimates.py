"""Tests that sketches and samples stay within their error bounds."""

import math
from collections import defaultdict
from statistics import mean

import pytest

from hashpulse.plans.sketches.streams import approx_top_tags, approx_window_totals
from hashpulse.plans.sketches.summaries import approx_tag_reach, sample_posts_per_tag
from tests.brute_force import (
    MINUTE,
    SECOND,
    entity_tags,
    first_posts,
    source_uses,
    window_counts,
)
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.made_up import message, post, write_tables

PARAMETRIZE_TABLES = pytest.mark.parametrize("tables", ["medium", "awkward"])


def assert_estimates_within_tolerance(pairs: list[tuple[int, int]], slack: int) -> None:
    """Assert that at least 95% of estimates are within 5% of the exact value, and all within 15%.

    For small counts, the absolute tolerances are `slack` and 3, respectively.
    """
    assert (
        mean(
            abs(estimate - exact) <= max(0.05 * exact, slack)
            for estimate, exact in pairs
        )
        >= 0.95
    )
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )


def check_window_totals(result, data_dir):
    windows = window_counts(source_uses(data_dir)["messages"], 60, 2)
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows],
        [(end, tags.total()) for end, tags in windows.items()],
    )
    assert_estimates_within_tolerance(
        [(row.approx_total, len(windows[row.window_end])) for row in rows], slack=2
    )


def check_top_tags(result, data_dir):
    windows = window_counts(source_uses(data_dir)["messages"], 600, 600)
    rows = sorted(collect_rows(result))
    assert {row.window_end for row in rows} == windows.keys()
    for end, counts in windows.items():
        top_rows = [row for row in rows if row.window_end == end]
        top_tags = {row.tag for row in top_rows}
        assert [row.rank for row in top_rows] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert len(top_tags) == len(top_rows) and top_tags <= counts.keys()
        assert top_rows == sorted(top_rows, key=lambda row: (-row.approx_n, row.tag))
        assert all(row.occurrences == counts.total() for row in top_rows)
        assert all(
            abs(row.approx_n - counts[row.tag]) <= 0.0025 * row.occurrences
            for row in top_rows
        )
        max_omitted_count = max(
            (n for tag, n in counts.items() if tag not in top_tags), default=0
        )
        assert (
            max_omitted_count - min(counts[tag] for tag in top_tags)
            <= 0.005 * counts.total()
        )


def check_reach(result, data_dir):
    authors = defaultdict(lambda: defaultdict(list))
    for row in first_posts(data_dir):
        for tag in entity_tags(row):
            authors[tag][row.ts - row.ts % (60 * MINUTE)].append(row.user_id)
    rows = collect_rows(result)
    expected = [
        (tag, hour, len(users))
        for tag, hours in authors.items()
        for hour, users in hours.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    def count_cumulative_authors(row) -> int:
        hours = authors[row.tag].items()
        return len(
            {user for hour, users in hours if hour <= row.hour_start for user in users}
        )

    assert_estimates_within_tolerance(
        [
            (row.authors_in_hour, len({*authors[row.tag][row.hour_start]}))
            for row in rows
        ],
        slack=1,
    )
    assert_estimates_within_tolerance(
        [(row.authors_so_far, count_cumulative_authors(row)) for row in rows], slack=1
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize(
    "name, check",
    [
        ("approx_window_totals", check_window_totals),
        ("approx_top_tags", check_top_tags),
        ("approx_tag_reach", check_reach),
    ],
)
def test_sketches_stay_within_error_bounds(check, result, data_dir):
    check(result, data_dir)


def test_sketches_stay_within_error_bounds_over_capacity(spark, tmp_path):
    # One heavy hitter among 120,000 tags that occur once, so the sketches evict nearly all tags.
    values = [
        " ".join(["#leader", *(f"#u{row}x{n}" for n in range(200))])
        for row in range(600)
    ]
    data_dir = write_tables(
        tmp_path,
        messages=[message(row, row / 50, value) for row, value in enumerate(values)],
        posts=[
            post(n, n / 4, entities=["busy"], user_id=n % 25_000) for n in range(40_000)
        ],
    )
    check_top_tags(approx_top_tags(spark, data_dir, slices=2), data_dir)
    check_window_totals(approx_window_totals(spark, data_dir, slices=2), data_dir)
    check_reach(approx_tag_reach(spark, data_dir), data_dir)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["approx_arrival_delay"])
def test_delay_quantiles(result, data_dir):
    windows = defaultdict(list)
    for row in stored_rows(data_dir, "posts"):
        windows[row.ts - row.ts % (10 * MINUTE) + 10 * MINUTE].append(
            (row.ts - row.created_at) / SECOND
        )
    rows = collect_rows(result)
    assert sorted(row.window_end for row in rows) == sorted(windows)
    for row in rows:
        delays = windows[row.window_end]
        assert (row.deliveries, row.max_delay) == (len(delays), max(delays))
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert estimate in delays
            assert mean(delay < estimate for delay in delays) <= quantile + 0.005
            assert mean(delay <= estimate for delay in delays) >= quantile - 0.005


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["sample_posts_per_tag"])
def test_samples_are_complete_unbiased_and_deterministic(
    spark, tmp_path, result, data_dir
):
    posts = defaultdict(dict)
    samples = defaultdict(list)
    for row in first_posts(data_dir):
        for tag in entity_tags(row):
            posts[tag][row.post_id] = row.text
    for row in sorted(collect_rows(result)):
        samples[row.tag].append(row.post_id)
        assert (row.sample_no, row.tag_posts) == (
            len(samples[row.tag]),
            len(posts[row.tag]),
        )
        assert row.text == posts[row.tag][row.post_id]
    for tag, texts in posts.items():
        assert samples[tag] == sorted(set(samples[tag])) and len(samples[tag]) == min(
            3, len(texts)
        )

    positions = [
        (sorted(texts).index(post_id) + 0.5) / len(texts)
        for tag, texts in posts.items()
        if len(texts) > 3
        for post_id in samples[tag]
    ]
    assert abs(mean(positions) - 0.5) <= 2 / math.sqrt(len(positions))
    reversed_data_dir = write_tables(
        tmp_path, posts=[row._asdict() for row in stored_rows(data_dir, "posts")][::-1]
    )
    assert_same_rows(sample_posts_per_tag(spark, reversed_data_dir), result)
