"""Tests that streaming jobs converge to the same results as replays, regardless of arrival order."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from hashpulse.functions.periods import DAY
from hashpulse.operators.offsets import RECORD_KEYS
from hashpulse.operators.samples import sample_batches
from hashpulse.operators.windows import TOPIC_WINDOWS
from hashpulse.plans import all_jobs, all_queries, get_reference_sql
from hashpulse.plans.integrity.rigging import quick_deletions_job, quickly_deleted_posts
from hashpulse.plans.popular.topics import exactly_once_job
from hashpulse.sources.tables import read_table
from hashpulse.streaming.job import END_OF_INPUT, JobSetup
from hashpulse.streaming.progress import (
    LaneStats,
    Progress,
    WatermarkPolicy,
    due_window_ends,
)
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stored_rows,
)
from tests.landing import LandingFolder
from tests.made_up import BASE_EPOCH_SECONDS, at, message

TOPICS = ["trends", "sports"]
NUM_BATCHES = 4
# Sort messages by partition and posts by author so they arrive far out of timestamp order.
SORT_KEYS = {"messages": itemgetter(*RECORD_KEYS), "posts": itemgetter("user_id", "ts")}
LEADERBOARD_OPTIONS = {
    "at_least_once": {"group": "board"},
    "exactly_once": {"from_beginning": True},
}
# Job name -> (input table, output table, equivalent replay query).
OTHER_JOBS = {
    "window_counts": ("messages", "counts", "sliding_tag_counts"),
    "distinct_tags": ("messages", "totals", "approx_window_totals"),
    "frequent_tags": ("messages", "reports", "approx_top_tags"),
    "sessions": ("posts", "sessions", "tag_sessions"),
    "surge": ("posts", "alerts", "tag_surge_alerts"),
    "newcomers": ("posts", "minutes", "new_tags_per_minute"),
    "trend_riding": ("posts", "flagged", "trend_riding_posts"),
}


class StreamHarness:
    """Test harness with a streaming source and a manually controlled clock."""

    def __init__(self, spark, base_dir):
        self.input = LandingFolder(spark, base_dir / "input")
        self.clock = LandingFolder(spark, base_dir / "clock")
        ticks_df = self.clock.stream("messages").select("ts")
        self.setup = JobSetup(
            f"{base_dir}/out", f"{base_dir}/state", clock=ticks_df, state_partitions=2
        )

    def catch_up_and_tick(
        self, job, seconds: float = END_OF_INPUT - BASE_EPOCH_SECONDS
    ):
        job.catch_up()
        self.clock.deliver("messages", message(0, seconds))
        job.catch_up()
        return job


@pytest.fixture(scope="module")
def finished(spark, data_dirs, tmp_path_factory):
    """Run the jobs concurrently on the small tables, out of order, and yield futures by job name."""
    jobs = all_jobs()
    base_dir = tmp_path_factory.mktemp("late")

    def run_job(name: str):
        table = "messages" if name in LEADERBOARD_OPTIONS else OTHER_JOBS[name][0]
        rows = [row._asdict() for row in stored_rows(data_dirs["small"], table)]
        rows = [row for row in rows if name in OTHER_JOBS or row["topic"] in TOPICS]
        rows.sort(key=SORT_KEYS[table])
        harness = StreamHarness(spark, base_dir / name)
        batch_size = -(-len(rows) // NUM_BATCHES)
        for start in range(0, len(rows), batch_size):
            harness.input.deliver(table, *rows[start : start + batch_size])
        if name == "exactly_once":
            harness.input.deliver(table, *rows[::3])
        if name in LEADERBOARD_OPTIONS:
            job = jobs[name](
                harness.setup,
                harness.input.log,
                topics=TOPICS,
                **LEADERBOARD_OPTIONS[name],
            )
        else:
            job = jobs[name](harness.setup, harness.input.stream(table))
        return harness.catch_up_and_tick(job)

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in [*LEADERBOARD_OPTIONS, *OTHER_JOBS]
        }


@pytest.mark.parametrize("name", LEADERBOARD_OPTIONS)
def test_backlog_in_offset_order_drops_no_records(spark, data_dirs, finished, name):
    job = finished[name].result()
    records_df = read_table(spark, data_dirs["small"], "messages").where(
        col("topic").isin(TOPICS)
    )
    records_df = (
        records_df.distinct() if name == "exactly_once" else records_df.drop("msg_key")
    )
    occurrences = [
        (row.ts, tag)
        for row in collect_rows(records_df)
        for tag in brute_force.tags_in(row.msg_value)
    ]
    assert_same_rows(job.read("reports"), brute_force.reports(occurrences, slide=2))
    assert (
        sum(row.n for row in collect_rows(job.read("received"))) == records_df.count()
    )
    assert_same_rows(job.read("samples"), sample_batches(records_df, 2, RECORD_KEYS))
    assert not job.read("report_text").where("value like '%UTC, restated]'").isEmpty()


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_other_jobs_match_replay_on_out_of_order_input(
    spark, data_dirs, finished, name
):
    _, output_table, query_name = OTHER_JOBS[name]
    output_df = finished[name].result().read(output_table)
    query = all_queries()[query_name]
    if sql := get_reference_sql(query):
        assert_matches_sql(output_df.drop("batch_end"), sql, data_dirs["small"])
    else:
        assert_same_rows(
            output_df.drop("tag"), query(spark, data_dirs["small"]).drop("tag")
        )


@pytest.mark.parametrize(
    "tables", [("posts", "feed_notices"), ("feed_notices", "posts")]
)
def test_deletions_join_posts_when_one_stream_lags_by_hours(
    spark, data_dirs, tmp_path, tables
):
    inputs = {
        table: LandingFolder(spark, tmp_path / table)
        for table in ("posts", "feed_notices")
    }
    setup = JobSetup(f"{tmp_path}/out", f"{tmp_path}/state", state_partitions=2)
    job = quick_deletions_job(
        setup, *[landing.stream(table) for table, landing in inputs.items()]
    )
    for table in tables:
        rows = [row._asdict() for row in stored_rows(data_dirs["small"], table)]
        for parity in (0, 1):
            batch_rows = [
                row for row in rows if (row["post_id"] or 0).bit_count() % 2 == parity
            ]
            inputs[table].deliver(table, *batch_rows)
        job.catch_up()
    assert not job.read("matches").isEmpty()
    assert_matches_sql(
        job.read("matches"),
        get_reference_sql(quickly_deleted_posts),
        data_dirs["small"],
    )


def test_late_records_are_kept_after_future_record_or_clock_advance(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    times = [3600, 5, 6, 7]
    job = exactly_once_job(
        harness.setup, harness.input.log, "trends", from_beginning=True
    )
    records = [message(offset, second, "#a") for offset, second in enumerate(times)]
    harness.input.deliver("messages", records[0])
    harness.input.deliver("messages", *records[1:3])
    harness.catch_up_and_tick(job, DAY)
    harness.input.deliver("messages", *records[2:])
    job.catch_up()
    expected = brute_force.reports([(at(second), "#a") for second in times], slide=2)
    assert_same_rows(job.read("reports"), expected)


@pytest.mark.parametrize(
    "closed, reached, clock, expected",
    [
        pytest.param(100, [150, 121], None, (102, 110), id="the slowest lane decides"),
        pytest.param(100, [121], 900, (102, 110), id="the clock waits for a backlog"),
        pytest.param(100, [50], None, (), id="time never goes back"),
        pytest.param(100, [], 900, (102, 890), id="the clock moves on in silence"),
        pytest.param(100, [], DAY, (102, 212), id="old windows run out first"),
        pytest.param(
            212, [], DAY, (DAY - 10, DAY - 10), id="then a long silence is skipped"
        ),
        pytest.param(
            None, [121], END_OF_INPUT, (40, 212), id="the end closes everything"
        ),
    ],
)
def test_due_window_ends(closed, reached, clock, expected):
    lanes = [LaneStats(False, 0, 0, second) for second in reached]
    lanes += [LaneStats(True, 0, 0, clock)] if clock else []
    window_ends = due_window_ends(
        Progress(closed, oldest=40, newest=152),
        lanes,
        TOPIC_WINDOWS,
        WatermarkPolicy(wait=10),
    )
    assert (*window_ends[:1], *window_ends[-1:]) == expected
