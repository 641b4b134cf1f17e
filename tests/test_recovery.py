"""Test recovery of jobs that crash after writing a micro-batch but before committing it."""

from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException

from hashpulse.plans import all_queries, get_reference_sql
from hashpulse.plans.popular.topics import at_least_once_job
from hashpulse.streaming.job import StreamJob
from hashpulse.streaming.replay import Replay
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at, message, write_tables

CRASH_MESSAGE = "crashed on purpose"
CRASHING_BATCHES = (0, 1)


class Supervisor:
    """Job wrapper that rebuilds the job after each injected crash to simulate a process restart."""

    def __init__(self, build, *args):
        self.rebuild = lambda: build(*args)
        self.job = self.rebuild()

    def catch_up(self) -> None:
        while True:
            try:
                return self.job.catch_up()
            except StreamingQueryException as error:
                if CRASH_MESSAGE not in str(error):
                    raise
                self.job = self.rebuild()


@pytest.fixture(scope="module", autouse=True)
def crashing() -> Iterator[None]:
    crashed_batches = set()
    original_step = StreamJob.step
    original_run = Replay.run

    def add_crashing_step(job, name, stream, write, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            batch_key = job.setup.checkpoint_dir, name, batch_id
            if batch_id in CRASHING_BATCHES and batch_key not in crashed_batches:
                crashed_batches.add(batch_key)
                raise RuntimeError(CRASH_MESSAGE)

        original_step(job, name, stream, write_and_crash, mode)

    def run_with_restarts(replay, build, *args):
        job = original_run(
            replay, lambda *job_args: Supervisor(build, *job_args), *args
        ).job
        assert any(
            checkpoint_dir == job.setup.checkpoint_dir
            for checkpoint_dir, *_ in list(crashed_batches)
        )
        return job

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "step", add_crashing_step)
        patch.setattr(Replay, "run", run_with_restarts)
        yield


@pytest.mark.parametrize("tables", ["small"])
@pytest.mark.parametrize(
    "name",
    [
        "popular_tags_exactly_once",
        "popular_tags_at_least_once",
        "tag_surge_alerts",
        "new_tags_per_minute",
        "tag_sessions",
        "quickly_deleted_posts",
        "publish_tagged_posts",
        "publish_tag_records",
        "route_posts_to_topics",
        "archive_topic_log",
        "upsert_tag_totals",
        "retract_deleted_tags",
        "decayed_tag_scores",
        "board_console_output",
        "compact_report_store",
        "producer_console_log",
        "trend_riding_posts",
    ],
)
def test_batch_replay_is_idempotent(name, result, data_dir):
    if sql := get_reference_sql(all_queries()[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert_same_rows(result, getattr(brute_force, name)(data_dir), tolerance=1e-7)


def test_at_least_once_output_duplicates_replayed_batch(spark, tmp_path):
    replay = Replay(
        spark, write_tables(tmp_path, messages=[message(1, 0, "#a")]), "messages"
    )
    reports_df = replay.run(at_least_once_job, replay.topics(), "board", "trends").read(
        "reports"
    )
    assert_same_rows(reports_df, 2 * brute_force.reports([(at(0), "#a")], slide=2))
