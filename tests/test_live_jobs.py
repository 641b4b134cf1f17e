"""Streaming jobs on growing inputs: side outputs, late data, starting offsets and failures."""

import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hashpulse.operators.offsets import RECORD_KEYS
from hashpulse.operators.samples import sample_batches
from hashpulse.plans.popular.feeds import (
    console_job,
    event_time_job,
    event_time_top_tags,
    events_job,
    posts_job,
)
from hashpulse.plans.popular.receipts import (
    processing_time_job,
    wall_clock_job,
    wall_clock_top_tags,
)
from hashpulse.plans.popular.topics import exactly_once_job, topics_job
from hashpulse.plans.publishing.producers import producer_job, tag_producer_job
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import TopicFolder
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.replay import Replay
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.landing import LandingFolder
from tests.made_up import at, message, notice, post, write_tables


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def setup(tmp_path) -> JobSetup:
    return JobSetup(
        f"{tmp_path}/output", f"{tmp_path}/checkpoint", lateness=4, state_partitions=2
    )


def test_running_job_emits_after_allowed_lateness_and_updates_for_late_data(
    setup, landing
):
    job = topics_job(
        replace(setup, ticking=False), landing.log, "board", "trends", parallelism=3
    )
    batches = [
        [
            message(1, 0, "#a #b"),
            message(2, 1, "#other", topic="Trends"),
            message(3, 7, "#a"),
        ],
        [
            message(4, 1, "#late"),
            message(5, 3.5, "#in_time"),
            message(6, 12, "#still_open"),
        ],
    ]
    job.start()
    try:
        for records in batches:
            landing.deliver("messages", *records)
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()

    occurrences = [
        (at(0), "#a"),
        (at(0), "#b"),
        (at(1), "#late"),
        (at(3.5), "#in_time"),
        (at(7), "#a"),
    ]
    expected_reports = [
        row for row in brute_force.reports(occurrences, slide=2) if row[1] <= at(8)
    ]
    assert_same_rows(job.read("reports"), expected_reports)
    received_counts = {2: 2, 4: 1, 6: 0, 8: 1}
    assert_same_rows(
        job.read("received"),
        [
            (at(end), n, f"Received {n} kafka messages.")
            for end, n in received_counts.items()
        ],
    )


def test_malformed_events_are_counted_sampled_and_rendered(setup, landing):
    # The bodies are synthetic; the first has a byte that is not valid UTF-8.
    bodies = [b"#caf\xe9", None, *[b"plain"] * 10]
    events = [
        {"event_id": n, "ts": at(n / 10), "body": body} for n, body in enumerate(bodies)
    ]
    later_events = [
        {"event_id": second, "ts": at(second), "body": b""} for second in (12, 19)
    ]
    landing.deliver("flume_events", *events, *later_events)
    job = events_job(setup, landing.stream("flume_events"))
    job.catch_up()

    lines = [row.line for row in sorted(collect_rows(job.read("received")))]
    assert lines == [f"Received {n} flume events." for n in (12, 0, 1)]
    samples = [
        row.text
        for row in sorted(collect_rows(job.read("samples")))
        if row.batch_end == at(5)
    ]
    assert samples == ["#caf�", None, *["plain"] * 8]
    text = "\n".join(row.value for row in job.read("report_text").collect())
    header = "[2024-03-14 23:00:15 UTC]\nPopular topics in last"
    assert f"{header} 60 seconds (1 total):\n#caf� (1 tweets)\n" in text
    assert text.endswith(f"{header} 10 seconds (0 total):\n")


def test_keyword_reports_are_emitted_without_waiting_for_next_match(setup, landing):
    landing.deliver(
        "posts", post(1, 0, "rain #wet"), post(2, 1, "sun #dry"), post(3, 10, "sun")
    )
    job = posts_job(setup, landing.stream("posts"), ["rain"])
    job.catch_up()
    assert_same_rows(
        job.read("reports"), [(length, at(5), 1, "#wet", 1, 1) for length in (60, 10)]
    )
    assert_same_rows(job.read("samples"), [(at(5), 1, 1, at(0), "rain #wet")])


def test_only_first_run_starts_from_latest_offsets(setup, landing):
    landing.deliver("messages", message(1, 0, "#before"))
    exactly_once_job(setup, landing.log, "trends").catch_up()
    backlog_message = message(2, 1, "#meanwhile")
    landing.deliver("messages", backlog_message, backlog_message, message(3, 6))
    job = exactly_once_job(setup, landing.log, "trends")
    job.catch_up()
    assert_same_rows(job.read("reports").select("tag", "n"), [("#meanwhile", 1)] * 2)
    assert ("2", "#meanwhile") in collect_rows(
        job.read("samples").select("msg_key", "msg_value")
    )


def test_rejects_output_dir_owned_by_another_checkpoint(setup, landing):
    landing.deliver("messages", message(1, 0, "#before"), message(2, 6))
    job = exactly_once_job(setup, landing.log, "trends", from_beginning=True)
    job.catch_up()
    assert {row.tag for row in collect_rows(job.read("reports"))} == {"#before"}
    other_setup = replace(setup, checkpoint_dir=f"{setup.checkpoint_dir}-2")
    with pytest.raises(ValueError, match="another checkpoint"):
        exactly_once_job(other_setup, landing.log, "trends").catch_up()


def test_batch_replay_with_different_lateness_does_not_skip_windows(
    setup, landing, monkeypatch
):
    def crash(*_):
        raise OSError("crashed on purpose")

    monkeypatch.setattr("hashpulse.streaming.reports.print_lines", crash)
    landing.deliver("messages", message(1, 0, "#a"), message(2, 12))
    with pytest.raises(StreamingQueryException, match="on purpose"):
        topics_job(replace(setup, echo=True), landing.log, "board", "trends").catch_up()
    landing.deliver("messages", message(3, 100))
    job = topics_job(replace(setup, lateness=1), landing.log, "board", "trends")
    job.catch_up()
    assert_same_rows(job.read("reports"), brute_force.reports([(at(0), "#a")], slide=2))


def test_late_posts_are_routed_to_side_output(setup, landing):
    posts = [
        post(1, 30, "#a", created_at=at(0)),
        post(2, 30.000001, "#b", created_at=at(0)),
    ]
    landing.deliver("posts", *posts)
    job = event_time_job(setup, landing.stream("posts"))
    job.catch_up()
    assert_same_rows(job.read("late_posts").select("post_id", "text"), [(2, "#b")])


def test_far_future_event_time_is_assigned_to_separate_windows(spark, tmp_path):
    future_ts = at(100 * 365 * 86_400)
    posts = [post(1, 0, "#ahead", created_at=future_ts), post(2, 90, "#now")]
    reports_df = event_time_top_tags(spark, write_tables(tmp_path, posts=posts))
    assert_same_rows(
        reports_df,
        brute_force.reports([(future_ts, "#ahead"), (at(90), "#now")], slide=5),
    )


def test_replay_delivers_batches_in_timestamp_order(spark, data_dirs):
    replay = Replay(spark, data_dirs["small"], "messages", slices=4)
    batches = []

    def build_recording_job(setup, messages_df):
        job = StreamJob(spark, setup, interval=1)
        job.step(
            "times",
            messages_df.select("ts"),
            lambda df, _: batches.append(collect_rows(df)),
        )
        return job

    replay.run(build_recording_job, replay.stream("messages"))
    assert len(batches) == 4
    timestamps = [row.ts for batch in batches for row in sorted(batch)]
    assert timestamps == sorted(
        row.ts for row in stored_rows(data_dirs["small"], "messages")
    )


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_interval_is_sampled_once_regardless_of_batch_boundaries(
    spark, tmp_path, slices
):
    records = [message(offset, offset / 16, f"value {offset}") for offset in range(40)]
    data_dir = write_tables(tmp_path, messages=records + records[:3])
    replay = Replay(spark, data_dir, "messages", slices=slices)
    job = replay.run(exactly_once_job, replay.topics(), "trends", True)
    expected_df = sample_batches(
        read_table(spark, data_dir, "messages").distinct(), 2, RECORD_KEYS
    )
    assert_same_rows(job.read("samples"), expected_df)
    assert len(job.queries) == 1


def test_console_prints_each_interval_once_in_order(setup, landing, capsys):
    for second, body in [(1, b"#a"), (2, None), (14, b"open"), (3, b"#late")]:
        landing.deliver(
            "flume_events", {"event_id": second, "ts": at(second), "body": body}
        )
    job = console_job(setup, landing.stream("flume_events"))
    job.catch_up()
    report_lines = [
        line
        for seconds in (60, 10)
        for line in (
            f"Popular topics in last {seconds} seconds (1 total):",
            "#a (1 tweets)",
        )
    ]
    first_interval_lines = ["#a", "null", *report_lines, "Received 2 flume events."]
    assert capsys.readouterr().out.splitlines() == [
        *first_interval_lines,
        *report_lines,
        "Received 0 flume events.",
    ]
    assert "Received 3 flume events." in [
        row.line for row in job.read("console").collect()
    ]


def test_producer_logs_to_console_while_publishing(
    spark, setup, landing, tmp_path, capsys
):
    notices_landing = LandingFolder(spark, tmp_path / "notices")
    topic_log = TopicFolder.create(spark, f"{tmp_path}/log")
    landing.deliver("posts", post(1, 0, "rain #a", ["a"]), post(2, 1, "sun #b", ["b"]))
    notices_landing.deliver("feed_notices", notice(1, 2, "limit", withheld=7))
    job_args = (
        landing.stream("posts"),
        topic_log,
        "news",
        ["rain"],
        notices_landing.stream("feed_notices"),
    )
    producer_job(replace(setup, echo=True), *job_args).catch_up()
    expected = ["Tweet:rain #a", "Hashtag: a", "Got track limitation notice:7"]
    assert capsys.readouterr().out.splitlines() == expected
    assert_same_rows(
        topic_log.read().select("msg_key", "msg_value"), [("0", "rain #a")]
    )


@pytest.mark.parametrize("forget_after, again", [(None, []), (1, [("1-0", at(9_001))])])
def test_redeliveries_are_deduplicated_until_state_expires(
    spark, setup, landing, forget_after, again
):
    setup = replace(setup, lateness=1, forget_after=forget_after)
    topic_log = TopicFolder.create(spark, f"{setup.output_dir}/topics")
    first_batch = [post(1, 5_001, "", ["a"]), post(1, 5_000, "", ["a"])]
    for posts in (first_batch, [post(2, 0, "", ["old"])], [post(1, 9_001, "", ["a"])]):
        landing.deliver("posts", *posts)
        tag_producer_job(setup, landing.stream("posts"), topic_log).catch_up()
        time.sleep(2.1 if forget_after and posts is first_batch else 0)
    expected = [("1-0", at(5_000)), ("2-0", at(0)), *again]
    assert_same_rows(topic_log.read().select("msg_key", "ts"), expected)


def test_processing_time_job_counts_backlog_on_ingestion_and_reports_while_idle(
    setup, landing
):
    landing.deliver("messages", message(1, 9_000, "#a"), message(2, -9_000, "#a"))
    job = processing_time_job(setup, landing.log, "board", "trends")
    start_time = time.time()
    job.start()
    try:
        while job.read("received").count() < 7 and time.time() < start_time + 120:
            time.sleep(1)
    finally:
        job.stop()
    processing_time_job(setup, landing.log, "board", "trends").catch_up()
    received = sorted(collect_rows(job.read("received")))
    assert [row.n for row in received[:7]] == [2, 0, 0, 0, 0, 0, 0]
    assert received[0].batch_end / 1e6 >= start_time
    assert ("Popular topics in last 10 seconds (0 total):",) in collect_rows(
        job.read("report_text")
    )


def test_wall_clock_job_closes_windows_without_new_input(setup, landing):
    landing.deliver("messages", message(1, 0, "#a #a"))
    job = wall_clock_job(setup, landing.stream("messages").drop("ts"))
    start_time = time.time()
    job.start()
    try:
        while job.read("reports").isEmpty() and time.time() < start_time + 120:
            time.sleep(0.5)
    finally:
        job.stop()
    rows = collect_rows(job.read("reports"))
    assert {(row.window_seconds, row.tag, row.n) for row in rows} == {
        (60, "#a", 2),
        (10, "#a", 2),
    }
    assert all(start_time <= row.window_end / 1e6 <= time.time() for row in rows)


def test_each_wall_clock_record_is_in_thirty_long_and_five_short_windows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, messages=[message(n, n * 900, "#a") for n in range(4)]
    )
    totals_df = (
        wall_clock_top_tags(spark, data_dir, batches=2)
        .groupBy("window_seconds")
        .sum("n")
    )
    assert_same_rows(totals_df, [(60, 4 * 30), (10, 4 * 5)])


def test_job_runs_until_stop_event_is_set(spark, setup, landing):
    landing.deliver("messages", message(1, 0))
    job = StreamJob(spark, setup, interval=1)
    stop_event = threading.Event()
    job.step(
        "tell", landing.stream("messages"), lambda batch_df, batch_id: stop_event.set()
    )
    job.run(until=stop_event)
    assert stop_event.is_set() and not job.queries[0].isActive


def test_step_failure_stops_job_and_preserves_spark_conf(spark, setup, landing):
    def fail(batch_df, batch_id):
        raise OSError("disk full")

    landing.deliver("messages", message(1, 0))
    original_conf = spark.conf.getAll
    job = StreamJob(spark, setup, interval=1)
    job.step("healthy", landing.stream("messages"), lambda batch_df, batch_id: None)
    job.step("failing", landing.stream("messages"), fail)
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.run()
    assert not any(query.isActive for query in job.queries)
    assert spark.conf.getAll == original_conf
