"""Tests for restatement, compaction and retention of hourly tables, including failures and retries."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from hashpulse.functions.periods import HOUR
from hashpulse.plans.stores.upkeep import topics_job_with_retention, expire_and_compact
from hashpulse.storage import logs
from hashpulse.storage.files import ManagedFolder
from hashpulse.storage.logs import HourlyLog, HourlyText
from hashpulse.streaming.job import JobSetup
from tests.comparing import assert_same_rows
from tests.landing import LandingFolder
from tests.made_up import message

SCHEMA = "window_end timestamp, value string"
HOURS = [f"1970-01-01T0{hour}" for hour in range(3)]


@pytest.fixture
def rows(spark):
    def make_hourly_df(count: int, value: str):
        window_ends_df = spark.range(count, numPartitions=1).select(
            timestamp_seconds(col("id") * HOUR)
        )
        return window_ends_df.toDF("window_end").withColumn("value", lit(value))

    return make_hourly_df


def values(table, hours=None) -> str:
    return "".join(sorted(row.value for row in table.read(hours).collect()))


def count_parts_per_hour(table_dir: Path) -> list[int]:
    return [len(list(table_dir.glob(f"hour={hour}/part=*"))) for hour in HOURS]


def test_restating_timestamps_replaces_or_deletes_earlier_rows(spark, tmp_path, rows):
    table = HourlyLog(spark, str(tmp_path), SCHEMA)
    table.write(rows(3, "a"), 0)
    for _ in range(2):
        table.write(rows(1, "b"), 1, restated=rows(2, "").select("window_end"))
        assert [values(table, [hour]) for hour in HOURS] == ["b", "", "a"]
        table.compact(HOURS)


def test_expire_and_compact_removes_files_and_is_replay_safe(spark, tmp_path, rows):
    table = HourlyLog(spark, str(tmp_path), SCHEMA)
    for _ in range(2):
        for batch_id, value in enumerate("ab"):
            table.write(rows(3, value), batch_id)
        expire_and_compact(table, now=2 * HOUR, keep_seconds=HOUR)
        assert (values(table), count_parts_per_hour(tmp_path)) == ("aabb", [0, 1, 2])
    assert all(HOURS[1] in path for path in table.read([HOURS[1]]).inputFiles())


@pytest.mark.parametrize("failing", ["move_to", "remove"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, rows, failing
):
    table = HourlyLog(spark, str(tmp_path), SCHEMA)
    for batch_id, value in enumerate("ab"):
        table.write(rows(1, value), batch_id)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ManagedFolder, failing)
        table.compact(HOURS)
    assert values(table) == "ab"
    table.compact(HOURS)
    assert values(table) == "ab"


def test_parts_from_previous_run_are_superseded_but_not_deleted(
    spark, tmp_path, rows, monkeypatch
):
    HourlyLog(spark, str(tmp_path), SCHEMA).write(rows(3, "a"), 0)
    monkeypatch.setattr(logs, "_own_parts", {})
    table = HourlyLog(spark, str(tmp_path), SCHEMA)
    expire_and_compact(table, now=2 * HOUR, keep_seconds=HOUR)
    assert (values(table), count_parts_per_hour(tmp_path)) == ("aa", [1, 2, 1])
    assert [
        Path(path).parent.name.split("=")[1] for path in table.superseded()
    ] == HOURS[:2]


def test_text_partition_is_compacted_in_order_on_hour_rollover(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(logs, "MANY_PARTS", 2)
    table = HourlyText(spark, str(tmp_path), "value string", order=["window_end"])
    for batch_id, paragraph in enumerate(["z\ny\n", "a\n"]):
        table.write(rows(1, paragraph), batch_id)
    table.write(rows(2, "next").offset(1), 2)
    assert count_parts_per_hour(tmp_path) == [1, 1, 0]
    text_files = sorted(tmp_path.glob(f"hour={HOURS[0]}/*/*.txt"))
    assert "".join(path.read_text() for path in text_files) == "z\ny\n\na\n\n"


def test_job_with_retention_expires_old_reports(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "landing")
    landing.deliver("messages", message(1, 0, "#old"), message(2, 20))
    landing.deliver("messages", message(3, 2 * HOUR, "#new"), message(4, 2 * HOUR + 20))
    setup = JobSetup(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    job = topics_job_with_retention(setup, landing.log, "trends", keep_seconds=HOUR)
    job.catch_up()
    assert_same_rows(job.read("reports").select("tag").distinct(), [("#new",)])
    assert not list(tmp_path.glob("output/*/hour=2024-03-14T23/*"))
