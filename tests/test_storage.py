"""Table writes are idempotent and touch only the affected partitions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hashpulse.plans.ingestion.raw import ingest_feed_lines
from hashpulse.plans.rankings.sliding import report_lines
from hashpulse.plans.stores.history import backfill_report_history
from hashpulse.plans.stores.posts import PostArchive, PostStore
from hashpulse.sources.tables import read_table
from hashpulse.storage.batches import BatchTable, BatchState, KeyedTable
from hashpulse.storage.hourly import HourlyTable
from hashpulse.storage.scratch import SHARED_FOLDER_SETTING, shared_folder
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import at, message, notice, post, write_tables


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def get_hour_partitions(paths: set[Path]) -> set[str]:
    return {path.parents[1].name for path in paths}


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id, df in [
        (0, spark.range(2)),
        (0, spark.range(5)),
        (1, spark.range(2, 3)),
    ]:
        table.write(df, batch_id)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=0", "batch=1"]


def test_batch_state_cleanup_only_removes_batches_from_current_run(spark, tmp_path):
    BatchState(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    restarted_state = BatchState(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        restarted_state.write(spark.range(batch_id), batch_id)
    assert restarted_state.batch_ids() == [0, 2, 3]
    assert restarted_state.received_by(3).count() == 2


def create_keyed_sum_table(spark, table_dir: Path, **options) -> KeyedTable:
    agg_exprs = [F.sum("n").alias("n")]
    return KeyedTable(
        spark, str(table_dir), "id bigint, n bigint", ["id"], agg_exprs, **options
    )


def test_upserts_accumulate_across_compactions_and_replays(spark, tmp_path):
    table = create_keyed_sum_table(spark, tmp_path, fan_in=2)
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6]:
        table.write(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
        assert_same_rows(table.read(), enumerate(range(batch_id + 1, 0, -1)))
    dir_names = sorted(path.name for path in tmp_path.iterdir())
    assert dir_names == ["batch=4", "batch=5", "batch=6", "merged=0-3", "merged=4-5"]


def test_single_row_upsert_does_not_read_or_rewrite_table(spark, tmp_path):
    table = create_keyed_sum_table(spark, tmp_path)
    table.write(spark.range(1_000).withColumn("n", lit(1)), 0)
    # Deliberately corrupt the data files so that any read of the existing rows fails.
    for path in list_data_files(tmp_path):
        path.write_bytes(b"unreadable")
    assert_same_rows(table.write(spark.range(1).withColumn("n", lit(5)), 1), [(0, 5)])


def test_partitions_from_previous_run_are_superseded_but_not_deleted(spark, tmp_path):
    def to_df(*rows):
        return spark.createDataFrame(rows, "id bigint, hour string")

    HourlyTable(spark, str(tmp_path), "id bigint").replace_hours(
        to_df((1, "a"), (2, "b"), (3, "c"))
    )
    old_files = list_data_files(tmp_path)
    table = HourlyTable(spark, str(tmp_path), "id bigint")
    table.replace_hours(to_df((4, "a")), hours=["b"])
    table.replace_hours(to_df((5, "a")))
    assert_same_rows(table.read(), [(5, "a"), (3, "c")])
    assert table.read(["b"]).isEmpty() and old_files < list_data_files(tmp_path)
    assert table.superseded() == [f"{tmp_path}/hour={hour}/version=1" for hour in "ab"]


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_notices_are_idempotent_and_rewrite_only_affected_partitions(spark, tmp_path):
    coords = (1.0, 2.0)
    data_dir = write_tables(
        tmp_path / "input",
        posts=[
            post(1, 0, geo=coords),
            post(2, 3600, geo=coords),
            post(3, 7200, geo=coords),
        ],
        feed_notices=[
            notice(1, 0, "delete", post_id=1),
            notice(2, 0, "scrub_geo", post_id=2, user_id=2),
        ],
    )
    store_dir = tmp_path / "store"
    store = PostStore(spark, str(store_dir))
    notices = read_table(spark, data_dir, "feed_notices")
    store.load(read_table(spark, data_dir, "posts"))
    files_after_load = list_data_files(store_dir)
    store.apply(notices)
    files_after_apply = list_data_files(store_dir)
    store.apply(notices)
    assert get_hour_partitions(files_after_load & files_after_apply) == {
        "hour=2024-03-15T01"
    }
    assert list_data_files(store_dir) == files_after_apply
    remaining_df = store.read().select("post_id", "lat", "scrubbed")
    assert_same_rows(remaining_df, [(2, None, True), (3, 1.0, False)])


def test_merge_lines_is_idempotent_and_order_independent(spark, tmp_path, data_dirs):
    lines_df = read_table(spark, data_dirs["awkward"], "feed_lines")
    bulk, incremental = (
        PostArchive(spark, str(tmp_path / name)) for name in ("whole", "parts")
    )
    bulk.merge_lines(lines_df)
    for predicate in ("line_id % 2 = 1", "line_id % 2 = 0"):
        incremental.merge_lines(lines_df.where(predicate))
    files_before_replay = list_data_files(tmp_path)
    incremental.merge_lines(lines_df)
    assert list_data_files(tmp_path) == files_before_replay
    assert_same_rows(incremental.read(), bulk.read())
    assert_same_rows(incremental.unusable.read(), bulk.unusable.read())


def test_backfill_rerun_overwrites_only_requested_hour(spark, tmp_path):
    records = [
        message(1, -5, "#before"),
        message(2, 5, "#after"),
        message(3, 4000, "#later"),
    ]
    data_dir = write_tables(tmp_path / "input", messages=records)
    out_dir = tmp_path / "reports"
    expected = collect_rows(
        backfill_report_history(spark, data_dir, output_dir=str(out_dir))
    )
    old_files = list_data_files(out_dir)
    hour = "2024-03-14T23"
    rerun_df = backfill_report_history(
        spark, data_dir, hours=(hour, hour), output_dir=str(out_dir)
    )
    assert_same_rows(rerun_df, expected)
    assert get_hour_partitions(old_files ^ list_data_files(out_dir)) == {f"hour={hour}"}


def test_bad_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic lines: a valid post, truncated JSON, a post with no text and a blank line.
    raw = ['{"id": 1, "text": "#a"}', '{"id": 2, "te', '{"id": 3}', " "]
    lines = [
        {"line_id": n, "ts": at(n), "raw_line": line} for n, line in enumerate(raw)
    ]
    out_dir = f"{tmp_path}/landed"
    ingest_feed_lines(
        spark, write_tables(tmp_path, feed_lines=lines), output_dir=out_dir
    )
    posts_df, bad_df = (
        spark.read.parquet(f"{out_dir}/table={name}")
        for name in ("posts", "quarantine")
    )
    assert_same_rows(posts_df.select("post_id", "text"), [(1, "#a")])
    assert_same_rows(
        bad_df.select("verdict", "raw_line"), zip(["malformed", "invalid"], raw[1:])
    )


def test_written_reports_preserve_line_order(spark, tmp_path):
    data_dir = write_tables(tmp_path, posts=[post(1, 1, "#b #a #b")])
    report_lines(spark, data_dir, output_dir=f"{tmp_path}/text")
    report_text = "".join(
        path.read_text() for path in (tmp_path / "text").glob("*.txt")
    )
    assert report_text == "".join(
        f"[2024-03-14 23:00:05 UTC]\nPopular topics in last {seconds} seconds (2 total):\n"
        "#b (2 tweets)\n#a (1 tweets)\n\n"
        for seconds in (60, 10)
    )
