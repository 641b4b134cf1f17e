"""End-to-end CLI tests, from argument parsing to output tables."""

import json
import os

import pytest

from hashpulse.cli import main
from tests.comparing import assert_same_rows
from tests.made_up import BASE_EPOCH_SECONDS, message, post, write_rows, write_tables


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a function that runs a CLI job on the available input and returns its output path."""

    def run(job: str, *options) -> str:
        path_args = [
            "--output",
            tmp_path / job,
            "--checkpoint",
            tmp_path / f"{job}-checkpoint",
        ]
        args = [
            "stream",
            job,
            *path_args,
            "--catch-up",
            "--state-partitions",
            2,
            *options,
        ]
        main(list(map(str, args)), spark)
        return str(tmp_path / job)

    return run


def test_json_posts_are_reported_to_console(stream, tmp_path, capsys):
    texts = {
        "00:01": "rain #wet #wet #cold",
        "00:02": "sun #dry",
        "00:16": "Rain again",
    }
    lines = [
        json.dumps({"post_id": post_id, "ts": f"2024-03-14T23:{time}Z", "text": text})
        for post_id, (time, text) in enumerate(texts.items())
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/1.json").write_text("\n".join(lines))

    stream(
        "posts",
        "--posts",
        tmp_path / "landing",
        "--format=json",
        "--keywords=rain",
        "--echo",
    )

    stdout = capsys.readouterr().out
    for seconds in (60, 10):
        heading = f"[2024-03-14 23:00:05 UTC]\nPopular topics in last {seconds} seconds (2 total):"
        assert f"{heading}\n#wet (2 tweets)\n#cold (1 tweets)\n" in stdout
    assert stdout.startswith("rain #wet #wet #cold\n") and "#dry" not in stdout


@pytest.mark.parametrize(
    "job, lines",
    [
        (
            "posts",
            [
                b'{"id": 1, "text": "#a #a"}',
                b'{"limit": {}}',
                b'{"id": 2, "text": "#cut',
            ],
        ),
        ("events", [b"#a", b"", b"\xff #a"]),
    ],
)
def test_raw_lines_use_file_mtime_as_arrival_time(spark, stream, tmp_path, job, lines):
    # The input is synthetic, and each job's last line is intentionally malformed.
    (tmp_path / "landing").mkdir()
    for second in (1, 16):
        file = tmp_path / f"landing/{second}.txt"
        file.write_bytes(b"\n".join(lines))
        os.utime(file, (BASE_EPOCH_SECONDS + second, BASE_EPOCH_SECONDS + second))
    output_dir = stream(job, f"--{job}", tmp_path / "landing", "--format=lines")
    reports_df = spark.read.parquet(f"{output_dir}/reports").select(
        "window_seconds", "tag", "n"
    )
    assert_same_rows(reports_df, [(60, "#a", 2), (10, "#a", 2)])
    if job == "posts":
        quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").select(
            "verdict", "raw_line"
        )
        assert_same_rows(quarantine_df, [("malformed", lines[-1].decode())] * 2)


def test_quarantine_is_written_only_for_hours_with_malformed_lines(stream, tmp_path):
    # The input is synthetic, and one line is intentionally truncated.
    valid_line, truncated_line = '{"id": 1, "text": "#a"}', '{"id": 2, "text": "#cut'
    (tmp_path / "landing").mkdir()
    for second, line in {1: truncated_line, 2: valid_line, 3: valid_line}.items():
        file = tmp_path / f"landing/{second}.txt"
        file.write_text(line)
        os.utime(file, (BASE_EPOCH_SECONDS + second, BASE_EPOCH_SECONDS + second))

    stream(
        "posts",
        "--posts",
        tmp_path / "landing",
        "--format=lines",
        "--files-per-batch=1",
    )

    (partition_dir,) = (tmp_path / "posts/quarantine").iterdir()
    assert partition_dir.name == "hour=2024-03-14T23"
    assert len(list(partition_dir.iterdir())) == 1


def test_consumer_reads_producer_messages(spark, stream, tmp_path):
    posts = [post(1, 0, "#a #b", ["a", "b"]), post(2, 13, "#c", ["c"])]
    write_rows(tmp_path / "landing/1.parquet", "posts", posts)
    log_args = ["--log", tmp_path / "log"]
    stream("producer", *log_args, "--posts", tmp_path / "landing", "--topic=news")
    output_dir = stream(
        "topics", *log_args, "--group=board", "--topics=news,other", "--windows=4/2"
    )
    reports_df = spark.read.parquet(f"{output_dir}/reports").select(
        "window_seconds", "tag", "n"
    )
    assert_same_rows(reports_df, [(4, "#a", 2), (4, "#b", 2)])


@pytest.mark.parametrize(
    "options, complaint",
    [
        (["--group=g"], "required: --topics"),
        (["--group=g", "--topics=a,,b"], "topic names"),
        (["--group= ", "--topics=a"], "needs a name"),
        (["--group=g", "--topics=a", "--parallelism=0"], "at least 1"),
        (["--group=g", "--topics=a", "--windows=7/2"], "multiple of the slide"),
        (["--group=g", "--topics=a", "--checkpoint="], "checkpoint folder"),
        (["--group=g", "--topics=a", "--log=kafka://no-port"], "host:port"),
    ],
)
def test_invalid_arguments_are_rejected(stream, tmp_path, capsys, options, complaint):
    with pytest.raises(SystemExit) as exc_info:
        stream("at_least_once", "--log", tmp_path / "log", *options)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_query_result_is_printed_or_saved(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, messages=[message(1, 0, "#a #a #b")])
    main(["query", "latest_top_tags", data_dir], spark)
    assert "#b" in capsys.readouterr().out
    main(
        ["query", "latest_top_tags", data_dir, "--k=1", f"--save={tmp_path}/saved"],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved").select("tag", "n"), [("#a", 2)] * 2
    )
