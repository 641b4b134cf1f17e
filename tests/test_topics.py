"""Tests for file-backed topics and the Kafka logic that can be checked without a broker."""

import json

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from hashpulse.operators.offsets import filter_from_offsets
from hashpulse.sources.tables import read_table
from hashpulse.sources.topics import (
    KafkaCluster,
    Subscription,
    TopicFolder,
    from_kafka,
    open_log,
    to_kafka,
    topic_list,
)
from tests.comparing import assert_same_rows
from tests.made_up import message, write_tables

# Dummy broker addresses; nothing connects to them.
BROKERS = "one.invalid:9092,two.invalid:9092"
OFFSETS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"


def test_topic_list_deduplicates_without_normalizing_names():
    assert topic_list("a,A, b,a") == ["a", "A", " b"]


def test_kafka_options(spark):
    cluster = open_log(spark, f"kafka://{BROKERS}", records_per_batch=5000)
    assert cluster.read_options(Subscription("a,b", "board", 12), "latest") == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "groupIdPrefix": "board",
        "minPartitions": "12",
        "maxOffsetsPerTrigger": "5000",
    }
    assert "subscribePattern" in cluster.read_options(Subscription(), "earliest")
    assert cluster.write_options()["kafka.acks"] == "all"


def test_kafka_starting_offsets_cover_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(KafkaCluster, "partitions", lambda cluster, topic: [0, 1])
    offsets_df = spark.createDataFrame(
        [("a", 1, 70), ("a", 9, 5), ("other", 0, 3)], OFFSETS_SCHEMA
    )
    offsets_json = KafkaCluster(spark, BROKERS).starting_offsets(
        Subscription("a,b"), offsets_df
    )
    assert json.loads(offsets_json) == {
        "a": {"0": -2, "1": 70},
        "b": {"0": -2, "1": -2},
    }


@pytest.mark.parametrize("in_scan", [1, 64])
def test_consumed_offsets_are_skipped_via_pushdown(
    spark, tmp_path, monkeypatch, capsys, in_scan
):
    monkeypatch.setattr("hashpulse.operators.offsets.POSITIONS_IN_SCAN", in_scan)
    records = [
        message(offset, 0, partition_id=part)
        for part in range(3)
        for offset in range(3)
    ]
    messages_df = read_table(
        spark, write_tables(tmp_path, messages=records), "messages"
    )
    offsets_df = spark.createDataFrame(
        [("trends", 0, 3), ("trends", 1, 2)], OFFSETS_SCHEMA
    )
    unread_df = filter_from_offsets(messages_df, offsets_df).select(
        "partition_id", "msg_offset"
    )
    assert_same_rows(unread_df, [(1, 2), (2, 0), (2, 1), (2, 2)])
    unread_df.explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,3)" in capsys.readouterr().out


def test_kafka_round_trip_preserves_timestamps(spark):
    rows = [("a", 3, "0", "#кот"), ("a", None, None, None)]
    df = spark.createDataFrame(
        rows, "topic string, ts long, msg_key string, msg_value string"
    )
    sent_df = to_kafka(df.withColumn("ts", timestamp_micros("ts")))
    binary_cols = {name: col(name).cast("binary") for name in ("key", "value")}
    metadata_cols = {
        "partition": lit(1),
        "offset": lit(2**40),
        "timestamp": timestamp_micros(lit(7)),
    }
    received_df = from_kafka(sent_df.withColumns(binary_cols | metadata_cols))
    assert_same_rows(
        received_df, [(topic, 1, 2**40, ts or 7, *rest) for topic, ts, *rest in rows]
    )


def test_topic_folder_publish_is_idempotent_and_assigns_unique_offsets(spark, tmp_path):
    log = TopicFolder.create(spark, str(tmp_path / "log"))
    rows = [(topic, str(key)) for topic in ("a", "A", "a/b") for key in range(3)]
    for batch_id in (0, 1, 1):
        log.publish(
            spark.createDataFrame(rows, "topic string, msg_key string"), batch_id
        )
    assert_same_rows(log.read().select("topic", "msg_key"), rows * 2)
    assert (
        log.read().select("topic", "partition_id", "msg_offset").distinct().count()
        == 18
    )
