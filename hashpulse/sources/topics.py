"""Topic sources and sinks, backed by a Kafka cluster or a directory that emulates one.

Both return rows with the ``messages`` schema, so jobs are independent of the backend.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.types import StructType

from hashpulse.functions.text import decode_utf8
from hashpulse.operators.offsets import filter_from_offsets, get_end_offsets
from hashpulse.operators.ranking import ROWS_PER_TASK, row_index_in_partition
from hashpulse.sources.tables import SCHEMAS, column_names, stream_files
from hashpulse.storage import files
from hashpulse.storage.batches import STAGING, write_once

KAFKA_SCHEME = "kafka://"
# The header that carries a record's ``ts`` through Kafka, as epoch microseconds in decimal.
TIME_HEADER = "ts"
# The connector's sentinel value for a partition's earliest offset.
EARLIEST = -2
# Kafka producer settings: wait for all replicas, leave retries to Spark, flush small batches fast.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "0",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}
# The message schema as Spark reads it from a topic directory, with partition columns last.
FOLDER_SCHEMA = """
    partition_id bigint, msg_offset bigint, ts timestamp, msg_key string, msg_value string,
    topic string, batch bigint"""


def topic_list(topics: str | Sequence[str]) -> list[str]:
    """Parse distinct topic names from a list or comma-separated string, without normalizing."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    if not names or not all(
        name and name.strip() and "," not in name for name in names
    ):
        raise ValueError(f"expected one or more topic names, got {topics!r}")
    return list(dict.fromkeys(names))


@dataclass(frozen=True)
class Subscription:
    """Consumer settings: topics, consumer group and minimum read parallelism."""

    topics: str | Sequence[str] | None = None
    group: str | None = None
    parallelism: int | None = None

    def __post_init__(self):
        if self.topics is not None:
            topic_list(self.topics)
        if self.group is not None and not self.group.strip():
            raise ValueError("a consumer group needs a name")
        if self.parallelism is not None and self.parallelism < 1:
            raise ValueError(
                f"read parallelism must be at least 1, got {self.parallelism}"
            )


class TopicSource(Protocol):
    def from_beginning(self, subscription: Subscription) -> DataFrame:
        """Stream the subscribed topics (all topics by default) from their earliest offsets."""

    def from_newest(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        """Stream what is added after the first start with this checkpoint folder."""

    def from_offsets(self, subscription: Subscription, offsets: DataFrame) -> DataFrame:
        """Stream each partition from its ``next_offset``, defaulting to its earliest offset."""


class TopicLog(TopicSource, Protocol):
    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append records with ``topic``, ``msg_key``, ``msg_value`` and ``ts`` columns."""


def pin_positions(offsets: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Persist starting offsets on a job's first run and reuse them, so restarts skip no records."""
    spark = offsets.sparkSession
    path = f"{checkpoint_dir}/start_positions"
    if not files.exists(spark, path):
        write_once(offsets, path)
    return spark.read.schema(offsets.schema).parquet(path)


def apply_subscription(records: DataFrame, subscription: Subscription) -> DataFrame:
    """Apply a subscription's topic filter and parallelism to a stream of all topics."""
    if subscription.topics is not None:
        records = records.where(col("topic").isin(topic_list(subscription.topics)))
    return (
        records.repartition(subscription.parallelism)
        if subscription.parallelism
        else records
    )


def from_pinned_latest_offsets(
    records: DataFrame, snapshot: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Return records starting from the end offsets of ``snapshot`` as of the job's first run."""
    return filter_from_offsets(
        records, pin_positions(get_end_offsets(snapshot), checkpoint_dir)
    )


@dataclass(frozen=True)
class TopicFolder:
    """A topic log stored as Parquet files. Each topic supports a single publishing job."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def __post_init__(self):
        if not self.path:
            raise ValueError("a topic folder needs a path")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> Self:
        """Open the topic directory at ``path``, creating it if it doesn't exist."""
        folder = cls(spark, path, files_per_batch)
        if not files.exists(spark, path):
            files.make_folder(spark, path)
        return folder

    def read(self, schema: str = SCHEMAS["messages"]) -> DataFrame:
        """Read the current records as a batch. ``schema`` can include extra published columns."""
        records = self.spark.read.schema(schema).parquet(self.path)
        return records.select(StructType.fromDDL(schema).names).fillna({"topic": ""})

    def from_beginning(self, subscription: Subscription) -> DataFrame:
        records = stream_files(
            self.spark, self.path, FOLDER_SCHEMA, files_per_batch=self.files_per_batch
        )
        return apply_subscription(
            records.select(column_names("messages")), subscription
        )

    def from_newest(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        return from_pinned_latest_offsets(
            self.from_beginning(subscription), self.read(), checkpoint_dir
        )

    def from_offsets(self, subscription: Subscription, offsets: DataFrame) -> DataFrame:
        return filter_from_offsets(self.from_beginning(subscription), offsets)

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Write ``topic=<name>/batch=<id>`` directories; a replayed batch only adds missing ones.

        Each write task acts as a topic partition. Offsets increase across batches, with gaps.
        """
        with_offsets = records.withColumns(
            {
                "partition_id": spark_partition_id().cast("bigint"),
                "msg_offset": row_index_in_partition() + batch_id * ROWS_PER_TASK,
            }
        )
        with files.ManagedFolder(self.spark, self.path, STAGING) as staging_dir:
            with_offsets.write.partitionBy("topic").parquet(staging_dir.path)
            for topic in files.partition_values(self.spark, staging_dir.path, "topic"):
                target = f"{self.path}/topic={topic}/batch={batch_id}"
                files.move_if_absent(
                    self.spark, f"{staging_dir.path}/topic={topic}", target
                )


@dataclass(frozen=True)
class KafkaCluster:
    """A topic log backed by Kafka. Requires the ``spark-sql-kafka`` package on the classpath.

    ``records_per_batch`` spreads a backlog over several micro-batches.
    """

    spark: SparkSession
    servers: str
    records_per_batch: int | None = None

    def __post_init__(self):
        if not all(":" in server for server in self.servers.split(",")):
            raise ValueError(f"expected host:port[,host:port...], got {self.servers!r}")

    def read_options(
        self, subscription: Subscription, starting_offsets: str
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        if subscription.topics is None:
            options["subscribePattern"] = ".*"
        else:
            options["subscribe"] = ",".join(topic_list(subscription.topics))
        if subscription.group:
            options["groupIdPrefix"] = subscription.group
        if subscription.parallelism:
            options["minPartitions"] = str(subscription.parallelism)
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **PRODUCER_OPTIONS}

    def from_beginning(self, subscription: Subscription) -> DataFrame:
        return self._stream(subscription, "earliest")

    def from_newest(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        return self._stream(subscription, "latest")

    def from_offsets(self, subscription: Subscription, offsets: DataFrame) -> DataFrame:
        return self._stream(subscription, self.starting_offsets(subscription, offsets))

    def starting_offsets(self, subscription: Subscription, offsets: DataFrame) -> str:
        """Build the ``startingOffsets`` JSON. The connector needs an offset for every partition."""
        known_offsets = {
            (row.topic, row.partition_id): row.next_offset for row in offsets.collect()
        }
        offsets_by_topic = {
            topic: {
                partition: known_offsets.get((topic, partition), EARLIEST)
                for partition in self.partitions(topic)
            }
            for topic in topic_list(subscription.topics)
        }
        return json.dumps(offsets_by_topic)

    def partitions(self, topic: str) -> list[int]:
        """Fetch a topic's partition IDs from the brokers using the connector's admin client."""
        admin_client_cls = self.spark._jvm.org.apache.kafka.clients.admin.AdminClient
        admin = admin_client_cls.create({"bootstrap.servers": self.servers})
        try:
            description = admin.describeTopics([topic]).allTopicNames().get()[topic]
            return [info.partition() for info in description.partitions()]
        finally:
            admin.close()

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish with at-least-once delivery; a replayed batch is resent with the same keys."""
        to_kafka(records).write.format("kafka").options(**self.write_options()).save()

    def _stream(self, subscription: Subscription, starting_offsets: str) -> DataFrame:
        options = self.read_options(subscription, starting_offsets)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def open_log(
    spark: SparkSession,
    address: str,
    files_per_batch: int | None = None,
    records_per_batch: int | None = None,
) -> TopicLog:
    """Open the topic log at ``kafka://host:port[,host:port...]`` or at a directory path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaCluster(
            spark, address.removeprefix(KAFKA_SCHEME), records_per_batch
        )
    return TopicFolder.create(spark, address, files_per_batch)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``messages`` schema.

    ``ts`` comes from the record's header, falling back to its Kafka timestamp.
    """
    ts_headers = F.filter("headers", lambda header: header["key"] == TIME_HEADER)
    micros = (
        try_element_at(ts_headers, lit(-1))["value"].cast("string").try_cast("bigint")
    )
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        coalesce(timestamp_micros(micros), "timestamp").alias("ts"),
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("msg_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    micros = unix_micros("ts").cast("string").cast("binary")
    header = struct(lit(TIME_HEADER).alias("key"), micros.alias("value"))
    with_headers = records.select("topic", "msg_key", "msg_value", array(header))
    return with_headers.toDF("topic", "key", "value", "headers")
