"""Input table schemas and readers. Explicit schemas avoid opening files for schema inference.

``ts`` is always the arrival time.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashpulse.storage import files

SCHEMAS = {
    # One row per delivery of a post; a post can be redelivered later.
    "posts": """
        post_id bigint, ts timestamp, text string, hashtag_entities array<string>,
        created_at timestamp, user_id bigint, lang string, repost_of bigint,
        geo struct<lat: double, lon: double>""",
    # One row per delivery of a record from a partitioned topic log.
    "messages": """
        topic string, partition_id bigint, msg_offset bigint, ts timestamp,
        msg_key string, msg_value string""",
    # Binary events from a collection agent, normally a post's text in UTF-8.
    "flume_events": "event_id bigint, ts timestamp, body binary",
    # Raw lines saved by a standby collector, mostly posts as JSON.
    "feed_lines": "line_id bigint, ts timestamp, raw_line string",
    # Control notices from the post feed: delete, scrub_geo, limit and stall.
    "feed_notices": """
        notice_id bigint, ts timestamp, kind string, connection_id bigint, post_id bigint,
        user_id bigint, withheld bigint, percent_full int""",
    # Offsets committed by consumers of the topic log.
    "consumer_offsets": """
        consumer_group string, topic string, partition_id bigint, next_offset bigint,
        committed_at timestamp""",
    # The keyword list for each topic.
    "track_rules": "rule_id bigint, topic string, phrase string",
    # Manually assigned sentiment labels.
    "post_labels": "post_id bigint, sentiment string",
}
# The three independent sources of post text.
INPUTS = ("posts", "flume_events", "messages")


def column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet, ORC or JSON files from a landing directory.

    ``files_per_batch`` spreads a backlog over several micro-batches, oldest files first.
    """
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so convert the file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, file_format, schema, **options)
