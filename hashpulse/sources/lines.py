"""Streaming sources for landing directories of raw text from a collector or an agent's file sink.

Lines have no arrival timestamp, so each uses its file's modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, struct, when, xxhash64
from pyspark.sql.types import StructType

from hashpulse.operators.feed_lines import POST_COLUMNS, REJECTED_VERDICTS, parse_lines
from hashpulse.sources.tables import SCHEMAS, stream_files


def _stream_raw_lines(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    lines = stream_files(spark, path, "raw_line string", "text", files_per_batch)
    return lines.select("raw_line", col("_metadata.file_modification_time").alias("ts"))


def _parse_posts(lines: DataFrame) -> DataFrame:
    # Avoid a filter here: predicate pushdown would cause each line to be parsed many times.
    post_array = when(col("verdict") == "post", array(struct("ts", *POST_COLUMNS)))
    posts = parse_lines(lines).select(inline(post_array))
    return posts.withColumn("created_at", coalesce("created_at", "ts"))


def _parse_events(lines: DataFrame) -> DataFrame:
    body = col("raw_line").cast("binary").alias("body")
    return lines.select(xxhash64("ts", "raw_line").alias("event_id"), "ts", body)


LINE_READERS = {"posts": _parse_posts, "flume_events": _parse_events}


def stream_lines(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files using the schema of ``table``. Columns missing from a line are null.

    For ``posts``, lines are the post service's native JSON, and non-post lines are skipped;
    ``stream_invalid_lines`` returns the malformed ones.
    For ``flume_events``, each line is the body of one event.
    """
    if table not in LINE_READERS:
        raise ValueError(f"{table} can't be read from raw lines")
    lines = _stream_raw_lines(spark, path, files_per_batch)
    return LINE_READERS[table](lines).to(StructType.fromDDL(SCHEMAS[table]))


def stream_invalid_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream collector lines that aren't posts, notices or blank, each with its ``verdict``."""
    record_array = array(struct("ts", "verdict", "raw_line"))
    parsed = parse_lines(_stream_raw_lines(spark, path, files_per_batch))
    return parsed.select(
        inline(when(col("verdict").isin(REJECTED_VERDICTS), record_array))
    )
