"""Parse and decode raw collector output into posts and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when

from hashpulse.functions.text import decode_utf8
from hashpulse.operators.bodies import recover_texts
from hashpulse.operators.feed_lines import POST_COLUMNS, REJECTED_VERDICTS, parse_lines
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch


def write_feed_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw lines, write them to a new directory in one pass and return the stored rows.

    ``table=posts`` holds valid posts, ``table=quarantine`` holds malformed and invalid lines with
    their raw text, and ``table=skipped`` holds one row per blank line or notice.
    """
    is_post = col("verdict") == "post"
    is_rejected = col("verdict").isin(REJECTED_VERDICTS)
    parsed_lines = parse_lines(lines).select(
        "line_id",
        "ts",
        "verdict",
        *[when(is_post, col(column)).alias(column) for column in POST_COLUMNS],
        when(is_rejected, col("raw_line")).alias("raw_line"),
        when(is_post, "posts")
        .when(is_rejected, "quarantine")
        .otherwise("skipped")
        .alias("table"),
    )
    parsed_lines.write.partitionBy("table").parquet(output_dir)
    return lines.sparkSession.read.schema(parsed_lines.schema).parquet(output_dir)


def ingest_feed_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines and return each line's verdict, with the parsed fields of valid posts."""
    lines = read_table(spark, data_dir, "feed_lines")
    stored_lines = write_feed_lines(lines, output_dir or Scratch(spark, "lines").path)
    return stored_lines.drop("raw_line", "table")


def decode_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event body to text and flag whether it was valid UTF-8."""
    return read_table(spark, data_dir, "flume_events").select(
        "event_id",
        "ts",
        decode_utf8(col("body")).alias("text"),
        is_valid_utf8(col("body").cast("string")).alias("well_formed"),
    )


def unpack_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract individual posts from Flume events, repairing malformed bodies.

    Plain decoding leaves framing bytes attached to tags and corrupts accents in Latin-1 text.
    """
    return recover_texts(read_table(spark, data_dir, "flume_events"))
