"""Human-readable output: report text and counts of received records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    flatten,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)

from hashpulse.functions.periods import HOUR, period_start
from hashpulse.operators.windows import WINDOW_KEYS

# Format strings for the human-readable output.
HEADING_TEMPLATE = "Popular topics in last %d seconds (%d total):"
TAG_TEMPLATE = "%s (%d tweets)"
EVENTS_RECEIVED_TEMPLATE = "Received %d flume events."
MESSAGES_RECEIVED_TEMPLATE = "Received %d kafka messages."
POST_TEMPLATE = "Tweet:%s"
ENTITY_TEMPLATE = "Hashtag: %s"
# Maps each notice type to its format string and argument columns.
NOTICE_TEMPLATES = {
    "delete": ("Got a status deletion notice id:%s", "post_id"),
    "limit": ("Got track limitation notice:%s", "withheld"),
    "scrub_geo": ("Got scrub_geo event userId:%supToStatusId:%s", "user_id", "post_id"),
    "stall": ("Got stall warning:%s", "percent_full"),
}


def render_reports(
    reports: DataFrame, windows: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per report with its ``lines``: the heading, then the tags by rank.

    Any of ``windows`` without tags gets a heading with a total of 0. The output is partitioned by
    hour and sorted by time within each partition.
    """
    if windows is not None:
        empty_reports = windows.withColumn("total", lit(0))
        reports = reports.unionByName(empty_reports, allowMissingColumns=True)
    line = struct("rank", format_string(TAG_TEMPLATE, "tag", "n").alias("line"))
    tag_lines = sort_array(collect_list(when(col("rank").isNotNull(), line)))["line"]
    heading = format_string(HEADING_TEMPLATE, "window_seconds", F.max("total"))
    return (
        reports.withColumn("hour", period_start("window_end", HOUR))
        .repartition(*by, "hour")
        .groupBy(*by, "hour", *WINDOW_KEYS)
        .agg(array_prepend(tag_lines, heading).alias("lines"))
        .sortWithinPartitions(*by, "window_end", desc("window_seconds"))
        .drop("hour")
    )


def add_captions(
    rendered: DataFrame, by: Sequence[str] = (), restated: bool = False
) -> DataFrame:
    """Prepend a caption line with the timestamp and group to each report."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc = timestamp_add("second", unix_seconds("window_end"), epoch).cast("string")
    time_label = concat(lit("["), utc, lit(" UTC, restated]" if restated else " UTC]"))
    return rendered.withColumn(
        "lines", array_prepend("lines", concat_ws(" ", time_label, *by))
    )


def report_text(rendered: DataFrame) -> DataFrame:
    """Format each captioned report as a single string so that it is never split across files."""
    return add_captions(rendered).select(
        concat_ws("\n", "lines", lit("")).alias("value")
    )


def render_received_counts(
    counts: DataFrame, batch_ends: DataFrame, template: str
) -> DataFrame:
    """Sum ``n`` per ``batch_end``, zero-filling from ``batch_ends``, and add a formatted ``line``."""
    by_batch = counts.unionByName(batch_ends.withColumn("n", lit(0))).groupBy(
        "batch_end"
    )
    return by_batch.agg(F.sum("n").alias("n")).withColumn(
        "line", format_string(template, "n")
    )


def printed(column: str) -> Column:
    """Cast a column to string for display, rendering nulls as "null"."""
    return coalesce(col(column).cast("string"), lit("null"))


def render_console_lines(
    rendered: DataFrame,
    received: DataFrame | None = None,
    samples: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Return numbered console lines per ``batch_end``: samples, reports, then received count."""

    def build_section(
        df: DataFrame, end_col: str, section_no: int, sort_key: Column, lines: Column
    ) -> DataFrame:
        fields = (
            lit(section_no).alias("part"),
            sort_key.alias("place"),
            lines.alias("lines"),
        )
        return df.select(
            col(end_col).alias("batch_end"), struct(*fields).alias("section")
        )

    sections = [
        build_section(rendered, "window_end", 1, -col("window_seconds"), col("lines"))
    ]
    if samples is not None:
        sections += [
            build_section(
                samples, "batch_end", 0, col("sample_no"), array(printed(text))
            )
        ]
    if received is not None:
        sections += [build_section(received, "batch_end", 2, lit(0), array("line"))]
    lines = flatten(sort_array(collect_list("section"))["lines"]).alias("lines")
    return explode_numbered_lines(
        reduce(DataFrame.union, sections).groupBy("batch_end").agg(lines)
    )


def explode_numbered_lines(df: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per ``line``, with a 1-based ``line_no``."""
    exploded = df.select(
        "*", posexplode(coalesce("lines", array())).alias("line_no", "line")
    )
    return exploded.withColumn("line_no", col("line_no") + 1).drop("lines")
