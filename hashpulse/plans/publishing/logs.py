"""Producer logging for feed notices and for each published hashtag and its post."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from hashpulse.functions.text import length_or_zero
from hashpulse.operators.keywords import (
    Keywords,
    get_topic_keywords,
    build_keyword_filter,
)
from hashpulse.operators.rendering import (
    ENTITY_TEMPLATE,
    NOTICE_TEMPLATES,
    POST_TEMPLATE,
    printed,
)
from hashpulse.sources.tables import read_table
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.job import BatchWriter, JobSetup, StreamJob, print_lines
from hashpulse.streaming.panes import union_by_name
from hashpulse.streaming.replay import Replay

PUBLISH_INTERVAL = 2
LOG_SCHEMA = "source string, source_id bigint, ts timestamp, line_no int, line string"


def _post_lines(posts: DataFrame) -> DataFrame:
    def format_line(line_offset: int, template: str, column: str) -> Column:
        text = format_string(template, printed(column))
        return struct(
            (2 * col("place") + line_offset).alias("line_no"), text.alias("line")
        )

    entities = posts.select(
        "*", posexplode("hashtag_entities").alias("place", "entity")
    )
    line_pair = inline(
        array(
            format_line(1, POST_TEMPLATE, "text"),
            format_line(2, ENTITY_TEMPLATE, "entity"),
        )
    )
    source_columns = lit("posts").alias("source"), col("post_id").alias("source_id")
    return entities.select(*source_columns, "ts", line_pair)


def _notice_lines(notices: DataFrame) -> DataFrame:
    line_exprs = [
        when(col("kind") == kind, format_string(template, *map(printed, columns)))
        for kind, (template, *columns) in NOTICE_TEMPLATES.items()
    ]
    lines = notices.select(
        lit("feed_notices"), "notice_id", "ts", lit(1), coalesce(*line_exprs)
    )
    return lines.toDF("source", "source_id", "ts", "line_no", "line").dropna(
        subset="line"
    )


def add_producer_step(
    job: StreamJob,
    posts: DataFrame,
    notices: DataFrame | None,
    keywords: Keywords,
    publish: BatchWriter | None = None,
) -> None:
    """Add a step that calls ``publish`` with the matching posts that have hashtag entities.

    If ``notices`` is provided or ``echo`` is enabled, the step also writes the ``log`` table.
    """
    keyword_filter = build_keyword_filter(job.spark, keywords)
    tagged_posts = posts.where(length_or_zero("hashtag_entities") > 0)
    tagged_posts = tagged_posts.select("post_id", "ts", "text", "hashtag_entities")
    logging_enabled = notices is not None or job.setup.echo
    log_sink = (
        job.output("log", LOG_SCHEMA, HourlyLog, time="ts") if logging_enabled else None
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        matched_posts = keyword_filter(
            batch.dropna(subset="post_id").select(tagged_posts.columns)
        )
        if publish:
            publish(matched_posts, batch_id)
        if log_sink:
            notice_lines = [] if notices is None else [batch.dropna(subset="line")]
            log_lines = log_sink.write(
                union_by_name(_post_lines(matched_posts), *notice_lines), batch_id
            )
            if job.setup.echo:
                print_lines(log_lines, ["ts", "source", "source_id", "line_no"])

    job.step(
        "producer",
        (
            tagged_posts
            if notices is None
            else union_by_name(tagged_posts, _notice_lines(notices))
        ),
        write_batch,
    )


def producer_log_job(
    setup: JobSetup, posts: DataFrame, notices: DataFrame, keywords: Keywords = ()
) -> StreamJob:
    """Write the producer's ``log`` without publishing anything, as a dry run."""
    job = StreamJob(posts.sparkSession, setup, PUBLISH_INTERVAL)
    add_producer_step(job, posts, notices, keywords)
    return job


def producer_console_log(
    spark: SparkSession, data_dir: str, *, topic: str = "trends", slices: int = 1
) -> DataFrame:
    """Return the producer's log lines for a topic's keywords: two per entity, one per notice."""
    keywords = get_topic_keywords(read_table(spark, data_dir, "track_rules"), topic)
    replay = Replay(spark, data_dir, "posts", "feed_notices", slices=slices)
    inputs = replay.stream("posts"), replay.stream("feed_notices")
    return replay.run(producer_log_job, *inputs, keywords).read("log")
