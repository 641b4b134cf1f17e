"""Post tables: upsert posts from a second collector and apply removal notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from hashpulse.functions.periods import hour_label
from hashpulse.operators.deliveries import deduplicate_posts
from hashpulse.operators.feed_lines import has_required_post_fields, parse_lines
from hashpulse.operators.skew import salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.hourly import HourlyTable, distinct_hours
from hashpulse.storage.scratch import Scratch

ARCHIVE_COLUMNS = ["post_id", "first_ts", "last_ts", "origin", "text"]


class PostArchive:
    """An archive of posts deduplicated across collectors, keeping the earliest delivery's text.

    A post stays in the hour partition it was first written to, so an update touches one partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.posts = HourlyTable(
            spark,
            f"{path}/posts",
            "post_id bigint, first_ts timestamp, last_ts timestamp, origin string, text string, "
            "line_id bigint",
        )
        self.unusable = HourlyTable(
            spark,
            f"{path}/unusable",
            "line_id bigint, ts timestamp, verdict string, raw_line string",
        )

    def read(self) -> DataFrame:
        return self.posts.read().select(ARCHIVE_COLUMNS)

    def merge_posts(self, posts: DataFrame) -> None:
        """Upsert deliveries from the post feed."""
        self._merge(posts.withColumn("line_id", lit(None).cast("bigint")), "posts")

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert posts parsed from raw lines and quarantine other lines. A rerun writes nothing."""
        with Scratch(self.spark, "lines") as scratch:
            raw_line = when(~has_required_post_fields(), col("raw_line")).alias(
                "raw_line"
            )
            parsed = scratch.store(
                parse_lines(lines).select(
                    "line_id", "ts", "verdict", "post_id", "text", raw_line
                )
            )
            self._merge(parsed.where(has_required_post_fields()), "feed_lines")
            rejected = parsed.where(~has_required_post_fields()).withColumn(
                "hour", hour_label("ts")
            )
            newly_rejected = rejected.join(
                self.unusable.read(), ["hour", "line_id"], "left_anti"
            )
            self.unusable.replace_rows(
                ["line_id"], stale=newly_rejected, fresh=newly_rejected
            )

    def _merge(self, deliveries: DataFrame, origin: str) -> None:
        # The minimum struct is the earliest delivery. Post feed rows have a null line_id and win ties.
        delivery = struct(
            col("ts").alias("first_ts"), "line_id", lit(origin).alias("origin"), "text"
        )
        incoming = deliveries.groupBy("post_id").agg(
            F.min(delivery).alias("first"), F.max("ts").alias("last_ts")
        )
        new_hour = hour_label("first.first_ts").alias("hour")
        if not self.posts.hours():
            self.posts.replace_hours(
                incoming.select("post_id", "first.*", "last_ts", new_hour)
            )
            return
        stored = self.posts.read().select(
            "post_id",
            "hour",
            struct("first_ts", "line_id", "origin", "text").alias("stored_first"),
            col("last_ts").alias("stored_last"),
        )
        is_earlier = col("first") < col("stored_first")
        is_later = col("last_ts") > col("stored_last")
        matched = stored.join(
            deliveries.select("post_id").distinct(), "post_id", "left_semi"
        )
        upserts = (
            incoming.join(matched, "post_id", "left")
            .where(col("hour").isNull() | is_earlier | is_later)
            .select(
                "post_id",
                least("first", "stored_first").alias("first"),
                greatest("last_ts", "stored_last").alias("last_ts"),
                coalesce("hour", new_hour).alias("hour"),
            )
        )
        with Scratch(self.spark, "merge") as scratch:
            upserts = scratch.store(
                upserts.select("post_id", "first.*", "last_ts", "hour")
            )
            self.posts.replace_rows(["post_id"], stale=upserts, fresh=upserts)


def merge_feed_into_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    merges: int = 2,
) -> DataFrame:
    """Build and return the post archive, filling gaps from the standby collector's lines.

    The lines are merged ``merges`` times to simulate retries; the merge is idempotent.
    """
    archive = PostArchive(spark, output_dir or Scratch(spark, "archive").path)
    archive.merge_posts(read_table(spark, data_dir, "posts"))
    for _ in range(merges):
        archive.merge_lines(read_table(spark, data_dir, "feed_lines"))
    return archive.read()


class PostStore:
    """A post table that supports author-requested deletions and location scrubs.

    Data written by an earlier run is fully erased only once ``table.superseded()`` is purged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = HourlyTable(
            spark,
            path,
            "post_id bigint, user_id bigint, ts timestamp, text string, lat double, lon double, "
            "scrubbed boolean",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("hour")

    def load(self, posts: DataFrame) -> None:
        """Write each post's first delivery, overwriting the affected hour partitions."""
        deduplicated = deduplicate_posts(posts, "user_id", "text", "geo.lat", "geo.lon")
        rows = deduplicated.withColumns(
            {"scrubbed": lit(False), "hour": hour_label("ts")}
        )
        self.table.replace_hours(rows)

    def apply(self, notices: DataFrame) -> None:
        """Apply deletions and location scrubs, rewriting only partitions with pending changes."""
        with Scratch(self.spark, "removals") as scratch:
            affected = scratch.store(self._affected_by(notices))
            if not (hours := distinct_hours(affected)):
                return
            is_unaffected = col("stays").isNull()
            remaining = (
                self.table.read(hours)
                .join(affected.drop("hour"), "post_id", "left")
                .where(is_unaffected | col("stays"))
                .withColumns(
                    {name: when(is_unaffected, col(name)) for name in ("lat", "lon")}
                )
                .withColumn("scrubbed", col("scrubbed") | ~is_unaffected)
            )
            self.table.replace_hours(remaining, hours)

    def _affected_by(self, notices: DataFrame) -> DataFrame:
        """Return posts pending a scrub (``stays`` is true) or deletion, without reading ``text``."""
        deletions = (
            notices.where(col("kind") == "delete")
            .select("post_id", lit(True).alias("deleted"))
            .distinct()
        )
        scrubs = (
            notices.where(col("kind") == "scrub_geo")
            .groupBy("user_id")
            .agg(F.max("post_id").alias("scrub_up_to"))
        )
        stored = self.table.read()
        posts_per_author = stored.groupBy("user_id").count()
        needs_scrub = (col("post_id") <= col("scrub_up_to")) & ~col("scrubbed")
        return (
            salted_join(
                stored, scrubs, posts_per_author, spread_by="post_id", how="left"
            )
            .join(deletions, "post_id", "left")
            .where(col("deleted") | needs_scrub)
            .select("post_id", "hour", col("deleted").isNull().alias("stays"))
        )


def apply_removal_notices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the stored posts after applying the feed's deletion and location-scrub notices."""
    store = PostStore(spark, output_dir or Scratch(spark, "posts").path)
    store.load(read_table(spark, data_dir, "posts"))
    store.apply(read_table(spark, data_dir, "feed_notices"))
    return store.read()
