"""Output tables for long-running jobs, partitioned by hour for compaction and retention."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, substring_index
from pyspark.sql.types import StructType

from hashpulse.functions.periods import hour_label
from hashpulse.storage import files
from hashpulse.storage.batches import (
    STAGING,
    NO_SUCCESS_MARKER_OPTIONS,
    empty_dataframe,
)
from hashpulse.storage.files import ManagedFolder

FIRST = "-first"
RESTATED = "-restated"
MERGED = "-merged"
EXPIRED_BEFORE = "_expired_before"
# A job compacts a past hour once it has written this many parts to it.
MANY_PARTS = 16

# Parts written by this process, by table and hour. Module-level so they survive recreating a job.
_own_parts: dict[str, dict[str, list[ManagedFolder]]] = {}


class HourlyLog:
    """A table stored as ``hour=<label>/part=<name>``, partitioned by the UTC hour of ``time``.

    Each part is named after its micro-batch and committed by an atomic rename, so replays are
    idempotent unless ``repeating`` is set. A *restated* part replaces earlier rows with the same
    timestamps. A *merged* (compacted) part replaces all parts whose names sort before its own.

    Replaced and expired parts are deleted if this process wrote them. Others are skipped on read
    and listed by ``superseded``. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str = "window_end",
        repeating: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.time = time
        self._repeating = repeating
        self._written = _own_parts.setdefault(path, defaultdict(list))
        files.make_folder(spark, path)

    def write(
        self, df: DataFrame, batch_id: int, restated: DataFrame | None = None
    ) -> DataFrame:
        """Write a micro-batch, either as new rows or as a replacement for ``restated`` timestamps.

        Return the committed rows.
        """
        attempt_suffix = f"-{uuid.uuid4().hex}" if self._repeating else ""
        part = (
            f"{batch_id:012d}{FIRST if restated is None else RESTATED}{attempt_suffix}"
        )
        if restated is not None:
            df = self._with_blanks(df, restated)
        paths, expired_before = [], self._expired_before()
        with ManagedFolder(self.spark, self.path, STAGING) as staging_dir:
            hour = hour_label(col(self.time).cast("timestamp"))
            self._save(df.withColumn("hour", hour), staging_dir.path)
            hours = files.partition_values(self.spark, staging_dir.path, "hour")
            if hours and restated is None:
                past_hours = [old for old in self._written if old < hours[0]]
                self.compact(
                    old for old in past_hours if len(self._written[old]) >= MANY_PARTS
                )
            for hour in hours:
                if hour >= expired_before and part > self._last_merged(hour):
                    self._publish(staging_dir.part(f"hour={hour}"), hour, part)
                    paths.append(self._folder(hour, part))
        return self._without_blanks(self._load(paths), restated is not None)

    def read(self, hours: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of ``hours`` (all by default) without listing other partitions."""
        hours, expired_before = (
            self.hours() if hours is None else hours
        ), self._expired_before()
        retained_hours = [hour for hour in hours if hour >= expired_before]
        return self._resolved(
            [(hour, part) for hour in retained_hours for part in self._parts(hour)]
        )

    def hours(self) -> list[str]:
        """List the hours that have a partition directory, including expired ones."""
        return files.partition_values(self.spark, self.path, "hour")

    def is_empty(self) -> bool:
        return not self.hours()

    def compact(self, hours: Iterable[str]) -> None:
        """Compact each hour's parts into one, without ever exposing missing or duplicate rows."""
        for hour in hours:
            parts = self._parts(hour)
            if hour < self._expired_before() or not parts or parts[-1].endswith(MERGED):
                continue
            compacted_dir = ManagedFolder(self.spark, self.path, STAGING)
            self._merge([(hour, part) for part in parts], compacted_dir.path)
            replaced_dirs = self._written.pop(hour, [])
            self._publish(compacted_dir, hour, parts[-1] + MERGED)
            for part_dir in replaced_dirs:
                part_dir.remove()

    def expire(self, before: str) -> None:
        """Permanently expire partitions older than ``before``. Later writes to them are ignored."""
        if before > self._expired_before():
            files.make_folder(self.spark, f"{self.path}/{EXPIRED_BEFORE}/{before}")
        for hour in [old for old in self._written if old < before]:
            for part_dir in self._written.pop(hour):
                part_dir.remove()

    def superseded(self) -> list[str]:
        """List obsolete directories from earlier runs, for the table's owner to purge."""
        expired_before, paths = self._expired_before(), []
        for hour in self.hours():
            active_parts = self._parts(hour) if hour >= expired_before else []
            stale_parts = sorted({*self._all_parts(hour)} - {*active_parts})
            paths += [self._folder(hour, part) for part in stale_parts]
        return paths

    def _with_blanks(self, df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
        """Add timestamp-only tombstones, which supersede old rows even if there are no new ones."""
        return df.unionByName(timestamps_df.toDF(self.time), allowMissingColumns=True)

    def _without_blanks(self, df: DataFrame, has_tombstones: bool) -> DataFrame:
        value_cols = [name for name in self.schema.names if name != self.time]
        return (df.dropna("all", subset=value_cols) if has_tombstones else df).select(
            self.schema.names
        )

    def _resolved(self, parts: Sequence[tuple[str, str]]) -> DataFrame:
        df = self._load([self._folder(*part) for part in parts])
        restated_parts = [
            part
            for part in parts
            if RESTATED in part[1] and not part[1].endswith(MERGED)
        ]
        if restated_parts:
            batch_id = substring_index("part", "-", 1)
            restated_df = self._load([self._folder(*part) for part in restated_parts])
            latest_df = restated_df.groupBy(self.time).agg(
                F.max(batch_id).alias("newest")
            )
            df = df.join(latest_df, self.time, "left").where(
                batch_id >= coalesce("newest", batch_id)
            )
        return self._without_blanks(df, bool(restated_parts))

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.select(*self.schema.names, "hour").write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy("hour").parquet(path)

    def _merge(self, parts: Sequence[tuple[str, str]], path: str) -> None:
        self._resolved(parts).hint("rebalance").sortWithinPartitions(
            self.time
        ).write.parquet(path)

    def _load(
        self, paths: list[str], file_format: str = "parquet", **options
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.path, **options)
        return reader.load(paths, file_format, self.schema)

    def _publish(self, part_dir: ManagedFolder, hour: str, part: str) -> None:
        if part_dir.move_to(self._folder(hour, part)):
            self._written[hour].append(part_dir)

    def _all_parts(self, hour: str) -> list[str]:
        return files.partition_values(self.spark, f"{self.path}/hour={hour}", "part")

    def _parts(self, hour: str) -> list[str]:
        parts = self._all_parts(hour)
        last_merged = max((part for part in parts if part.endswith(MERGED)), default="")
        return [part for part in parts if part >= last_merged]

    def _last_merged(self, hour: str) -> str:
        names = files.list_names(
            self.spark, f"{self.path}/hour={hour}", f"part=*{MERGED}"
        )
        return max(names, default="").removeprefix("part=")

    def _expired_before(self) -> str:
        return max(
            files.list_names(self.spark, f"{self.path}/{EXPIRED_BEFORE}"), default=""
        )

    def _folder(self, hour: str, part: str) -> str:
        return f"{self.path}/hour={hour}/part={part}"


class HourlyText(HourlyLog):
    """An ``HourlyLog`` that stores a ``value`` column as text files. Restatements only append."""

    def __init__(self, *args, order: Sequence[Column | str], **kwargs):
        super().__init__(*args, **kwargs)
        self._order = order

    def _with_blanks(self, df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
        return df

    def _resolved(self, parts: Sequence[tuple[str, str]]) -> DataFrame:
        return self._load([self._folder(*part) for part in parts]).select("value")

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions("hour", *self._order).select(
            "value", "hour"
        )
        sorted_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy("hour").text(
            path
        )

    def _merge(self, parts: Sequence[tuple[str, str]], path: str) -> None:
        text_df = self._load([self._folder(*part) for part in parts], wholetext=True)
        sorted_df = text_df.orderBy("part").select(regexp_replace("value", r"\n\z", ""))
        sorted_df.write.text(path)

    def _load(
        self, paths: list[str], file_format: str = "text", **options
    ) -> DataFrame:
        return super()._load(paths, file_format, **options)
