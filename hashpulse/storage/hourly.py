"""A Parquet table partitioned by hour and updated by rewriting only the affected partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashpulse.storage import files
from hashpulse.storage.batches import STAGING, empty_dataframe
from hashpulse.storage.files import ManagedFolder


def distinct_hours(df: DataFrame) -> list[str]:
    """Collect the distinct ``hour`` values, which amount to one short label per partition."""
    return [row.hour for row in df.select("hour").distinct().collect()]


class HourlyTable:
    """A table with the columns of ``schema``, partitioned by ``hour`` (see ``periods.hour_label``).

    A rewritten partition is committed as ``hour=<label>/version=<n>`` by an atomic rename, and
    readers use the highest version. Unlike an in-place overwrite, this never leaves a partition
    incomplete after a failure. A replaced version is deleted if this instance wrote it; others
    remain and are listed by ``superseded``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema}, hour string")
        self._written: dict[str, ManagedFolder] = {}

    def hours(self) -> list[str]:
        return files.partition_values(self.spark, self.path, "hour")

    def superseded(self) -> list[str]:
        """List obsolete directories from earlier runs, for the table's owner to purge."""
        old_versions = (
            (hour, old) for hour in self.hours() for old in self._versions(hour)[:-1]
        )
        return [self._folder(hour, version) for hour, version in old_versions]

    def read(self, hours: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of the given hourly partitions (all by default)."""
        hours = self.hours() if hours is None else hours
        paths = [
            self._folder(hour, latest)
            for hour in hours
            for latest in self._versions(hour)[-1:]
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace_hours(self, df: DataFrame, hours: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``hours``."""
        # Rebalance to avoid small files in small partitions and to split large ones across tasks.
        rebalanced_df = df.select(self.schema.names).hint("rebalance", "hour")
        with ManagedFolder(self.spark, self.path, STAGING) as staging_dir:
            rebalanced_df.write.partitionBy("hour").parquet(staging_dir.path)
            for hour in {
                *hours,
                *files.partition_values(self.spark, staging_dir.path, "hour"),
            }:
                self._publish(hour, staging_dir.part(f"hour={hour}"))

    def replace_rows(
        self, keys: Sequence[str], stale: DataFrame, fresh: DataFrame
    ) -> None:
        """Delete the rows whose ``keys`` are in ``stale`` and insert ``fresh``.

        ``stale`` must include each key's ``hour`` and contain every key in ``fresh``.
        """
        if hours := distinct_hours(stale):
            retained_df = self.read(hours).join(
                stale.select(*keys), list(keys), "left_anti"
            )
            self.replace_hours(
                retained_df.unionByName(fresh.select(self.schema.names)), hours
            )

    def _publish(self, hour: str, partition_dir: ManagedFolder) -> None:
        if not partition_dir.move_to(
            self._folder(hour, max(self._versions(hour), default=0) + 1)
        ):
            raise OSError(f"another writer is changing hour {hour} of {self.path}")
        if replaced_dir := self._written.get(hour):
            replaced_dir.remove()
        self._written[hour] = partition_dir

    def _versions(self, hour: str) -> list[int]:
        versions = files.partition_values(
            self.spark, f"{self.path}/hour={hour}", "version"
        )
        return sorted(map(int, versions))

    def _folder(self, hour: str, version: int) -> str:
        return f"{self.path}/hour={hour}/version={version}"
