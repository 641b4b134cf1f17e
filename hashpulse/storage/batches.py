"""Output tables for streaming jobs, with one subdirectory per micro-batch.

After a failure, Spark replays the last micro-batch with the same ID. Each batch is written to a
hidden staging directory and renamed to ``batch=<id>`` unless that exists, so readers never see a
partial batch and replays are idempotent. Like Spark checkpoints, this requires atomic renames.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hashpulse.storage import files
from hashpulse.storage.files import ManagedFolder

STAGING = "_staging"
# The rename commits a staged directory, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def write_once(df: DataFrame, target: str) -> ManagedFolder | None:
    """Atomically write ``df`` to ``target``. Return the new directory, or None if it already exists.

    ``df`` is evaluated either way, as a stateful stream commits state when its output is consumed.
    """
    staging_dir = ManagedFolder(df.sparkSession, target.rsplit("/", 1)[0], STAGING)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(staging_dir.path)
    if staging_dir.move_to(target):
        return staging_dir
    staging_dir.remove()
    return None


class BatchTable:
    """An append-only table that commits each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        files.make_folder(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return its committed rows."""
        write_once(df.select(self.schema.names), self._folder(batch_id))
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self.path)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        return (
            self._load(self.spark.read, paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def stream(self) -> DataFrame:
        """Read the table as a streaming source."""
        return self._load(self.spark.readStream, self.path)

    def batch_ids(self) -> list[int]:
        return sorted(map(int, files.partition_values(self.spark, self.path, "batch")))

    def is_empty(self) -> bool:
        return not self.batch_ids()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _load(self, reader, path: str | list[str]) -> DataFrame:
        return reader.load(path, "parquet", self.schema, recursiveFileLookup=True)


def _prune_old_batches(
    batch_dirs: deque[ManagedFolder], latest_dir: ManagedFolder
) -> None:
    """Retain two batches: only the latest can be replayed, and it needs only its predecessor."""
    batch_dirs.append(latest_dir)
    if len(batch_dirs) > 2:
        batch_dirs.popleft().remove()


class BatchMetadata:
    """A few metadata values per micro-batch, written as JSON without launching a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written: deque[ManagedFolder] = deque()
        self._newest: dict[int, Sequence] = {}

    def settle(self, values: Sequence, batch_id: int) -> Sequence:
        """Commit a batch's values unless an earlier attempt did. Return the committed values."""
        staging_dir = ManagedFolder(self._spark, self._path, STAGING)
        files.write_text(
            self._spark, f"{staging_dir.path}/values.json", json.dumps(values)
        )
        if staging_dir.move_to(f"{self._path}/batch={batch_id}"):
            _prune_old_batches(self._written, staging_dir)
            self._newest = {batch_id: values}
        else:
            staging_dir.remove()
        return self.read(batch_id)

    def read(self, batch_id: int) -> Sequence:
        if (values := self._newest.get(batch_id)) is not None:
            return values
        return json.loads(
            self._spark.read.text(f"{self._path}/batch={batch_id}").first().value
        )


class BatchState(BatchTable):
    """State passed between micro-batches, stored alongside the job's checkpoint."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._written: deque[ManagedFolder] = deque()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_dir := write_once(
            df.select(self.schema.names), self._folder(batch_id)
        ):
            _prune_old_batches(self._written, batch_dir)
        return self.read_batches([batch_id])

    def received_by(self, batch_id: int) -> DataFrame:
        """Return the latest state written before ``batch_id``."""
        return self.read_batches(
            [bid for bid in self.batch_ids() if bid < batch_id][-1:]
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, upserted by each micro-batch.

    A batch writes only its own changes without reading the table, so its cost scales with its size.
    Readers combine each key's rows using the ``merged`` aggregates. To limit the directory count,
    every ``fan_in`` batches are compacted into one directory, every ``fan_in`` of those into one,
    and so on, rewriting each row once per level. Compacted inputs are deleted if this run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merged: Sequence[Column],
        fan_in: int = 30,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._merged = merged
        self._fan_in = fan_in
        self._written: dict[range, ManagedFolder] = {}

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes and return them aggregated by key."""
        if batch_id and batch_id % self._fan_in == 0:
            # The previous compaction's inputs were retained until now for in-flight readers.
            active_spans = self._spans_up_to(batch_id - 1)
            for span in self._written.keys() - set(active_spans):
                self._written.pop(span).remove()
            target = self._spans_up_to(batch_id)[-2]
            self._store(
                self._rows_of([span for span in active_spans if span.start in target]),
                target,
            )
        self._store(df, range(batch_id, batch_id + 1))
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        if self.is_empty():
            return empty_dataframe(self.spark, self.schema)
        return self._by_key(self._rows_of(self._spans_up_to(self.batch_ids()[-1])))

    def _spans_up_to(self, batch_id: int) -> list[range]:
        """Return the batch ID range of each active directory as of ``batch_id``, oldest first."""
        spans = [range(batch_id, batch_id + 1)]
        span_size = 1
        while end := spans[-1].start:
            while end % (span_size * self._fan_in) == 0:
                span_size *= self._fan_in
            spans.append(range(end - span_size, end))
        return spans[::-1]

    def _by_key(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._keys).agg(*self._merged).select(self.schema.names)

    def _store(self, df: DataFrame, span: range) -> None:
        if span_dir := write_once(self._by_key(df), self._folder_of(span)):
            self._written[span] = span_dir

    def _rows_of(self, spans: Sequence[range]) -> DataFrame:
        return self._load(self.spark.read, [self._folder_of(span) for span in spans])

    def _folder_of(self, span: range) -> str:
        if len(span) == 1:
            return self._folder(span[0])
        return f"{self.path}/merged={span[0]}-{span[-1]}"
