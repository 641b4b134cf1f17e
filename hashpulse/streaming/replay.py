"""Replay recorded tables through a streaming job to rebuild its output or test a change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from hashpulse.functions.periods import MICROS_PER_SECOND
from hashpulse.operators.offsets import filter_from_offsets
from hashpulse.session import SHUFFLE_PARTITIONS_KEY
from hashpulse.sources.tables import (
    SCHEMAS,
    column_names,
    read_table,
    stream_files,
    table_path,
)
from hashpulse.sources.topics import (
    Subscription,
    from_pinned_latest_offsets,
    apply_subscription,
)
from hashpulse.storage import files
from hashpulse.storage.scratch import Scratch
from hashpulse.streaming.job import END_OF_INPUT, JobSetup, StreamJob

MIB = 2**20
# Target on-disk input size per state partition.
BYTES_PER_PARTITION = 256 * MIB
# Each slice adds a source to the query plan, which can only handle a limited number.
MAX_SLICES = 100


def _state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Choose the number of state partitions for an input size.

    Use one per core, fewer for tiny inputs, and up to the session's shuffle partition count for
    large ones. Every partition writes files in every micro-batch, however little data it holds.
    """
    min_partitions = min(spark.sparkContext.defaultParallelism, 2 + input_bytes // MIB)
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return max(
        min_partitions, min(shuffle_partitions, input_bytes // BYTES_PER_PARTITION)
    )


def _filter_time_range(
    df: DataFrame, since: int | None, until: int | None
) -> DataFrame:
    """Filter ``ts`` to ``[since, until)`` in epoch microseconds, allowing predicate pushdown."""
    if since is not None:
        df = df.where(col("ts") >= timestamp_micros(lit(since)))
    if until is not None:
        df = df.where(col("ts") < timestamp_micros(lit(until)))
    return df


@dataclass(frozen=True)
class RecordedTopics:
    """A recorded topic log: ``past`` holds the records present at startup, ``coming`` new ones."""

    past: DataFrame
    coming: DataFrame

    def from_beginning(self, subscription: Subscription) -> DataFrame:
        return apply_subscription(self.coming, subscription)

    def from_newest(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        return from_pinned_latest_offsets(
            self.from_beginning(subscription), self.past, checkpoint_dir
        )

    def from_offsets(self, subscription: Subscription, offsets: DataFrame) -> DataFrame:
        return filter_from_offsets(self.from_beginning(subscription), offsets)


@dataclass(frozen=True)
class ReplayInput:
    """A placeholder for an input in a job's arguments, reopened for each slice."""

    open: Callable[[int], DataFrame | RecordedTopics]


class Replay:
    """Feeds recorded tables to a job in arrival order, without copying them.

    The history is split into ``slices`` time ranges. For each, the job starts, catches up and
    stops, so every slice after the first restarts from the checkpoint. On the last slice the clock
    signals the end of input, which closes all open windows. Executors cache the current slice, so
    use more slices for a very long history. The number of slices does not affect the results.

    Rows that arrived before ``start_micros`` are treated as pre-existing and are not streamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *tables: str,
        slices: int = 1,
        start_micros: int | None = None,
    ):
        if not 1 <= slices <= MAX_SLICES:
            raise ValueError(f"a replay takes 1 to {MAX_SLICES} slices, got {slices}")
        self.spark = spark
        self._data_dir = data_dir
        self._work = Scratch(spark, "replay")
        self._clock_dir = self._work.part("clock").path

        input_bytes = sum(
            files.size_in_bytes(spark, table_path(data_dir, table)) for table in tables
        )
        boundaries = self._borders(tables, start_micros, slices)
        self._slices = list(pairwise([start_micros, *boundaries, None]))
        self.setup = JobSetup(
            output_dir=Scratch(spark, "output").path,
            checkpoint_dir=f"{self._work.path}/checkpoint",
            clock=spark.readStream.schema("ts timestamp").parquet(self._clock_dir),
            state_partitions=_state_partitions(spark, input_bytes),
        )

    def stream(self, table: str) -> ReplayInput:
        """Return an argument for ``run`` that provides a table as a stream."""
        return ReplayInput(lambda slice_index: self._stream(table, slice_index))

    def topics(self) -> ReplayInput:
        """Return an argument for ``run`` that provides the ``messages`` table as a topic log."""

        def open_topics(slice_index: int) -> RecordedTopics:
            since, _ = self._slices[slice_index]
            messages = read_table(self.spark, self._data_dir, "messages")
            history = (
                messages.limit(0)
                if since is None
                else _filter_time_range(messages, None, since)
            )
            return RecordedTopics(history, self._stream("messages", slice_index))

        return ReplayInput(open_topics)

    def run(self, build_job: Callable[..., StreamJob], *args) -> StreamJob:
        """Replay all slices, calling ``build_job(setup, *args)`` to rebuild the job for each."""
        with self._work:
            for slice_index, (_, until) in enumerate(self._slices):
                resolved_args = [
                    arg.open(slice_index) if isinstance(arg, ReplayInput) else arg
                    for arg in args
                ]
                job = build_job(self.setup, *resolved_args)
                if until is None:
                    self.tick(END_OF_INPUT * MICROS_PER_SECOND)
                job.catch_up()
        return job

    def trickle(
        self, build_job: Callable[..., StreamJob], table: str, num_batches: int
    ) -> StreamJob:
        """Feed one table to ``build_job(setup, stream)`` in many micro-batches, without restarts.

        The table is copied once so that each micro-batch has its own files.
        """
        batches_dir = f"{self._work.path}/batches"
        num_partitions = self.setup.state_partitions
        with self._work:
            df = read_table(self.spark, self._data_dir, table)
            df.repartitionByRange(num_batches * num_partitions, "ts").write.parquet(
                batches_dir
            )
            files.set_mtimes_in_name_order(self.spark, batches_dir)
            stream = stream_files(
                self.spark, batches_dir, SCHEMAS[table], files_per_batch=num_partitions
            )
            job = build_job(self.setup, stream)
            job.catch_up()
            self.tick(END_OF_INPUT * MICROS_PER_SECOND)
            job.catch_up()
        return job

    def tick(self, micros: int) -> None:
        """Append a tick to the job's clock stream at the given time, in epoch microseconds."""
        ticks = self.spark.range(micros, micros + 1, numPartitions=1)
        ticks.select(timestamp_micros("id").alias("ts")).write.parquet(
            self._clock_dir, "append"
        )

    def _stream(self, table: str, slice_index: int) -> DataFrame:
        """Return a stream of the table's rows in the given slice.

        A file source reads each file once, so every slice needs its own source. A checkpoint
        requires the same sources on every start, so the others are included but match no files.
        """
        paths = [f"{self._clock_dir}/*.none"] * len(self._slices)
        paths[slice_index] = table_path(self._data_dir, table)
        sources = [stream_files(self.spark, path, SCHEMAS[table]) for path in paths]
        df = reduce(DataFrame.unionByName, sources).select(column_names(table))
        return _filter_time_range(df, *self._slices[slice_index])

    def _borders(
        self, tables: Sequence[str], start_micros: int | None, slices: int
    ) -> list[int]:
        """Return boundaries, in epoch microseconds, for slices of roughly equal row count."""
        if slices == 1:
            return []
        timestamp_dfs = [
            read_table(self.spark, self._data_dir, table).select("ts")
            for table in tables
        ]
        probabilities = [index / slices for index in range(1, slices)]
        quantiles = percentile_approx(unix_micros("ts"), probabilities, 100 * slices)
        (boundaries,) = (
            _filter_time_range(
                reduce(DataFrame.union, timestamp_dfs), start_micros, None
            )
            .agg(quantiles)
            .first()
        )
        return sorted(set(boundaries or []))
