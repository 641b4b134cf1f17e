"""A long-running job: a few streaming queries that share an output and a checkpoint folder."""

import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hashpulse.session import SHUFFLE_PARTITIONS_KEY
from hashpulse.storage import files
from hashpulse.storage.batches import BatchTable, BatchState
from hashpulse.storage.logs import HourlyLog

# RocksDB keeps state on disk, so its size isn't limited by the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Sentinel clock value in epoch seconds (the year 9000) that signals the end of input.
END_OF_INPUT = 221_845_392_000

BatchWriter = Callable[[DataFrame, int], object]

_settings_lock = threading.Lock()


def run_concurrently(spark: SparkSession, writers: Sequence[Callable], *args) -> list:
    """Run independent writers concurrently. Stopping the calling query also cancels their jobs."""
    targets = [inheritable_thread_target(spark)(writer) for writer in writers]
    with ThreadPoolExecutor(len(targets)) as pool:
        return [
            future.result()
            for future in [pool.submit(target, *args) for target in targets]
        ]


def print_lines(df: DataFrame, order_by: Sequence[str]) -> None:
    """Print the ``line`` column in order, fetching one partition at a time to the driver."""
    for (line,) in df.orderBy(*order_by).select("line").toLocalIterator():
        print(line)
    sys.stdout.flush()


@dataclass(frozen=True)
class JobSetup:
    """Deployment configuration for a streaming job.

    Attributes:
        output_dir: Directory for the job's output tables.
        checkpoint_dir: Directory for the progress and state that the job resumes from.
        lateness: Seconds that a report waits for late records. Records that arrive after that are
            still counted by restating their windows.
        ticking: Whether a running job keeps reporting by wall-clock time while its input is idle.
        clock: A stream of ``ts`` values to use in place of the wall clock.
        state_partitions: Number of state store partitions, fixed at the first start. Defaults to
            the session's shuffle partitions.
        forget_after: Deduplication state TTL in seconds. Any redelivery of a post or record must
            be read within this time. If unset, keys are retained indefinitely.
        echo: Whether to also print the job's output: each interval's sample, reports and count, or
            the records that the producer publishes.
    """

    output_dir: str
    checkpoint_dir: str
    lateness: int = 10
    ticking: bool = True
    clock: DataFrame | None = None
    state_partitions: int | None = None
    forget_after: int | None = None
    echo: bool = False

    def __post_init__(self):
        if not self.output_dir or not self.checkpoint_dir:
            raise ValueError("a job needs an output folder and a checkpoint folder")
        if self.output_dir.rstrip("/") == self.checkpoint_dir.rstrip("/"):
            raise ValueError("the output folder and the checkpoint folder must differ")
        if self.lateness < 1:
            raise ValueError(
                f"lateness must be at least one second, got {self.lateness}"
            )
        if self.state_partitions is not None and self.state_partitions < 1:
            raise ValueError(
                f"state needs at least one partition, got {self.state_partitions}"
            )
        if self.forget_after is not None and self.forget_after < self.lateness:
            raise ValueError("nothing can be forgotten before the lateness has passed")


class StreamJob:
    """Registers and runs a job's streaming queries, resuming from a checkpoint if one exists."""

    def __init__(self, spark: SparkSession, setup: JobSetup, interval: int):
        self.spark = spark
        self.setup = setup
        self.interval = interval
        self.outputs: dict[str, BatchTable | HourlyLog] = {}
        self.readers: dict[str, Callable[[], DataFrame]] = {}
        # A catch-up run leaves the last windows open, regardless of wall-clock time.
        self.follows_clock = setup.clock is not None
        self.queries: list[StreamingQuery] = []
        self._stages: list[list[DataStreamWriter]] = [[]]

    def output(self, name: str, schema: StructType | str, kind=BatchTable, **options):
        """Register a table in the job's output directory."""
        self.outputs[name] = kind(
            self.spark, f"{self.setup.output_dir}/{name}", schema, **options
        )
        self.readers[name] = self.outputs[name].read
        return self.outputs[name]

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of an output table."""
        return self.readers[table_name]()

    def carry(self, name: str, schema: StructType | str) -> BatchState:
        return BatchState(
            self.spark, f"{self.setup.checkpoint_dir}/carried/{name}", schema
        )

    def clock(self) -> DataFrame | None:
        """Return a ``ts`` heartbeat stream (batch time by default) that advances time when idle."""
        if self.setup.clock is not None or not self.setup.ticking:
            return self.setup.clock
        reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat_df = reader.load(rowsPerBatch=1, numPartitions=1)
        return heartbeat_df.select(current_timestamp().alias("ts"))

    def step(
        self, name: str, df: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> None:
        """Add a streaming query that passes each micro-batch to ``write_batch``."""
        writer = df.writeStream.outputMode(mode).foreachBatch(write_batch)
        self._stages[-1].append(
            writer.option("checkpointLocation", f"{self._steps_dir}/{name}")
        )

    def then(self) -> None:
        """Begin a new stage whose steps read the output of earlier stages."""
        self._stages.append([])

    def start(self) -> None:
        """Start all steps in the background, each triggering one micro-batch per interval."""
        self.follows_clock = True
        writers = [writer for stage in self._stages for writer in stage]
        self._launch(writers, processingTime=f"{self.interval} seconds")

    def run(self, until: threading.Event | None = None) -> None:
        """Run until the job is stopped or the ``until`` event is set.

        If a step fails, the others are stopped and its error is raised.
        """
        until = until or threading.Event()
        try:
            self.start()
            self._wait(lambda terminated: any(terminated) or until.is_set())
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        try:
            for stage in self._stages:
                self._launch(stage, availableNow=True)
                self._wait(all)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    @property
    def _steps_dir(self) -> str:
        return f"{self.setup.checkpoint_dir}/steps"

    def _wait(self, is_done: Callable[[list[bool]], bool]) -> None:
        while not is_done([query.awaitTermination(1) for query in self.queries]):
            continue

    def _launch(self, writers: Sequence[DataStreamWriter], **trigger) -> None:
        # A new checkpoint restarts batch IDs at 0, so existing output would make new batches
        # look like replays.
        if not files.exists(self.spark, self._steps_dir):
            for table in self.outputs.values():
                if not table.is_empty():
                    raise ValueError(
                        f"{table.path} was written under another checkpoint folder"
                    )
        with self._state_settings():
            for writer in writers:
                self.queries.append(writer.trigger(**trigger).start())

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Apply state store settings temporarily, since queries copy the session config on start."""
        conf = self.spark.conf
        with _settings_lock:
            overrides = {
                key: conf.get(key, None) or value
                for key, value in STATE_SETTINGS.items()
            }
            if self.setup.state_partitions:
                overrides[SHUFFLE_PARTITIONS_KEY] = str(self.setup.state_partitions)
            original_settings = {key: conf.get(key, None) for key in overrides}
            try:
                for key, value in overrides.items():
                    conf.set(key, value)
                yield
            finally:
                for key, value in original_settings.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)
