"""Streaming sliding-window aggregation that never drops late records.

Each micro-batch is read once and pre-aggregated into *panes*, each one slide interval long. Panes
needed by open windows are carried between batches as state. Due windows are computed with the batch
operators, so streaming and batch runs produce the same reports. Older panes are archived by hour.

Spark's watermark is not used because it would drop late data. When a record arrives after its
windows were emitted, only those windows are recomputed from the archived panes and *restated*.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hashpulse.functions.periods import (
    HOUR,
    MINUTE,
    period_end_seconds,
    floor_to,
    hour_label,
)
from hashpulse.functions.text import hashtags
from hashpulse.operators.offsets import build_offset_bitmaps, filter_unseen_records
from hashpulse.operators.windows import SlidingWindows, instants
from hashpulse.storage.batches import BatchMetadata, empty_dataframe
from hashpulse.storage.hourly import distinct_hours
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import cached
from hashpulse.streaming.job import END_OF_INPUT, StreamJob, run_concurrently
from hashpulse.streaming.progress import (
    LaneStats,
    Progress,
    WatermarkPolicy,
    due_window_ends,
    known,
)

Transform = Callable[[DataFrame], DataFrame]


def with_tags(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with its extracted ``tags`` and add a count column ``n`` of 1."""
    return records.withColumns({"tags": hashtags(text_col), "n": lit(1)}).drop(text_col)


def tag_sums(
    records: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum ``with_tags`` output by ``pane_end`` and tag. Rows with a null tag hold pane totals."""
    tags_and_null = array_append(coalesce("tags", array()), lit(None).cast("string"))
    exploded = records.withColumn("tag", explode(tags_and_null))
    return exploded.groupBy("pane_end", *by, "tag").agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


class DueWindows(NamedTuple):
    """Windows to write: all of ``ends`` on first emission, or only the ``restated`` subset.

    ``panes`` covers all of these windows. It may have multiple rows per pane and key, which must
    be summed.
    """

    panes: DataFrame
    ends: range
    batch_id: int
    restated: DataFrame | None = None

    def instants(self, col_name: str) -> DataFrame:
        """Return the window ends as a DataFrame with a single timestamp column."""
        if self.restated is None:
            return instants(self.panes.sparkSession, self.ends, col_name)
        return self.restated.toDF(col_name)

    def last_panes(self) -> DataFrame:
        """Return the panes whose end is in ``ends``."""
        return self.panes.where(col("pane_end").between(self.ends[0], self.ends[-1]))

    def store(self, table: HourlyLog, df: DataFrame) -> DataFrame:
        """Write the rows whose time matches a window end, and return them as stored."""
        if self.restated is not None:
            df = df.join(self.instants(table.time), table.time, "left_semi")
        return table.write(df, self.batch_id, self.restated)


class PaneStep:
    """A streaming step that maintains pane state and calls ``write`` with ``DueWindows``.

    Windows are first emitted in order of their ends, even across restarts. ``summarise`` aggregates
    a micro-batch's records, with ``pane_end`` added, into pane rows. ``merge`` optionally compacts
    the pane state. With ``once``, redelivered topic records are deduplicated.
    """

    def __init__(
        self,
        job: StreamJob,
        records: DataFrame,
        windows: SlidingWindows,
        summarise: Transform,
        write: Callable[[DueWindows], object],
        policy: WatermarkPolicy = WatermarkPolicy(),
        *,
        merge: Transform = lambda panes: panes,
        once: bool = False,
        mode: str = "append",
    ):
        self._job, self._windows = job, windows
        self._summarise = summarise
        self._merge = merge
        self._write = write
        self._once = once
        self._timing = replace(policy, wait=known(policy.wait, job.setup.lateness)[0])
        self._progress = BatchMetadata(
            job.spark, f"{job.setup.checkpoint_dir}/progress"
        )

        bucketed = records.withColumn(
            "pane_end", period_end_seconds(policy.event_time, windows.slide)
        )
        self._columns = bucketed.columns
        empty_df = empty_dataframe(job.spark, bucketed.schema)
        panes = (
            union_by_name(summarise(empty_df), self._seen(empty_df))
            if once
            else summarise(empty_df)
        )
        archive_dir = f"{job.setup.checkpoint_dir}/filed_panes"
        self._filed = HourlyLog(job.spark, archive_dir, panes.schema, time="pane_end")
        self._held = job.carry("panes", panes.schema)

        stream = bucketed.withColumn("is_clock", lit(False))
        if (clock := job.clock()) is not None:
            clock_cols = {
                "pane_end": period_end_seconds("ts", windows.slide),
                "is_clock": lit(True),
            }
            stream = union_by_name(stream, clock.withColumns(clock_cols))
        job.step(
            "panes",
            stream.withColumn("read_at", current_timestamp()),
            self._advance,
            mode,
        )

    def corrected(
        self, written: DataFrame, recompute: Callable[[DueWindows], DataFrame]
    ) -> DataFrame:
        """Return ``written``, or recompute the result from all panes if any record was late.

        Use this for cumulative results, which can't be restated one window at a time.
        """
        batch_id = max(self._held.batch_ids(), default=-1)
        progress = self._progress_after(batch_id)
        if not progress.restatements:
            return written
        state = self._held.read_batches([batch_id])
        panes = state.unionByName(self._filed.read())
        (first_pane,) = panes.agg(F.min("pane_end")).first()
        ends = self._ends(min(known(first_pane, progress.closed)), progress.closed)
        return recompute(DueWindows(panes, ends, batch_id))

    def _ends(self, first_end: int, last_end: int) -> range:
        return range(first_end, last_end + self._windows.slide, self._windows.slide)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._progress_after(batch_id - 1)
        active_panes, cutoff = self._file_old_panes(previous, batch_id)
        with cached(batch):
            lanes = self._lanes(batch)
            first_pane = min(
                (lane.first_pane for lane in lanes if not lane.is_clock), default=None
            )
            has_late_data = (
                first_pane is not None
                and previous.closed is not None
                and first_pane <= previous.closed
            )
            records = batch.where(~col("is_clock")).select(self._columns)
            late_panes = (
                records.where(col("pane_end") <= previous.closed)
                .select("pane_end")
                .distinct()
            )
            archived = [self._filed_around(late_panes)] if has_late_data else []

            # A replayed batch reuses its recorded progress, even if the settings have changed.
            proposed = self._next_progress(previous, cutoff, lanes, has_late_data)
            current = Progress(*self._progress.settle(proposed, batch_id))

            def update_state() -> DataFrame:
                panes = union_by_name(
                    active_panes,
                    *self._new_panes(records, union_by_name(active_panes, *archived)),
                )
                return self._held.write(self._merge(panes), batch_id)

            def emit_windows(panes: DataFrame) -> None:
                if current.first_due is not None:
                    self._write(
                        DueWindows(
                            panes,
                            self._ends(current.first_due, current.closed),
                            batch_id,
                        )
                    )

            if current.first_due is not None and (
                first_pane is None or first_pane > current.closed
            ):
                # Common case in a running job: no new record falls in a due window.
                run_concurrently(
                    self._job.spark, [update_state, partial(emit_windows, active_panes)]
                )
                return
            emit_windows(state := update_state())
            if has_late_data:
                self._restate(
                    union_by_name(state, *archived),
                    late_panes,
                    first_pane,
                    previous.closed,
                    batch_id,
                )

    def _lanes(self, batch: DataFrame) -> list[LaneStats]:
        """Collect one stats row per lane. Future-dated records can't advance time past now."""
        capped_ts = when(col("is_clock"), col("ts")).otherwise(least("ts", "read_at"))
        aggregates = (
            F.min("pane_end"),
            F.max("pane_end"),
            unix_seconds(F.max(capped_ts)),
        )
        grouped = batch.dropna(subset="ts").groupBy("is_clock", *self._timing.lanes)
        lanes = [
            LaneStats(*row)
            for row in grouped.agg(*aggregates).drop(*self._timing.lanes).collect()
        ]
        return [lane for lane in lanes if self._job.follows_clock or not lane.is_clock]

    def _next_progress(
        self,
        previous: Progress,
        cutoff: int | None,
        lanes: Sequence[LaneStats],
        has_late_data: bool,
    ) -> Progress:
        first_panes = [
            lane.first_pane for lane in lanes if lane.first_pane < END_OF_INPUT
        ]
        last_panes = [lane.last_pane for lane in lanes if not lane.is_clock]
        oldest = min(
            known(previous.oldest if cutoff is None else cutoff, *first_panes),
            default=None,
        )
        newest = max(known(previous.newest, *last_panes), default=None)
        progress = Progress(
            previous.closed, oldest, newest, previous.restatements + has_late_data
        )
        ends = due_window_ends(progress, lanes, self._windows, self._timing)
        return (
            progress._replace(first_due=ends[0], closed=ends[-1]) if ends else progress
        )

    def _file_old_panes(
        self, previous: Progress, batch_id: int
    ) -> tuple[DataFrame, int | None]:
        """Archive panes that no open window needs, at most once per minute of stream time.

        Return the remaining panes and the cutoff, which is None if archiving was skipped.
        """
        panes = self._held.received_by(batch_id)
        if previous.closed is None:
            return panes, None
        cutoff = (previous.closed - self._windows.longest) // MINUTE * MINUTE
        if previous.oldest >= cutoff:
            return panes, None
        self._filed.write(panes.where(col("pane_end") < cutoff), batch_id)
        return panes.where(col("pane_end") >= cutoff), cutoff

    def _filed_around(self, late_panes: DataFrame) -> DataFrame:
        """Read the archived hourly partitions that share a window with any of ``late_panes``."""
        pane_end = col("pane_end")
        longest = self._windows.longest
        seconds = sequence(
            floor_to(pane_end - longest, HOUR), pane_end + longest, lit(HOUR)
        )
        hour_starts = late_panes.select(explode(seconds).alias("second"))
        hour = hour_label(timestamp_seconds("second"))
        return self._filed.read(distinct_hours(hour_starts.select(hour.alias("hour"))))

    def _new_panes(
        self, records: DataFrame, existing_panes: DataFrame
    ) -> list[DataFrame]:
        if not self._once:
            return [self._summarise(records)]
        # Duplicates share a timestamp, so their pane's offset bitmaps are enough to detect them.
        unseen = filter_unseen_records(
            records, existing_panes.dropna(subset="seen").select("seen.*")
        )
        return [self._summarise(unseen), self._seen(records)]

    def _restate(
        self,
        panes: DataFrame,
        late_panes: DataFrame,
        first_pane: int,
        closed: int,
        batch_id: int,
    ) -> None:
        slide = self._windows.slide
        longest = self._windows.longest
        last_end = least(col("pane_end") + longest - slide, lit(closed))
        affected_ends = late_panes.select(
            explode(sequence("pane_end", last_end, lit(slide)))
        ).toDF("end")
        required_panes = panes.where(
            col("pane_end").between(first_pane - longest, closed)
        )
        with cached(
            affected_ends.select(timestamp_seconds("end")).distinct()
        ) as restated:
            self._write(
                DueWindows(
                    required_panes, self._ends(first_pane, closed), batch_id, restated
                )
            )

    @staticmethod
    def _seen(records: DataFrame) -> DataFrame:
        bitmaps = build_offset_bitmaps(records, by=["pane_end"])
        return bitmaps.select(
            "pane_end", struct(bitmaps.drop("pane_end").columns).alias("seen")
        )

    def _progress_after(self, batch_id: int) -> Progress:
        return Progress(*self._progress.read(batch_id)) if batch_id >= 0 else Progress()
