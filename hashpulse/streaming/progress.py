"""Progress tracking that decides when windows are emitted. It never drops records."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from hashpulse.functions.periods import HOUR
from hashpulse.operators.offsets import PARTITION_KEYS
from hashpulse.operators.windows import SlidingWindows
from hashpulse.streaming.job import END_OF_INPUT

# If the clock is more than this far ahead of the last report, e.g. after reading old records or
# after downtime, the gap is not filled with empty reports.
MAX_CLOCK_STEP = HOUR


@dataclass(frozen=True)
class WatermarkPolicy:
    """Settings for how a job's watermark advances.

    Attributes:
        lanes: Columns identifying parts of the input, such as partitions, that can lag behind
            one another. Reports wait for the slowest active lane.
        wait: Additional delay in seconds before reporting. Defaults to the setup's lateness.
        event_time: The column used to assign records to windows. ``ts`` advances the watermark.
        runs_out: Whether to keep advancing at the end of input until every window is empty.
    """

    lanes: Sequence[str] = ()
    wait: int | None = None
    event_time: str = "ts"
    runs_out: bool = True


BY_PARTITION = WatermarkPolicy(lanes=PARTITION_KEYS)


class LaneStats(NamedTuple):
    """Time bounds of one lane, or of the clock ticks, within a micro-batch, in epoch seconds."""

    is_clock: bool
    first_pane: int
    last_pane: int
    reached: int


class Progress(NamedTuple):
    """A job's progress after a micro-batch.

    Attributes:
        closed: The latest window end that has been emitted.
        oldest: The oldest pane that may still be in state.
        newest: The latest pane that has received a record.
        restatements: The number of micro-batches with records for already emitted windows.
        first_due: The first window end this micro-batch emits, if any. The last is ``closed``.
    """

    closed: int | None = None
    oldest: int | None = None
    newest: int | None = None
    restatements: int = 0
    first_due: int | None = None


def known(*values: int | None) -> list[int]:
    return [value for value in values if value is not None]


def due_window_ends(
    progress: Progress,
    lanes: Sequence[LaneStats],
    windows: SlidingWindows,
    policy: WatermarkPolicy,
) -> range:
    """Return the window ends to emit now. ``progress`` must already include the batch's panes.

    While records arrive, the slowest lane drives the watermark, so a backlog is emitted in order.
    When the input is idle, the clock drives it instead.
    """
    closed = progress.closed
    oldest = progress.oldest
    newest = progress.newest
    clock_time = max((lane.reached for lane in lanes if lane.is_clock), default=None)
    lane_times = [lane.reached for lane in lanes if not lane.is_clock]
    if oldest is None or not lanes:
        return range(0)
    first_end = oldest if closed is None else closed + windows.slide
    drained_at = first_end - 1 if newest is None else newest + windows.longest
    if clock_time is not None and clock_time >= END_OF_INPUT:
        watermark = drained_at if policy.runs_out else drained_at - windows.longest
    elif lane_times:
        watermark = min(lane_times) - policy.wait
    else:
        watermark = clock_time - policy.wait
        if first_end <= drained_at < watermark - MAX_CLOCK_STEP:
            watermark = drained_at
        elif drained_at < first_end < watermark - MAX_CLOCK_STEP:
            first_end = watermark - watermark % windows.slide
    return range(
        first_end, watermark - watermark % windows.slide + windows.slide, windows.slide
    )
