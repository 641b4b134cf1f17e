"""Outputs shared by all popular-hashtag jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit, struct, timestamp_seconds

from hashpulse.operators.rendering import (
    add_captions,
    render_console_lines,
    render_received_counts,
    render_reports,
)
from hashpulse.operators.samples import sample_batches
from hashpulse.operators.windows import (
    SlidingWindows,
    reports_ending_in,
    with_window_lengths,
)
from hashpulse.storage.batches import empty_dataframe
from hashpulse.storage.logs import HourlyLog, HourlyText
from hashpulse.streaming.job import StreamJob, print_lines, run_concurrently
from hashpulse.streaming.panes import (
    DueWindows,
    PaneStep,
    Transform,
    union_by_name,
    tag_sums,
    with_tags,
)
from hashpulse.streaming.progress import WatermarkPolicy


class LeaderboardOutput(NamedTuple):
    """The outputs a leaderboard has just written for a set of windows."""

    rendered: DataFrame
    received: DataFrame | None
    samples: DataFrame | None


@dataclass(frozen=True)
class Leaderboard:
    """Aggregation and output settings for a popular-hashtag job.

    The output tables are ``reports``, its human-readable form ``report_text`` and, optionally,
    ``received`` and ``samples``. All are partitioned by hour and restated for late records.

    Attributes:
        windows: The windows to report on.
        text: The column to extract tags from.
        keep: Selects the records to count. Excluded records still advance the watermark.
        by: String columns to group by, with a separate report per group.
        shares: Additional columns to sum alongside each tag's count.
        received: The message text for each interval's record count.
        sample_ties: Timestamp tie-breaker columns for sampling each interval's first ten records.
        once: Deduplicate redelivered topic records.
        repeating: Allow a replayed micro-batch to append its rows again.
        empty_too: Write a text heading for windows with no tags. Ignored if ``by`` is set.
    """

    windows: SlidingWindows
    text: str = "text"
    keep: Transform | None = None
    by: Sequence[str] = ()
    shares: Sequence[str] = ()
    received: str | None = None
    sample_ties: Sequence[str] = ()
    once: bool = False
    repeating: bool = False
    empty_too: bool = True

    @property
    def report_schema(self) -> str:
        columns = [
            *[f"{name} string" for name in self.by],
            "window_seconds int, window_end timestamp, rank int, tag string",
            *[f"{name} bigint" for name in ("n", *self.shares, "total")],
        ]
        return ", ".join(columns)

    def sample(self, records: DataFrame) -> DataFrame:
        return sample_batches(records, self.windows.slide, self.sample_ties)

    def summarise(self, records: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into per-pane tag counts and candidate sample records."""
        records = self.keep(records) if self.keep else records
        counts = tag_sums(with_tags(records, self.text), self.by, ["n", *self.shares])
        if not self.sample_ties:
            return counts
        sample_struct = struct(records.drop("pane_end").columns).alias("sample")
        return union_by_name(
            counts, self.sample(records).select("pane_end", sample_struct)
        )

    def echo(self, due: DueWindows, output: LeaderboardOutput) -> None:
        """Print each interval's sample, reports and count, or only the reports when restating."""
        reports = add_captions(output.rendered, self.by, due.restated is not None)
        extra_outputs = (
            (output.received, output.samples) if due.restated is None else ()
        )
        print_lines(
            render_console_lines(reports, *extra_outputs, text=self.text),
            ["batch_end", "line_no"],
        )


def add_leaderboard_step(
    job: StreamJob,
    records: DataFrame,
    board: Leaderboard,
    policy: WatermarkPolicy = WatermarkPolicy(),
    then: Callable[[DueWindows, LeaderboardOutput], object] | None = None,
) -> None:
    """Add a step that writes the leaderboard's tables and passes the output to ``then``, if set."""

    def create_table(name: str, schema, table_cls=HourlyLog, **options) -> HourlyLog:
        return job.output(name, schema, table_cls, repeating=board.repeating, **options)

    reports_table = create_table("reports", board.report_schema)
    sort_cols = [*board.by, "window_end", desc("window_seconds")]
    text_table = create_table(
        "report_text", "value string", HourlyText, order=sort_cols
    )
    if board.received:
        received_table = create_table(
            "received", "batch_end timestamp, n bigint, line string", time="batch_end"
        )
    if board.sample_ties:
        schema = board.sample(empty_dataframe(job.spark, records.schema)).schema
        samples_table = create_table("samples", schema, time="batch_end")

    def write_reports(due: DueWindows) -> DataFrame:
        top_tags = reports_ending_in(
            due.panes, board.windows, due.ends, board.by, board.shares
        )
        all_windows = with_window_lengths(due.instants("window_end"), board.windows)
        required_windows = all_windows if board.empty_too and not board.by else None
        rendered = render_reports(
            due.store(reports_table, top_tags), required_windows, board.by
        )
        captioned = add_captions(rendered, board.by, due.restated is not None)
        due.store(
            text_table, captioned.withColumn("value", concat_ws("\n", "lines", lit("")))
        )
        return rendered

    def write_received(due: DueWindows) -> DataFrame | None:
        if not board.received:
            return None
        batch_end = timestamp_seconds("pane_end").alias("batch_end")
        counts = due.last_panes().where(col("tag").isNull()).select(batch_end, "n")
        lines = render_received_counts(
            counts, due.instants("batch_end"), board.received
        )
        return due.store(received_table, lines)

    def write_samples(due: DueWindows) -> DataFrame | None:
        if not board.sample_ties:
            return None
        candidates = due.last_panes().dropna(subset="sample").select("sample.*")
        return due.store(samples_table, board.sample(candidates))

    def write_outputs(due: DueWindows) -> None:
        writers = write_reports, write_received, write_samples
        output = LeaderboardOutput(*run_concurrently(job.spark, writers, due))
        if job.setup.echo:
            board.echo(due, output)
        if then:
            then(due, output)

    PaneStep(
        job,
        records,
        board.windows,
        board.summarise,
        write_outputs,
        policy,
        once=board.once,
    )
