"""Fixed-width time buckets, epoch-aligned so they don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# ``strptime`` format for parsing the output of ``hour_label``.
HOUR_LABEL_FORMAT = "%Y-%m-%dT%H"


def floor_to(value: Column, step: int | Column) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def period_start(ts: Column | str, seconds: int | Column) -> Column:
    return timestamp_seconds(floor_to(unix_seconds(ts), seconds))


def period_end_seconds(ts: Column | str, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` strictly after ``ts``, in epoch seconds."""
    return floor_to(unix_seconds(ts), seconds) + seconds


def period_end(ts: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_end_seconds(ts, seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def hour_label(ts: Column | str) -> Column:
    """Format the UTC hour as a chronologically sortable directory name, e.g. ``2024-03-14T22``."""
    epoch_seconds = unix_seconds(ts)
    day = date_from_unix_date(floor(epoch_seconds / DAY).cast("int")).cast("string")
    return format_string("%sT%02d", day, floor(pmod(epoch_seconds, lit(DAY)) / HOUR))
