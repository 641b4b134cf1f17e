"""Time-based train/test split: models train up to the cutoff and are evaluated on later data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from hashpulse.functions.periods import MICROS_PER_SECOND, MINUTE

HELD_OUT_SECONDS = 30 * MINUTE


def holdout_cutoff(posts: DataFrame, seconds: int = HELD_OUT_SECONDS) -> Column:
    """Return the timestamp ``seconds`` before the latest arrival, as a constant column."""
    (max_ts_micros,) = posts.agg(unix_micros(F.max("ts"))).first()
    return timestamp_micros(lit((max_ts_micros or 0) - seconds * MICROS_PER_SECOND))
