"""Sample the first few records of each batch interval to preview incoming data."""

from pyspark.sql import DataFrame

from hashpulse.functions.periods import period_end
from hashpulse.operators.ranking import SortOrder, top_k_per_group

SAMPLE_SIZE = 10


def sample_batches(
    df: DataFrame, batch_seconds: int, tiebreakers: SortOrder, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each interval's first ``k`` rows by ``ts``, then ``tiebreakers``, with ``sample_no``."""
    batched = df.withColumn("batch_end", period_end("ts", batch_seconds))
    samples = top_k_per_group(
        batched, ["batch_end"], ["ts", *tiebreakers], k, rank="sample_no"
    )
    return samples.select("batch_end", "sample_no", *df.columns)
