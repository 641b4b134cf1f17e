"""Incrementally maintained token totals by source, language and tokenizer.

Totals are sums, so each change is a signed delta: an insert adds a document's counts, a delete
subtracts them and an update does both. Commit cost scales with the changes, not the corpus size.
Deletes and updates must carry the old counts, like the before-images in a change data feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
)

from hashpulse.llm.texts import sanitize_text
from hashpulse.llm.tokens.encoding import BroadcastTokenizer
from hashpulse.storage.batches import BatchTable

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
SCHEMA = ", ".join(
    [*[f"{key} string" for key in KEYS], *[f"{n} bigint" for n in MEASURES]]
)


def count_tokens(
    docs: DataFrame, tokenizers: Sequence[BroadcastTokenizer]
) -> DataFrame:
    """Return one row per document and tokenizer, with ``doc_id``, ``KEYS`` and ``MEASURES``.

    A null or empty text counts as a document with zero tokens. Rows are not deduplicated. Nulls in
    ``doc_id``, ``source`` and ``lang`` are preserved, and other columns are ignored.
    """
    counts = [
        struct(
            lit(tokenizer.name).alias("tokenizer"), tokenizer.count().alias("n_tokens")
        )
        for tokenizer in tokenizers
    ]
    return docs.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(1).cast("long").alias("n_docs"),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        inline(array(*counts)),
    ).select("doc_id", *KEYS, *MEASURES)


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with the given counts."""
    return counts.select(*KEYS, *MEASURES)


def deleted(counts: DataFrame) -> DataFrame:
    """Return the negative deltas for deleting documents inserted with the given counts."""
    return counts.select(*KEYS, *[(-col(name)).alias(name) for name in MEASURES])


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas for updating counts. A document's source or language may also change."""
    return deleted(old_counts).unionByName(insert_deltas(new_counts))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas by key, dropping all-zero rows. Map-side aggregation avoids skew by source."""
    sums = [coalesce(F.sum(name), lit(0)).cast("long").alias(name) for name in MEASURES]
    aggregated = deltas.groupBy(*KEYS).agg(*sums)
    return aggregated.where(" or ".join(f"{name} != 0" for name in MEASURES))


class TokenLedger:
    """A directory of per-batch net deltas and periodic snapshots of the totals.

    Each batch is committed atomically by a single rename. Only one writer at a time is supported.
    ``commit`` can be passed to ``foreachBatch``.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 32):
        self._deltas = BatchTable(spark, f"{path}/deltas", SCHEMA)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", SCHEMA)
        self._snapshot_every = snapshot_every

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Commit a batch idempotently. Return False if its id was already committed.

        New batch ids must be increasing. Empty batches are committed too.
        """
        committed_ids = self._deltas.batch_ids()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"batch {batch_id} is negative or older than one that is committed"
            )
        self._deltas.write(_aggregate_deltas(deltas), batch_id)
        _, delta_ids = self._batches_up_to(batch_id)
        if len(delta_ids) >= self._snapshot_every:
            self._snapshots.write(self.totals(), batch_id)
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``MEASURES`` by ``KEYS`` up to and including batch ``as_of`` (default: latest).

        Null is a valid key value. Keys whose measures all net to 0 are omitted.
        """
        snapshot_ids, delta_ids = self._batches_up_to(
            float("inf") if as_of is None else as_of
        )
        combined = self._snapshots.read_batches(snapshot_ids).union(
            self._deltas.read_batches(delta_ids)
        )
        return _aggregate_deltas(combined)

    def _batches_up_to(self, max_id: float) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot (if any) and subsequent deltas up to ``max_id``."""
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batch_ids() if batch_id <= max_id
        ][-1:]
        min_id = max(snapshot_ids, default=-1) + 1
        return snapshot_ids, [
            batch_id
            for batch_id in self._deltas.batch_ids()
            if min_id <= batch_id <= max_id
        ]
