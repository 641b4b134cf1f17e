"""Skew-resistant exact deduplication that avoids shuffling large duplicate groups.

Misra-Gries summaries find the heavy-hitter digests. These are counted exactly and their ids to keep
are broadcast, so their duplicates are resolved map-side. Only the remaining rows are shuffled by
digest, and none of their groups exceeds ``1 / (counters + 1)`` of all rows.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The
row with the largest ``doc_id`` in each group is kept. Null ids rank below all other ids.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct

from hashpulse.llm.sieve import split_by_bloom_filter
from hashpulse.llm.texts import map_texts
from hashpulse.operators.ranking import top_k_per_group
from hashpulse.storage.scratch import Scratch, materialize

# Misra-Gries summary size, which also caps the number of broadcast rows.
MAX_HEAVY_HITTERS = 10_000


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased, UTF-8 encoded text."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = (
            pc.ascii_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [hashlib.sha256(value).digest() for value in encoded], pa.binary()
        )

    return map_texts(hash_texts, "binary", text)


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize ``(digest, n)`` rows into at most ``counters`` rows, with ``n`` as a lower bound.

    Each count is underestimated by at most ``sum(n) / (counters + 1)``, summed over the input.
    """
    summary_batches: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.Table.from_batches([*summary_batches, batch])
        totals = combined.group_by("digest", use_threads=False).aggregate(
            [("n", "sum")]
        )
        counts = totals["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], pa.array(counts)], schema=batch.schema)
        summary_batches = summary.filter(counts > 0).to_batches()
    yield from summary_batches


def find_heavy_hitters(
    digests: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of at most ``counters`` duplicated digests.

    Every duplicated digest in more than ``1 / (counters + 1)`` of the rows is included, because
    merging summaries preserves their error bound (Agarwal et al., 2012).
    """
    unit_counts = digests.select("digest", lit(1).cast("long").alias("n"))
    summaries = unit_counts.mapInArrow(
        partial(misra_gries, counters=counters), unit_counts.schema
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(desc("n"), "digest").limit(counters).select("digest")
    return (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )


def _resolve_duplicate_groups(
    digests: DataFrame, heavy_hitters: DataFrame
) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` by broadcast join for heavy hitters, else by shuffle."""
    window = Window.partitionBy("digest")
    heavy_hitters = broadcast(heavy_hitters)
    long_tail = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"keep_id": F.max("doc_id").over(window), "group_size": count("*").over(window)}
    )
    return digests.join(heavy_hitters, "digest").unionByName(long_tail)


def find_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Texts are read once and never shuffled. Identical rows each count towards ``group_size`` and get
    the same ``kept`` flag. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    returns an empty result.
    """
    digests = materialize(
        docs.select("doc_id", text_digest().alias("digest")), "digests"
    )
    resolved = _resolve_duplicate_groups(
        digests, materialize(find_heavy_hitters(digests, counters), "winners")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return resolved.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return one row per distinct text, with all columns. Identical rows are also deduplicated.

    Texts known to be unique bypass the shuffle, and heavy-hitter duplicates are dropped before it.
    """
    with Scratch(docs.sparkSession, "digests") as scratch:
        digests = scratch.store(docs.select("doc_id", text_digest().alias("digest")))
        heavy_hitters = materialize(find_heavy_hitters(digests, counters), "winners")
        duplicate_ids = (
            _resolve_duplicate_groups(digests, heavy_hitters)
            .where("group_size > 1")
            .select("doc_id")
        )
        candidates, unique_docs = split_by_bloom_filter(
            docs, materialize(duplicate_ids, "copied")
        )
    hashed_rows = candidates.select(
        struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    is_eligible = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    remaining = hashed_rows.join(broadcast(heavy_hitters), "digest", "left").where(
        is_eligible
    )
    return unique_docs.union(
        top_k_per_group(remaining, ["digest"], [desc("doc_id")], k=1).select("row.*")
    )
