"""Blocking: assign sets to independently searched blocks so that similar sets always share one.

With shingles globally ordered from rarest to most frequent, two sets with similarity ``t`` share a
shingle within the first ``1 - t`` of each (prefix filtering). A shingle's blocking key is the
minimum ``doc_id`` that contains it, and a set is assigned to the blocks of its prefix shingles.
Each set has few blocks, because shingles from a shared passage mostly have the same key, and none
if enough of its text is unique. Boilerplate sorts last, so it doesn't group unrelated documents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, pmod, xxhash64

from hashpulse.llm.near_copies.shingles import compute_set_digests, build_shingle_sets
from hashpulse.llm.texts import HASH_MULTIPLIER, Lists, split_batches

# Approximate maximum number of shingles per bucket. Each bucket is counted in one UDF call.
SHINGLES_PER_BUCKET = 1_000_000
# Size of a shingle's key in its final bucket. A collision only makes two shingles share a block.
KEY_BYTES = 4
POSTINGS_SCHEMA = "bucket bigint, keys binary, owners binary"
# A shingle in this many documents of one batch would skew its bucket. The most frequent are
# broadcast (12 MB at most) and spread across buckets. This doesn't change which pairs are found.
RECURRING_THRESHOLD = 4
MAX_WIDESPREAD = 500_000
# Offset added to the counts of frequent shingles so that they sort last.
LAST = 2**40


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in a sorted array."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _places(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's index in a sorted array and a match mask. Optimized for a low hit rate."""
    prefilter = np.zeros(2**22, bool)
    prefilter[sorted_keys % len(prefilter)] = True
    found = prefilter[values % len(prefilter)]
    indices = np.zeros(len(values), np.int64)
    indices[found] = np.minimum(
        np.searchsorted(sorted_keys, values[found]), len(sorted_keys) - 1
    )
    found[found] = sorted_keys[indices[found]] == values[found]
    return indices, found


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``digest``.

    The first row of each batch also lists that batch's ``recurring`` shingles.
    """

    def find_recurring_shingles(sets: Lists, doc_ids: np.ndarray) -> pa.Array:
        sorted_shingles = np.sort(sets.values)
        runs = _run_offsets(sorted_shingles)
        is_recurring = np.diff(runs) >= RECURRING_THRESHOLD
        shingles = sorted_shingles[runs[:-1][is_recurring]]
        indices, found = _places(shingles, sets.values)
        min_doc_ids = np.full(len(shingles), np.iinfo(np.int64).max)
        np.minimum.at(
            min_doc_ids, indices[found], np.repeat(doc_ids, sets.sizes())[found]
        )
        fields = {
            "shingle": shingles,
            "n": np.diff(runs)[is_recurring],
            "block": min_doc_ids,
        }
        recurring = pa.StructArray.from_arrays(fields.values(), fields)
        return pa.ListArray.from_arrays([0, *[len(recurring)] * len(sets)], recurring)

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            columns = {
                "doc_id": doc_ids,
                "n_shingles": sets.sizes(),
                "digest": compute_set_digests(sets),
            }
            yield pa.record_batch(
                columns | {"recurring": find_recurring_shingles(sets, doc_ids)}
            )

    return texts.mapInArrow(
        profile_batches,
        """doc_id bigint, n_shingles bigint, digest binary,
        recurring array<struct<shingle: bigint, n: bigint, block: bigint>>""",
    )


def _broadcast_frequent_shingles(profiles: DataFrame) -> Broadcast:
    aggs = F.sum("n").alias("n"), F.min("block").alias("block")
    counts = profiles.select(inline("recurring")).groupBy("shingle").agg(*aggs)
    table = counts.orderBy(desc("n")).limit(MAX_WIDESPREAD).toArrow().sort_by("shingle")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    return profiles.sparkSession.sparkContext.broadcast(columns)


def _partition_postings(
    buckets: np.ndarray, keys: np.ndarray, owners: np.ndarray
) -> pa.Table:
    """Radix-partition postings by the last byte of their key, returning one packed row per bucket.

    ``keys`` has one row of bytes per posting, and ``owners`` holds the document ids. ``buckets``
    must contain either one distinct value or two consecutive ones.
    """
    buckets = 256 * buckets + keys[:, -1]
    order = np.argsort((buckets % 512).astype(np.int16), kind="stable")
    runs = _run_offsets(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    keys, owners = Lists(keys.take(order, axis=0)[:, :-1], runs), Lists(
        owners[order], runs
    )
    deltas = (np.diff(owners[row], prepend=0) for row in range(len(owners)))
    return pa.table(
        {
            "bucket": buckets[order[runs[:-1]]],
            "keys": pa.array(
                [keys[row].tobytes() for row in range(len(keys))], "binary"
            ),
            "owners": pa.array(
                [compress(delta.tobytes()) for delta in deltas], "binary"
            ),
        }
    )


def _unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    deltas = (
        np.frombuffer(decompress(blob), np.int64) for blob in rows["owners"].to_pylist()
    )
    doc_ids = np.concatenate([np.cumsum(delta) for delta in deltas])
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint8)
    return keys.reshape(len(doc_ids), -1), doc_ids


def _build_postings(
    texts: DataFrame, width: int, frequent_bc: Broadcast, total: int
) -> DataFrame:
    """Build an inverted index of ``total`` shingles by ``bucket``, at just over four bytes each.

    Each shuffle splits a bucket into 256 smaller ones, so rows stay densely packed at any scale:
    one shuffle handles a gigabyte of text, and three handle sixty terabytes. Frequent shingles are
    encoded as indices into the broadcast list and sent to negative buckets by document id hash.
    """
    levels = 1
    while 256**levels * SHINGLES_PER_BUCKET < total:
        levels += 1

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            keys = sets.values
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes())
            indices, is_frequent = _places(frequent_bc.value["shingle"], keys)
            doc_hashes = (
                doc_ids[is_frequent].view(np.uint64) * np.uint64(HASH_MULTIPLIER)
            ).view(np.int64)
            keys[is_frequent] = (doc_hashes >> 32 << 32) + indices[is_frequent]
            key_bytes = keys.view(np.uint8).reshape(-1, 8)[:, : KEY_BYTES + levels]
            yield from _partition_postings(
                -is_frequent.astype(np.int64), key_bytes, doc_ids
            ).to_batches()

    def split_bucket(rows: pa.Table) -> pa.Table:
        return _partition_postings(
            rows["bucket"].to_numpy()[:1], *_unpack_postings(rows)
        )

    postings = texts.mapInArrow(emit_postings, POSTINGS_SCHEMA)
    for level in range(1, levels):
        n_salts = -(-total // (256**level * SHINGLES_PER_BUCKET))
        salted = postings.withColumn("share", pmod(xxhash64("owners"), lit(n_salts)))
        postings = salted.groupBy("bucket", "share").applyInArrow(
            split_bucket, POSTINGS_SCHEMA
        )
    return postings


def _count_shared_shingles(postings: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Count shingles (``n``) by ``doc_id``, ``frequency`` and ``block`` for frequencies above 1."""

    def count_bucket(rows: pa.Table) -> pa.Table:
        key_bytes, doc_ids = _unpack_postings(rows)
        keys = key_bytes.view(np.uint32).ravel()
        if rows["bucket"][0].as_py() < 0:
            frequency = LAST + frequent_bc.value["n"][keys]
            block = frequent_bc.value["block"][keys]
        else:
            order = np.argsort(keys)
            doc_ids = doc_ids[order]
            runs = _run_offsets(keys[order])
            counts = np.diff(runs)
            min_doc_ids = np.minimum.reduceat(doc_ids, runs[:-1])
            frequency = np.repeat(counts, counts)
            block = np.repeat(min_doc_ids, counts)
        columns = {"doc_id": doc_ids, "frequency": frequency, "block": block}
        shared = (
            pa.table(columns)
            .filter(frequency > 1)
            .group_by(list(columns), use_threads=False)
        )
        return shared.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})

    schema = "doc_id bigint, frequency bigint, block bigint, n bigint"
    return postings.groupBy("bucket").applyInArrow(count_bucket, schema)


def assign_blocks(
    texts: DataFrame, profiles: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``block`` assignments of each ``doc_id`` in ``sets``, with its ``n_shingles``.

    ``profiles`` is the output of ``profile_shingle_sets`` for ``texts``. Frequencies are computed
    over all shingles of all texts.
    """
    (total,) = profiles.agg(F.sum("n_shingles")).first()
    frequent_bc = _broadcast_frequent_shingles(profiles)
    shared = _count_shared_shingles(
        _build_postings(texts, width, frequent_bc, total or 0), frequent_bc
    )
    # In descending frequency order, the prefix starts once the minimum required overlap is reached.
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), desc("block")
    )
    return (
        shared.join(sets.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("reach", F.sum("n").over(frequency_window))
        .where(100 * col("reach") >= percent * col("n_shingles"))
        .select("block", "doc_id", "n_shingles")
        .distinct()
    )
