"""Store a tokenized corpus in seekable Zstandard shards with random access to documents.

The directory contains ``shards/*.zst`` and the Parquet table ``manifest``. Each shard stores the
token ids of consecutive documents as little-endian unsigned integers, and its metadata lists each
document's id and length. The manifest records each shard's ``doc_id`` range and global offset.

Every task attempt writes unique file names, and readers use only the shards in the manifest. A lost
executor therefore leaves at most orphan files, and a directory without a manifest is incomplete.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, xxhash64

from hashpulse.llm.texts import (
    Lists,
    split_batches,
    sizes_to_offsets,
    origin,
    slice_by_size,
    sanitize_text,
)
from hashpulse.llm.tokens.encoding import BroadcastTokenizer
from hashpulse.llm.tokens.seekable import SeekableReader, SeekableWriter
from hashpulse.operators.ranking import RangePartitionedRows
from hashpulse.storage import files
from hashpulse.storage.scratch import Scratch

FRAME_BYTES = 2**17
SHARD_TOKENS = 2**27
TOKENS_PER_BATCH = 2**21
_SHARD_STATS_COLUMNS = (
    "task",
    "part",
    "id_bytes",
    "n_docs",
    "n_tokens",
    "min_id",
    "max_id",
)

# A batch of documents as (document ids, token ids per document).
EncodedBatch = tuple[pa.Array, Lists]


def _write_shard(
    uri: str, batches: Iterable[EncodedBatch], id_bytes: int, frame_bytes: int
) -> dict:
    """Write one shard and return its statistics for the manifest."""
    file_system, path = FileSystem.from_uri(uri)
    index_batches = []
    with file_system.open_output_stream(path, compression=None) as file:
        writer = SeekableWriter(file, frame_bytes)
        for doc_ids, token_ids in batches:
            writer.write(token_ids.values.astype(f"<u{id_bytes}").tobytes())
            index_batches.append(
                pa.record_batch({"doc_id": doc_ids, "n_tokens": token_ids.sizes()})
            )
        index = pa.concat_batches(index_batches)
        metadata = pa.BufferOutputStream()
        with pa.ipc.new_stream(metadata, index.schema) as stream:
            stream.write(index)
        writer.finish(metadata.getvalue().to_pybytes())
    return {
        "id_bytes": id_bytes,
        "n_docs": len(index),
        "n_tokens": pc.sum(index["n_tokens"]).as_py(),
        "min_id": pc.min(index["doc_id"]).as_py(),
        "max_id": pc.max(index["doc_id"]).as_py(),
    }


def write_token_shards(
    docs: DataFrame,
    directory: str,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    frame_bytes: int = FRAME_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each ``text`` in full, append ``eos_id`` and write shards ordered by ``doc_id``.

    A null or empty text yields only the EOS token. Rows are not deduplicated. Null ids sort first,
    and ties are broken by a hash of the text. Other columns are ignored. Empty input produces an
    empty manifest. ``directory`` must not already contain a manifest, and must be on a file system
    that both Spark and pyarrow can access from every executor.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} holds token shards already")
    files.make_folder(spark, f"{directory}/shards")
    uri = files.full_uri(spark, f"{directory}/shards")

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, EncodedBatch]]:
        n_tokens = 0
        for batch in split_batches(batches):
            token_ids = tokenizer.encoder().encode(batch["text"])
            with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_id)
            # Copy the column, because a slice would keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            yield n_tokens // shard_tokens, (
                doc_ids,
                Lists(with_eos, sizes_to_offsets(token_ids.sizes() + 1)),
            )
            n_tokens += len(with_eos)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"shard": pa.string()} | dict.fromkeys(_SHARD_STATS_COLUMNS, pa.int64())
        )
        partition_id = TaskContext.get().partitionId()
        for part, shard_batches in groupby(encode_batches(batches), itemgetter(0)):
            id_bytes = 2 if max(tokenizer.encoder().largest_id, eos_id) < 2**16 else 4
            name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.zst"
            stats = _write_shard(
                f"{uri}/{name}",
                map(itemgetter(1), shard_batches),
                id_bytes,
                frame_bytes,
            )
            row = {"shard": name, "task": partition_id, "part": part} | stats
            yield pa.RecordBatch.from_pylist([row], schema)

    sanitized = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), origin()
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        sanitized.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    stats_schema = ", ".join(
        ["shard string", *[f"{name} bigint" for name in _SHARD_STATS_COLUMNS]]
    )
    with Scratch(spark, "manifest") as scratch:
        shard_stats = scratch.store(
            sorted_docs.mapInArrow(write_partition, stats_schema)
        )
        shards = RangePartitionedRows(shard_stats, ["task", "part"], scratch)
        end_offset, _ = shards.running_sum("n_tokens")
        manifest = shards.rows.select(
            *shard_stats.columns, (end_offset - col("n_tokens")).alias("start")
        )
        manifest.drop("task", "part").write.parquet(f"{directory}/manifest")
    return TokenShards(spark, directory)


def _read_shard(
    uri: str, shard: dict, doc_ids: Sequence[int] | None
) -> Iterator[tuple[dict, Lists]]:
    """Yield a shard's documents in size-bounded batches of (metadata columns, token ids)."""
    file_system, path = FileSystem.from_uri(f"{uri}/{shard['shard']}")
    id_bytes = shard["id_bytes"]
    with file_system.open_input_file(path) as file:
        reader = SeekableReader(file)
        index = pa.ipc.open_stream(reader.note()).read_next_batch()
        index = index.append_column(
            "offset", sizes_to_offsets(index["n_tokens"].to_numpy())[:-1]
        )
        if doc_ids is not None:
            index = index.filter(
                pc.is_in(index["doc_id"], pa.array(doc_ids, pa.int64()))
            )
        for chunk in slice_by_size(index["n_tokens"].to_numpy(), TOKENS_PER_BATCH):
            offsets, sizes = (
                index["offset"][chunk].to_numpy(),
                index["n_tokens"][chunk].to_numpy(),
            )
            content = map(
                reader.read, (offsets * id_bytes).tolist(), (sizes * id_bytes).tolist()
            )
            token_ids = np.frombuffer(b"".join(content), f"<u{id_bytes}").astype("<i4")
            start = shard["start"] + offsets
            columns = {
                "doc_id": index["doc_id"][chunk],
                "start": start,
                "n_tokens": sizes,
            }
            yield columns, Lists(token_ids, sizes_to_offsets(sizes))


class TokenShards:
    """Reads the output of ``write_token_shards``, verifying the checksum of each frame it reads.

    Results have one row per stored document: ``doc_id``, ``start`` (its token offset in the
    corpus), ``n_tokens`` (including the EOS token) and one method-specific column.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.manifest = spark.read.parquet(f"{directory}/manifest")
        self._uri = files.full_uri(spark, f"{directory}/shards")

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read token ``ids``. Filtering by ``doc_ids`` skips unrelated shards and frames."""
        return self._scan(doc_ids, "ids", "array<int>", Lists.to_arrow)

    def checksums(self) -> DataFrame:
        """Compute ``ids_crc32`` over each document's token ids as little-endian uint32 values."""

        def compute_crc32(token_ids: Lists) -> pa.Array:
            return pa.array(
                [crc32(token_ids[row]) for row in range(len(token_ids))], pa.int64()
            )

        return self._scan(None, "ids_crc32", "bigint", compute_crc32)

    def _scan(
        self,
        doc_ids: Sequence[int] | None,
        col_name: str,
        col_type: str,
        transform: Callable[[Lists], pa.Array],
    ) -> DataFrame:
        shards, uri = self.manifest, self._uri
        if doc_ids is not None:
            requested_ids = lit(list(doc_ids)).cast("array<bigint>")
            min_id, max_id = col("min_id"), col("max_id")
            shards = shards.where(
                exists(requested_ids, lambda doc_id: doc_id.between(min_id, max_id))
            )

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                for columns, token_ids in _read_shard(uri, shard, doc_ids):
                    yield pa.record_batch(columns | {col_name: transform(token_ids)})

        schema = f"doc_id bigint, start bigint, n_tokens bigint, {col_name} {col_type}"
        repartitioned = shards.repartitionByRange(max(shards.count(), 1), "start")
        return repartitioned.mapInArrow(read_shards, schema)
