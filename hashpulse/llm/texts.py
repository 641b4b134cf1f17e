"""Texts inside a task: Arrow batches cut to a bounded size, and their words as 64-bit hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

# Working arrays take some twenty times the text's size, so a task takes this much at a time.
CHUNK_BYTES = 3 * 2**20
# An odd number with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sanitize_text(column: Column | str = "text") -> Column:
    """A column as valid UTF-8, with null as the empty text."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def origin() -> Column:
    """The partition that a row comes from. As a last sort key it spreads equal rows over tasks.

    Unlike a random or running number, it stays the same when a lost task is run again.
    """
    return spark_partition_id().alias("origin")


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into runs that exceed ``limit`` by at most one row. No rows give one empty run."""
    borders = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [slice(*run) for run in pairwise([0, *borders.tolist(), len(sizes)])]


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def release_memory() -> None:
    """Hand what Arrow and numpy have freed back to the system.

    Their allocators keep it otherwise, and a worker carries it into the tasks of later jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``. No text is ever cut."""
    for batch in filter(len, batches):
        yield from (batch[rows] for rows in _chunk_slices(batch["text"]))
        release_memory()


def map_texts(
    function: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """Apply a function of an Arrow array of texts to a column, in chunks. Null counts as empty."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(texts[rows]) for rows in _chunk_slices(texts)]
        )
        release_memory()
        return results

    by_chunk.__name__ = function.__name__
    return arrow_udf(by_chunk, returns)(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts and, last, where they end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each range, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Lists:
    """One list of numbers per row. Row ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """The bytes of each string, without copying them."""
        strings = strings.cast(pa.large_binary())
        _, positions, data = strings.buffers()
        offsets = np.frombuffer(
            positions, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def take(self, rows: np.ndarray) -> Self:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Lists(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, wanted: np.ndarray) -> Self:
        """The same rows with only the wanted values."""
        return Lists(self.values[wanted], sizes_to_offsets(wanted)[self.offsets])

    def looked_up(self, table: np.ndarray) -> Self:
        return Lists(table[self.values], self.offsets)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self))
        filled = self.sizes() > 0
        sums[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=np.float64
        )
        return sums

    def distinct(self) -> Self:
        """Each row as a sorted set."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = values[1:] != values[:-1]
        first[self.offsets] = True
        return Lists(values, self.offsets).where(first[:-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings)
    )
    return hashes.view(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """The distinct words between ASCII white space, and each text as indexes into them."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    words = Lists(
        coded.indices.to_numpy(), sizes_to_offsets(pieces.value_lengths().to_numpy())
    )
    is_word = pc.binary_length(coded.dictionary).to_numpy() > 0
    return coded.dictionary, words.where(is_word[words.values])


def hash_words(texts: pa.Array) -> Lists:
    vocabulary, words = split_words(texts)
    return words.looked_up(hash_strings(vocabulary))


def _combine_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ words) * np.uint64(HASH_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(words: Lists, width: int) -> Lists:
    """A hash of every ``width`` consecutive words of each row, in their order."""
    values = words.values.view(np.uint64)
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = _combine_hashes(hashes, values[shift : shift + len(hashes)])
    counts = np.maximum(words.sizes() - width + 1, 0)
    return Lists(
        hashes[concat_ranges(words.offsets[:-1], counts)].view(np.int64),
        sizes_to_offsets(counts),
    )
