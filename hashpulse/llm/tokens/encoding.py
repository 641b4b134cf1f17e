"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from hashpulse.llm.texts import Lists, sizes_to_offsets, map_texts, release_memory

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Limits on entry count and word length for each worker's token id cache (about 20 MB).
REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 40
WORDS_PER_CALL = 200
SPACE = ord(" ")
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
MULTIBYTE_SPACE_MARKERS = (0x80, 0x81, 0x9A, 0xC2)


def vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return a vocabulary file's path. ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE, where no token spans a word and the following space."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    last = data[positions - 1]
    second_last = data[np.maximum(positions - 2, 0)]
    return (last > SPACE) & (
        (last < 0x80) | ~np.isin(second_last, MULTIBYTE_SPACE_MARKERS)
    )


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    That call spends most of its time on repeated words. If the tokenizer encodes each word
    independently, texts are split before spaces and only uncached words are passed to it.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = Lists(np.empty(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> Lists:
        """Return each text's token ids, without truncation. ``texts`` must not contain nulls."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        release_memory()
        return ids

    def _encode_by_word(self, texts: pa.Array) -> Lists:
        data = Lists.of_bytes(texts)
        spaces = np.flatnonzero(data.values == SPACE)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[spaces[_follows_non_whitespace(data.values, spaces)]] = True
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data.values)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        table, rows = self._look_up(words.dictionary)
        ids = table.take(rows).take(words.indices.to_numpy())
        return Lists(ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)])

    def _encode_each(self, texts: list[str]) -> Lists:
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return Lists.from_arrow(pa.array(ids, pa.list_(pa.int32()), size=len(texts)))

    def _encode_together(self, words: pa.Array) -> Lists:
        """Batch-encode words that are safe to concatenate, then split the ids by byte length."""
        strings = words.to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(strings), WORDS_PER_CALL)
        ids = self._encode_each(
            ["".join(strings[i : i + WORDS_PER_CALL]) for i in batch_starts]
        )
        token_starts = sizes_to_offsets(self._token_bytes[ids.values])
        return Lists(
            ids.values, np.searchsorted(token_starts, Lists.of_bytes(words).offsets)
        )

    def _look_up(self, words: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return a token id lookup table and the row index of each of the distinct ``words``."""
        data = Lists.of_bytes(words)
        rows = np.full(len(words), -1)
        # This argument order builds the hash table from the input words, not the much larger cache.
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_cacheable = (
            (data.values[data.offsets[:-1]] == SPACE)
            & _follows_non_whitespace(data.values, data.offsets[1:])
            & (data.sizes() <= MAX_CACHED_WORD_BYTES)
        )
        misses = np.flatnonzero((rows < 0) & is_cacheable)
        uncacheable = np.flatnonzero((rows < 0) & ~is_cacheable)
        parts = (
            self._known_ids,
            self._encode_together(pc.take(words, misses)),
            self._encode_each(pc.take(words, uncacheable).to_pylist()),
        )
        sizes = np.concatenate([part.sizes() for part in parts])
        table = Lists(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )
        rows[np.concatenate([misses, uncacheable])] = np.arange(
            len(self._known_ids), len(table)
        )

        free_slots = REMEMBERED_WORDS - len(self._known_words)
        if len(to_cache := misses[:free_slots]):
            self._known_words = pa.concat_arrays(
                [self._known_words, pc.take(words, to_cache)]
            )
        cache_offsets = table.offsets[: len(self._known_words) + 1]
        self._known_ids = Lists(table.values[: cache_offsets[-1]], cache_offsets)
        return table, rows


class BroadcastTokenizer:
    """A tokenizer definition, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or vocabulary_path())
        self.name = file.stem
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"]

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in each text, without truncation. Null and empty texts count as 0."""

        def count_ids(texts: pa.Array) -> pa.Array:
            return pa.array(self.encoder().encode(texts).sizes())

        return map_texts(count_ids, "bigint", text)
