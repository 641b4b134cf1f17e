import io
import random
import struct
import tracemalloc
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hashpulse.llm.queries import END_ID, stored_token_checksums
from hashpulse.llm.tokens import encoding
from hashpulse.llm.tokens.encoding import CachingEncoder, vocabulary_path
from hashpulse.llm.tokens.seekable import SeekableReader, SeekableWriter
from hashpulse.llm.tokens.shards import TokenShards, write_token_shards
from tests.comparing import assert_same_rows, stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

PIECES = [*"  \n\t  　\u0085 \x1c", "'s", "é", "ab", "1", "!", "<|endoftext|>"]
CONTENT = random.Random(1).randbytes(1_000)


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def encoder(plain) -> CachingEncoder:
    return CachingEncoder(plain.to_str())


def reference_token_ids(plain: Tokenizer, text: str | None) -> list[int]:
    return plain.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(PIECES)).map("".join), max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(plain, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(plain, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(plain, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    small_cache_encoder = CachingEncoder(plain.to_str())
    rng = random.Random(2)
    for text in (random_text(rng, size, "abc") for size in (30, 600, 600)):
        assert encode_texts(small_cache_encoder, [text]) == [
            reference_token_ids(plain, text)
        ]


def test_cache_memory_per_word_is_bounded(plain):
    fresh_encoder = CachingEncoder(plain.to_str())
    num_words = 50_000
    texts = pa.array([" ".join(f"w{n}" for n in range(num_words))])
    fresh_encoder.encode(pa.array(["a first call"]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        fresh_encoder.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 64 * num_words
    )


def test_other_vocabularies_encode_whole_texts():
    other_tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    texts = ["Hi  THERE, é", ""]
    assert encode_texts(CachingEncoder(other_tokenizer.to_str()), texts) == [
        reference_token_ids(other_tokenizer, text) for text in texts
    ]


def seekable_file() -> bytearray:
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=64)
    writer.write(CONTENT[:10])
    writer.write(CONTENT[10:])
    writer.finish(b"note")
    return bytearray(file.getvalue())


@given(st.integers(0, 1_000), st.integers(0, 1_000))
def test_seekable_reader_reads_any_byte_range(offset_a, offset_b):
    start, end = sorted([offset_a, offset_b])
    reader = SeekableReader(io.BytesIO(seekable_file()))
    assert (reader.read(start, end - start), reader.note()) == (
        CONTENT[start:end],
        b"note",
    )


def test_standard_decompressor_reads_seekable_file():
    stream = zstandard.ZstdDecompressor().stream_reader(
        seekable_file(), read_across_frames=True
    )
    assert stream.read() == CONTENT


# Simulate corruption in one byte of the first frame, or of its seek table entry's checksum.
@pytest.mark.parametrize("position", [30, -9 - 17 * 12 + 8])
def test_corrupt_frame_raises_only_when_read(position):
    corrupted = seekable_file()
    corrupted[position] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert reader.read(64, 900) == CONTENT[64:964]
    with pytest.raises(OSError, match="damaged|checksum"):
        reader.read(60, 8)


@pytest.mark.parametrize("length", [3, -1])
def test_truncated_file_is_rejected(length):
    with pytest.raises(OSError):
        SeekableReader(io.BytesIO(seekable_file()[:length]))


def test_query_returns_offset_and_checksum_per_document(spark, corpus_dir, plain):
    expected, start = [], 0
    for row in sorted(stored_rows(corpus_dir, "documents")):
        ids = [*reference_token_ids(plain, row.text), END_ID]
        expected.append(
            (row.doc_id, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(stored_token_checksums(spark, corpus_dir), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_and_duplicate_rows_round_trip(
    spark, tokenizer, plain, tmp_path, end_id
):
    rows = [
        (None, "no id"),
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (90, "again"),
        (90, "again"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows[::-1])).repartition(3)
    write_token_shards(docs_df, f"{tmp_path}/a b", tokenizer, end_id, frame_bytes=10)
    ids_per_doc = [[*reference_token_ids(plain, text), end_id] for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert_same_rows(TokenShards(spark, f"{tmp_path}/a b").read(), expected)
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, f"{tmp_path}/a b", tokenizer, end_id)


def test_many_identical_rows_are_split_across_tasks(spark, tokenizer, plain, tmp_path):
    text = random_text(random.Random(3), 8_000)
    count = 64
    docs_df = documents(spark, [(7, text)] * count).repartition(8)
    shards = write_token_shards(docs_df, str(tmp_path), tokenizer, END_ID)
    assert max(row.n_docs for row in shards.manifest.collect()) < count
    size = len(reference_token_ids(plain, text)) + 1
    assert_same_rows(
        shards.checksums().select("start"), zip(range(0, count * size, size))
    )


def test_read_by_doc_id_skips_other_shards(spark, tokenizer, plain, tmp_path):
    texts = [" long" * 700_000, "short one", " long" * 700_000, "short two"]
    shards = write_token_shards(
        make_documents(spark, texts), str(tmp_path), tokenizer, 2, shard_tokens=9
    )
    assert sorted(row.n_tokens for row in shards.checksums().collect()) == [
        3,
        3,
        700_001,
        700_001,
    ]
    # Simulate a corrupt first shard and an orphan file left by a failed task.
    (tmp_path / "shards" / shards.manifest.orderBy("start").first().shard).write_bytes(
        b"ruined"
    )
    (tmp_path / "shards" / "unlisted.zst").write_bytes(b"half")
    expected = [(3, 1_400_005, 3, [*reference_token_ids(plain, texts[3]), 2])]
    assert_same_rows(shards.read([3, 99]), expected)


def test_empty_input_writes_no_shards(spark, tokenizer, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer, 2)
        .read()
        .count()
        == 0
    )
