import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import gcd

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashpulse.llm.mixing import golden_ratio_stride, mix_sources
from hashpulse.llm.queries import source_mix, build_default_mix
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)

BLOCK_WORDS = 16


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_standard_mix(usage, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    actual = collect_rows(usage)
    expected = [
        (r[0], len(split_words(r[1])), sizes[r[3]], float(targets[r[3]])) for r in rows
    ]
    assert_same_rows(
        [(r.doc_id, r.size, r.source_size, r.target) for r in actual], expected
    )
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["web"] * 120 + ["books"] * 60 + [None] * 40 + ["unwanted"] * 10
    rows = [
        (i, random_text(rng, rng.randint(0, 60)), None, source)
        for i, source in enumerate(sources)
    ]
    return documents(spark, rows)


def plan_mix(docs, seed: int = 0):
    weight_rows = [
        ("web", 4.0),
        ("web", 2.0),
        ("books", 3.0),
        (None, 1.0),
        ("absent", 9.0),
    ]
    weights = docs.sparkSession.createDataFrame(
        weight_rows, "source string, weight double"
    )
    return mix_sources(docs, weights, block_words=BLOCK_WORDS, seed=seed)


@pytest.fixture(scope="module")
def pieces(corpus) -> list[tuple]:
    return sorted(
        collect_rows(plan_mix(corpus).pieces), key=lambda row: (row.slot, row.place)
    )


@given(st.integers(0, 10**13))
def test_stride_is_coprime_with_slot_count(n_slots):
    assert gcd(golden_ratio_stride(n_slots), n_slots) == 1


def test_query_meets_capped_targets(spark, corpus_dir):
    assert_standard_mix(
        source_mix(spark, corpus_dir), stored_rows(corpus_dir, "documents")
    )


def test_slots_are_fixed_size_single_source_blocks(pieces):
    slot_sizes, slot_sources = Counter(), {}
    for piece in pieces:
        assert piece.place == slot_sizes[piece.slot]
        assert slot_sources.setdefault(piece.slot, piece.source) == piece.source
        slot_sizes[piece.slot] += piece.n_words
    assert sorted(slot_sizes) == list(range(len(slot_sizes)))
    last_slots = {source: slot for slot, source in slot_sources.items()}.values()
    assert {size for slot, size in slot_sizes.items() if slot not in last_slots} == {
        BLOCK_WORDS
    }


def test_documents_are_read_in_order_without_gaps(pieces):
    offsets = Counter()
    for piece in pieces:
        assert piece.first_word == offsets[piece.doc_id, piece.epoch]
        offsets[piece.doc_id, piece.epoch] += piece.n_words


def test_every_mix_prefix_approximates_target_proportions(pieces):
    shares = {"web": 0.6, "books": 0.3, None: 0.1}
    word_counts = Counter()
    for piece in pieces:
        word_counts[piece.source] += piece.n_words
        deviations = [
            abs(word_counts[source] - share * word_counts.total())
            for source, share in shares.items()
        ]
        assert max(deviations) <= 3 * BLOCK_WORDS
    assert "unwanted" not in word_counts


def test_mix_depends_on_seed_but_not_partitioning(corpus, pieces):
    assert_same_rows(plan_mix(corpus.repartition(5)).pieces, pieces)
    assert set(collect_rows(plan_mix(corpus, seed=1).pieces)) != set(pieces)


def test_mix_handles_edge_cases_and_document_counts_match_usage(spark):
    rng = random.Random(2)
    sources = ["b", "B", "", "😀", "￿", None]
    rows = [
        *[(i, random_text(rng, 900), None, sources[i % 6]) for i in range(60)],
        *[(100 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[(None, "no id and repeated", None, "B")] * 3,
        (200, None, None, "blank"),
        (201, "word " * 100_000, None, "long"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mix = build_default_mix(docs)
    assert_standard_mix(mix.usage(), rows)
    expected = Counter()
    for row in collect_rows(mix.usage().where("size > 0")):
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    sampled_docs = mix.whole_documents(docs)
    assert sampled_docs.columns == docs.columns
    assert (
        Counter(row.doc_id for row in sampled_docs.select("doc_id").collect())
        == expected
    )


def test_blocks_contain_planned_words_in_order(spark):
    rng = random.Random(3)
    rows = [
        *[(i, random_text(rng, rng.randint(1, 60)), None, "web") for i in range(20)],
        *[(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[(None, "no id\nand  repeated", None, "web")] * 9,
        (200, random_text(rng, 20_000), None, "books"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    words_by_doc = {doc_id: split_words(text) for doc_id, text, *_ in rows}
    mix, expected = plan_mix(docs), defaultdict(list)
    for piece in sorted(collect_rows(mix.pieces), key=lambda row: row.place):
        piece_words = words_by_doc[piece.doc_id][
            piece.first_word : piece.first_word + piece.n_words
        ]
        expected[piece.slot, piece.source].append((piece.doc_id, piece_words))
    blocks = mix.blocks(docs, separator="|").collect()
    assert len(blocks) == len(expected)
    for block in blocks:
        parts = [split_words(part) for part in block.text.split("|")]
        assert (
            list(zip(block.doc_ids, parts, strict=True))
            == expected[block.slot, block.source]
        )
        assert block.n_words == sum(map(len, parts))
    assert any("no id\nand  repeated" in block.text for block in blocks)


def test_whole_document_sampling_avoids_shuffle(corpus, capsys):
    build_default_mix(corpus).whole_documents(corpus).explain()
    assert "partitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_sampling_cutoff_within_duplicate_rows_meets_target(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hashpulse.llm.mixing.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(None, "one two", None, "a")] * 300 + [
        (i, "three", None, "b") for i in range(400)
    ]
    docs = with_clashing_columns(documents(spark, rows).repartition(4))
    sampled_docs = build_default_mix(docs).whole_documents(docs)
    assert sampled_docs.columns == docs.columns
    assert dict(sampled_docs.groupBy("source").count().collect()) == {
        "a": 536,
        "b": 429,
    }


def test_empty_input_returns_empty_mix(spark):
    empty_docs = documents(spark, [])
    mix = build_default_mix(empty_docs)
    assert mix.usage().count() == mix.whole_documents(empty_docs).count() == 0
    assert mix.blocks(empty_docs).count() == 0
