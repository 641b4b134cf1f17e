import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hashpulse.llm.decontamination.leaks import (
    drop_contaminated_docs,
    find_contaminated_docs,
)
from hashpulse.llm.decontamination.tiling import greedy_string_tiling
from hashpulse.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

sequences = st.lists(st.integers(-1, 1), max_size=25)


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        is_match = i < len(item) and j < len(text) and item[i] == text[j]
        return 1 + match_length(i + 1, j + 1) if is_match else 0

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], text[j : j + length] = [object()] * length, [
            object()
        ] * length


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(sequences, sequences, st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert tiles == reference_tiles(item, text, min_match)


def test_detects_injected_items_without_false_positives(spark, corpus_dir):
    items = [
        " ".join(plain_words(row.text)) for row in stored_rows(corpus_dir, "benchmark")
    ]
    words_by_doc = {
        row.doc_id: plain_words(row.text)
        for row in stored_rows(corpus_dir, "documents")
    }
    expected = [
        (i, sum(item in " ".join(words) for item in items))
        for i, words in words_by_doc.items()
    ]
    assert any(n for _, n in expected)
    assert_same_rows(
        benchmark_leaks(spark, corpus_dir).select("doc_id", "n_items"), expected
    )


def test_candidate_filtering_matches_exhaustive_tiling(spark):
    rng = random.Random(1)
    items = [" ".join(rng.choices("abcd", k=rng.randint(3, 20))) for _ in range(15)]
    texts = [" ".join(rng.choices("abcdez", k=rng.randint(0, 90))) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        leaks = []
        for item_id, words in enumerate(map(plain_words, items)):
            covered = sum(
                tile[2] for tile in reference_tiles(words, plain_words(text), 3)
            )
            if covered >= max(0.7 * len(words), min(8, len(words))):
                leaks.append((-covered / len(words), item_id))
        neg_coverage, item_id = min(leaks, default=(0.0, None))
        expected.append((doc_id, bool(leaks), len(leaks), abs(neg_coverage), item_id))
    assert 5 < sum(row[1] for row in expected) < 55
    actual = find_contaminated_docs(
        make_documents(spark, texts), benchmark(spark, enumerate(items)), 0.7, 3
    )
    assert_same_rows(actual, expected)


def test_flags_reordered_passages_but_not_shared_instructions(spark):
    rng = random.Random(2)
    instruction = "Answer the following question with care:"
    passages = [random_text(rng, 6) for _ in range(4)]
    item = f"{instruction} {'. '.join(passages)}"
    other_items = [
        (index, f"{instruction} {random_text(rng, 24)}") for index in range(10, 15)
    ]
    items = [
        (2, item),
        (1, item.upper()),
        (3, None),
        (4, "too short"),
        (None, "no id at all"),
    ]
    reordered = (
        f" {random_text(rng, 9)}\n".join(passages[::-1]).upper().replace(" ", "!! ")
    )
    rows = [
        (1, reordered),
        (1, reordered),
        (2, "filler " * 600_000 + item),
        (3, f"{instruction} {passages[0]} too short"),
        (None, "No id, at all."),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark_df = with_clashing_columns(benchmark(spark, items + other_items))
    actual = collect_rows(find_contaminated_docs(docs, benchmark_df))
    assert len(actual) == len(rows)
    expected = [(1, True, 1, 0.8, 1)] * 2 + [
        (2, True, 1, 1.0, 1),
        (None, True, 1, 1.0, None),
    ]
    assert_same_rows([row for row in actual if row.contaminated], expected)
    clean_docs = drop_contaminated_docs(docs, benchmark_df)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        3,
        *range(10, 10 + len(EDGE_CASE_TEXTS)),
    ]


def test_empty_tables(spark):
    text = "one two three four five"
    actual = find_contaminated_docs(make_documents(spark, [text]), benchmark(spark, []))
    assert_same_rows(actual, [(0, False, 0, 0.0, None)])
    assert (
        find_contaminated_docs(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).count()
        == 0
    )
