import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hashpulse.llm.near_copies import blocks, join
from hashpulse.llm.near_copies.blocks import assign_blocks, profile_shingle_sets
from hashpulse.llm.near_copies.count_tree import CountTree, build_count_vectors
from hashpulse.llm.near_copies.join import drop_near_duplicates, cluster_near_duplicates
from hashpulse.llm.near_copies.shingles import build_shingle_sets
from hashpulse.llm.queries import near_copy_groups
from hashpulse.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_documents,
    random_text,
    run_reference_sql,
    with_clashing_columns,
    split_words,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(shingle_sets: dict[int, set], percent: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def reference_groups(
    rows: list[tuple], percent: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = {row[0]: reference_shingles(row[1], width) for row in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = dict.fromkeys(shingle_sets, 0)
    for a, b in reference_similar_pairs(shingle_sets, percent):
        n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
        clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (i, len(shingles), min(clusters[i]), n_links[i])
        for i, shingles in shingle_sets.items()
    ]


def make_near_duplicate_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    texts = [random_text(rng, size, "ab").split() for size in (3, 8, 20, 45, 45, 90)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = random_text(
            rng, rng.randint(0, 2), "ab"
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_copy_groups(spark, corpus_dir),
        run_reference_sql(near_copy_groups, corpus_dir),
    )


@pytest.mark.parametrize(
    ("percent", "width", "count_links", "listed"),
    [(75, 5, True, 20), (75, 5, False, 10_000), (50, 2, True, 10_000)],
)
def test_clusters_and_link_counts_match_reference(
    spark, monkeypatch, percent, width, count_links, listed
):
    monkeypatch.setattr(blocks, "MAX_WIDESPREAD", listed)
    rng = random.Random(percent)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_near_duplicate_texts(rng, 300)]
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    actual = cluster_near_duplicates(docs, percent, width, count_links, slab_sets=6)
    assert_same_rows(
        actual,
        [row[: 3 + count_links] for row in reference_groups(rows, percent, width)],
    )


def test_large_cluster_searches_linear_number_of_tiles(spark, monkeypatch):
    tile_counts, search_tiles = [], join._search_tiles

    def search_tiles_spy(tiles, percent):
        tile_counts.append(tiles.count())
        return search_tiles(tiles, percent)

    monkeypatch.setattr(join, "_search_tiles", search_tiles_spy)
    text = random_text(random.Random(4), 40)
    docs = make_documents(spark, [f"{text} {number}" for number in range(2_000)])
    cluster_sizes = (
        cluster_near_duplicates(docs, slab_sets=20).groupBy("component_id").count()
    )
    assert_same_rows(cluster_sizes, [(0, 2_000)])
    assert sum(tile_counts) < 5 * 2_000


def test_count_tree_prunes_candidates_without_false_negatives():
    texts = make_near_duplicate_texts(random.Random(1), 400)
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    rows = np.flatnonzero(shingle_sets.sizes())
    tree = CountTree(build_count_vectors(shingle_sets), shingle_sets.sizes(), rows)
    candidates = {
        (a, b) for a, b in np.concatenate(list(tree.search(rows, 75))).tolist() if a < b
    }
    assert candidates >= set(
        reference_similar_pairs(
            {i: reference_shingles(text, 5) for i, text in enumerate(texts)}, 75
        )
    )
    assert len(candidates) < 0.1 * 400 * 399 / 2


def test_blocking_ignores_shared_boilerplate(spark):
    rng = random.Random(2)
    boilerplate = random_text(rng, 60)
    docs = make_documents(
        spark, [f"{random_text(rng, 40)} {boilerplate}" for _ in range(200)]
    ).drop("lang")
    profiles = profile_shingle_sets(docs, 5)
    assert assign_blocks(docs, profiles, profiles, 5, 75).count() == 0


def test_block_assignment_is_independent_of_shingle_bucket_size(spark, monkeypatch):
    docs = make_documents(
        spark, make_near_duplicate_texts(random.Random(5), 60)
    ).repartition(2)
    profiles = materialize(profile_shingle_sets(docs, 5), "profiles")
    expected = assign_blocks(docs, profiles, profiles, 5, 75).collect()
    monkeypatch.setattr(blocks, "SHINGLES_PER_BUCKET", 2)
    assert_same_rows(assign_blocks(docs, profiles, profiles, 5, 75), expected)
    assert expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    prefix = random_text(rng, 150_000)
    suffixes = [random_text(rng, 100_000) for _ in range(2)]
    rows = [
        # Jaccard similarity is exactly 75%: three of four shingles are shared.
        (2, "a b c d e f g"),
        (1, "A B C D E F G H"),
        (1, "A B C D E F G H"),
        (3, "one id with two texts, of which this is the larger"),
        (3, "a b c d e f g"),
        (4, f"{prefix} {suffixes[0]}"),
        (5, f"{prefix} {suffixes[1]}"),
        (6, f"{prefix} {suffixes[1]} and more"),
        (7, None),
        (8, ""),
        (None, "a b c d e f g"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 5, 7, 8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
