import random
from collections import Counter

import pyarrow as pa
import pytest

from hashpulse.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
    text_digest,
)
from hashpulse.llm.queries import exact_copy_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    run_reference_sql,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "Same",
    "sAME",
    "é",
    "É",
    "x" * 4_000_000 + "a",
    "x" * 4_000_000 + "b",
]
ROWS = [
    *enumerate([*TEXTS, *["hot"] * 40, *map(str, range(30))]),
    (100, "twice"),
    (100, "twice"),
    (None, "same"),
    (None, "nameless"),
]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(exact_copy_groups, corpus_dir)
    assert_same_rows(exact_copy_groups(spark, corpus_dir), expected)


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = random.Random(1)
    keys = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5_000)]
    batches = pa.table({"digest": keys, "n": [1] * len(keys)}).to_batches(300)
    summary = pa.Table.from_batches(misra_gries(batches, counters=9)).to_pydict()
    lower_bounds = dict(zip(summary["digest"], summary["n"]))
    assert len(lower_bounds) <= 9
    assert all(
        n - len(keys) / 10 <= lower_bounds.get(key, 0) <= n
        for key, n in Counter(keys).items()
    )


def test_heavy_hitter_has_max_id_and_exact_count(spark):
    digests = (
        documents(spark, ROWS)
        .repartition(3)
        .select("doc_id", text_digest().alias("digest"))
    )
    heavy_hitters = find_heavy_hitters(digests, counters=2).drop("digest").collect()
    assert (len(TEXTS) + 39, 40) in heavy_hitters and len(heavy_hitters) <= 2


@pytest.mark.parametrize("counters", [1, 1_000])
def test_shuffle_and_broadcast_paths_keep_max_id(spark, counters):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    max_ids = {
        text: max(ids, key=lambda i: -1 if i is None else i)
        for text, ids in groups.items()
    }
    expected = [
        (doc_id, max_ids[text], len(ids), doc_id == max_ids[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]
    docs = with_clashing_columns(documents(spark, ROWS))
    assert_same_rows(find_exact_duplicates(docs, counters).drop("digest"), expected)
    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "digest"),
        [(i, "extra") for i in max_ids.values()],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
