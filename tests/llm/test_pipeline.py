import random

import pytest

import corpus_pipeline
from hashpulse.llm.tokens.shards import TokenShards
from hashpulse.storage.scratch import materialize
from tests.llm.corpora import documents, random_text, with_clashing_columns

RNG = random.Random(1)
BENCHMARK_ITEM = random_text(RNG, 30)
CLEAN = [
    (index, random_text(RNG, 80), "xa", ("web", "books", None)[index % 3])
    for index in range(30)
]
UNLABELLED = [(30, random_text(RNG, 80), None, "web")]
REJECTED = [
    (40, None, "xa", "web"),
    (41, "12 34", None, None),
    (42, "知らない言葉です", None, "web"),
]
DUPLICATES = [
    CLEAN[0],
    (50, CLEAN[1][1].upper(), "xa", "web"),
    (51, f"{CLEAN[2][1]} end", "xa", "web"),
]
CONTAMINATED = [(60, f"{random_text(RNG, 50)} {BENCHMARK_ITEM}", "xa", "books")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, CLEAN + UNLABELLED + REJECTED + DUPLICATES + CONTAMINATED)
    with_clashing_columns(docs).write.parquet(f"{tables_dir}/documents.parquet")
    benchmark_df = documents(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, tables), "stage")
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )

    def expected_ids(*extra_groups: list[tuple]) -> list[int]:
        return sorted(
            row[0] for group in (CLEAN, UNLABELLED, *extra_groups) for row in group
        )

    identified, deduplicated, clean, mixed, written = ids_by_stage
    assert [identified, deduplicated, clean] == [
        expected_ids(DUPLICATES, CONTAMINATED),
        expected_ids(CONTAMINATED),
        expected_ids(),
    ]
    assert set(mixed) <= set(clean) and len(mixed) == pytest.approx(
        1.5 * len(clean), abs=1.5
    )
    assert written == mixed

    result = corpus_pipeline.run(spark, tables, str(tmp_path))
    assert sorted(result.collect()) == sorted(docs.collect())
    assert TokenShards(spark, str(tmp_path)).read().count() == len(mixed)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), tables).count()
        == 0
    )
