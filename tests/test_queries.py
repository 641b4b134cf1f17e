"""Compare every deterministic query with its reference SQL or brute-force Python implementation."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as LocalDataFrame

from hashpulse.operators.deliveries import record_tag_occurrences
from hashpulse.plans import all_queries, get_reference_sql
from hashpulse.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_reference_sql(query)
)
QUERIES_WITH_BRUTE_FORCE = sorted(
    name for name in QUERIES if hasattr(brute_force, name)
)
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().simpleString()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan], plan


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Fail a query if any intermediate write, including in a micro-batch, has an unscalable plan."""
    get_original_writer = LocalDataFrame.write.fget

    def get_checked_writer(df: DataFrame):
        assert_scalable_plan(df)
        return get_original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LocalDataFrame, "write", property(get_checked_writer))
        yield


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, result, data_dir):
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(name, result, data_dir):
    assert_same_rows(result, getattr(brute_force, name)(data_dir), tolerance=1e-7)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(result):
    assert result.collect() == []


@pytest.mark.parametrize("tables", ["small"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITH_BRUTE_FORCE)
def test_plan_has_no_cross_join_single_partition_or_row_wise_python_udf(result):
    assert_scalable_plan(result)


@pytest.mark.parametrize("name, tables", [("latest_top_tags", "small")])
def test_latest_report_uses_predicate_pushdown_and_column_pruning(result, capsys):
    result.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<ts:timestamp,msg_value:string>" in plan


def test_tags_are_extracted_once_per_row(spark, data_dirs, capsys):
    record_tag_occurrences(read_table(spark, data_dirs["small"], "messages")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
