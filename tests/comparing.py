"""Helpers to compare results as multisets of Python rows, with timestamps as epoch microseconds."""

from collections import namedtuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hashpulse.sources.tables import SCHEMAS, table_path


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    row_cls = namedtuple("Row", table.column_names, rename=True)
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return [
        row_cls(*values) for values in zip(*(column.to_pylist() for column in columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_rows(df.toArrow())


def stored_rows(data_dir: str, table: str) -> list[tuple]:
    return _arrow_to_rows(pq.read_table(table_path(data_dir, table)))


def _order(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats use relative tolerance."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match DuckDB's result on the same tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        expected = pa.table(conn.sql(sql))
    actual = result.toArrow()

    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return str(data_type).split("[")[0].removeprefix("large_")

    def get_schema(table: pa.Table) -> list[tuple]:
        return [(field.name, format_type(field.type)) for field in table.schema]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} is not {get_schema(expected)}"
    assert_same_rows(_arrow_to_rows(actual), _arrow_to_rows(expected))
