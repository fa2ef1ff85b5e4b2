"""Helpers for comparing Spark results with DuckDB and Python reference results."""

import math

import duckdb

from fivestack.session import scoped_settings
from tests.samples import SCHEMAS


def run_sql(dataset: str, sql: str):
    """Run DuckDB SQL against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{dataset}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string, without truncating its metadata."""
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_tuples(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
