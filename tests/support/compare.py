"""Helpers for comparing results against reference SQL queries and expected rows."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from editwake.definitions import prepend_view_definitions
from editwake.sources.tables import TABLE_SCHEMAS, table_path

_UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return conn.sql(statement).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_with_views(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the shared views available and return its rows."""
    return collect_tuples(run_sql(data_dir, prepend_view_definitions(statement)))


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in sorted order, nulls first."""
    return sorted(
        (value for (value,) in collect_tuples(df.select(column))), key=_sort_key
    )


def _sort_key(value) -> tuple:
    return (False, 0) if value is None or isinstance(value, float) else (True, value)


def assert_matches(result_df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that columns, types and rows match the SQL result, and return the row count.

    If only the DataFrame has a `uid` column, it must contain a unique UUID in every row.
    """
    actual, expected = result_df.toArrow(), run_sql(data_dir, statement)
    if "uid" in actual.column_names and "uid" not in expected.column_names:
        uids = actual["uid"].to_pylist()
        assert all(map(_UUID.fullmatch, uids)) and len(set(uids)) == len(uids)
        actual = actual.drop_columns("uid")
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    if pa.float64() in actual.schema.types:
        actual_rows, expected_rows = (
            sorted(collect_tuples(table), key=lambda row: list(map(_sort_key, row)))
            for table in (actual, expected)
        )
        for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    else:
        actual_rows = Counter(collect_tuples(actual))
        expected_rows = Counter(collect_tuples(expected))
        assert (
            actual_rows == expected_rows
        ), f"extra {list(actual_rows - expected_rows)[:3]}, lacking {list(expected_rows - actual_rows)[:3]}"
    return actual.num_rows


def area_under_roc(labelled_scores: list[tuple[bool | None, float]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    positive, negative = (
        np.array([score for label, score in labelled_scores if label is target_label])
        for target_label in (True, False)
    )
    return float((np.sign(positive[:, None] - negative).mean() + 1) / 2)
