"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.sources.tables import SCHEMAS, table_path


def arrow_table(schema, rows):
    """Create an Arrow table from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(arrow_table(schema, rows))


def run_sql(data_dir, statement):
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(statement).to_arrow_table()


def to_records(data):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def to_sorted_tuples(data):
    """Return the rows of a DataFrame, Arrow table or list as a sorted list of tuples."""
    rows = (
        data
        if isinstance(data, list)
        else [tuple(row.values()) for row in to_records(data)]
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Only floats may differ, within ``tolerance``."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, statement):
    """Assert that a result's column names and rows match the output of a SQL statement."""
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
