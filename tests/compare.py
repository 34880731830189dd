"""Compare a job's output with the result of its reference SQL statement in DuckDB."""

import math
from pathlib import Path

import duckdb

from feedworks.statements import load_statement

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(source_dir, sql):
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    result = connection.sql(sql)
    dtypes = [SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    return list(zip(result.columns, dtypes)), result.fetchall()


def run_statement(source_dir, name):
    """Run the named SQL statement and return its rows as dictionaries."""
    columns, rows = run_sql(source_dir, load_statement(name))
    return [dict(zip(dict(columns), row)) for row in rows]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, source_dir, sql):
    columns, expected = run_sql(source_dir, sql)
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df.collect(), expected)
