"""Compare results ignoring row order, with a tolerance for floating-point summation order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or row collections contain the same rows, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert all(matches), f"{left} != {right}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows(df, rows)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
