"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from candlemill.sources.tables import SCHEMAS, table_path


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def precompute_query_results(
    request: pytest.FixtureRequest, query: Callable[..., DataFrame]
) -> Callable[..., pa.Table]:
    """Run `query` with the parameters of every selected test that uses this fixture and return a lookup function.

    Queries run concurrently because one small query leaves most cores idle. Errors surface in the matching test.
    """
    param_sets = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(lambda params: query(**params).toArrow(), params)
            for params in param_sets
        ]
    return lambda **params: futures[param_sets.index(params)].result()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> int:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order. Return the row count."""
    actual_table = _normalize_types(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _normalize_types(run_sql(data_dir, sql))
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_same_rows(
        zip(*actual_table.to_pydict().values()),
        zip(*expected_table.to_pydict().values()),
    )
    return actual_table.num_rows


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that rows match in any order. NaNs compare equal, and doubles have a tolerance for summation error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_types(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def _sorted_rows(rows: Iterable[Sequence] | DataFrame) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
