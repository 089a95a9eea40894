"""Helpers for comparing a DataFrame with DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cabstand.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match DuckDB's, allowing for float error from summation order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both sides contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, side.collect() if isinstance(side, DataFrame) else side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} differs from {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
