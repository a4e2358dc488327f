"""Order-insensitive row comparisons, with a tolerance for rounding caused by floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match the DuckDB query result, and return the row count."""
    sql_schema = run_sql(f"DESCRIBE SELECT * FROM ({sql})", data_dir)
    expected_types = [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert (
        actual_df.dtypes == expected_types
    ), f"found {actual_df.dtypes}, expected {expected_types}"
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual_df.collect(), expected)
    return len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:+025.6f}" if isinstance(value, float) else ""
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
