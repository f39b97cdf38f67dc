"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows as tuples."""
    return _to_tuples(run_sql(data_dir, query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        _to_tuples(df.select(*(columns or df.columns)).toArrow()), key=_sort_key
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert the rows are equal in any order, allowing float tolerance and treating NaNs as equal."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so that rounding errors cannot reorder rows."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_keys + [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in float_values
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
