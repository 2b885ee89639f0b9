"""Helpers for comparing query results with each other and with their SQL definitions."""

from collections.abc import Iterable
from math import isclose, isnan
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pairgauge.definitions import build_sql_definition


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_definition(name))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting a subset of columns."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = to_sorted_tuples(df, key, *columns)
    mapping = {
        row_key: values[0] if len(values) == 1 else tuple(values)
        for row_key, *values in rows
    }
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found}\n!=\n{wanted}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if isnan(value) else (1, float(f"{value:.11g}"))
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, abs_tol=1e-12) or (isnan(found) and isnan(wanted))
    return found == wanted
