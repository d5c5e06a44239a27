"""Helpers for comparing Spark results with DuckDB query results."""

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.schemas import TABLES


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of a table as plain tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_counts(table: pa.Table) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in to_tuples(table))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"
