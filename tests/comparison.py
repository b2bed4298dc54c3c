"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, with UTC timestamps and floats rounded to nine decimals."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*(column.to_pylist() for column in _to_arrow(table).columns))
    )


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match `expected`, including duplicates and ignoring order."""
    actual_rows = row_multiset(result)
    expected_rows = Counter(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match those of the DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows(actual, row_multiset(expected))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
