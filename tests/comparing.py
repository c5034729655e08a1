"""Compare results from Spark, DuckDB and plain Python."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "api_responses",
    "topic_messages",
    "consumer_offsets",
    "market_records",
    "hourly_facts",
)


def rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    data = data.select(list(columns)) if columns else data
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        tuple(map(_to_utc, row)) for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def run_sql(query: str, folder: Path) -> pa.Table:
    """Run a query in DuckDB, with the archive's tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal in any order, within float tolerance; NaN equals NaN."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, query: str, folder: Path) -> int:
    """Assert that a DataFrame matches a query result on that result's columns; return the row count."""
    expected = run_sql(query, folder)
    assert_same_rows(df.select(expected.column_names), rows(expected))
    return expected.num_rows


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
