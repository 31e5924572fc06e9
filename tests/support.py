"""Shared test helpers for building small DataFrames, querying DuckDB and comparing results."""

import io
import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimscope.plans.catalog import named_queries
from claimscope.schemas import TABLE_SCHEMAS
from claimscope.sources.scratch import local_table
from claimscope.sources.tables import table_path


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing dict keys with nulls."""
    fields = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    tuples = [
        tuple(map(row.get, fields.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return local_table(spark, tuples, fields)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dicts with UTC timestamps, sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in order_by])


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by the `order_by` columns."""
    return [row[name] for row in records(df, *order_by)]


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return [_normalize_value(item) for item in value.values()]
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to ten digits."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    def to_sorted_rows(result: pa.Table) -> list[list]:
        rows = map(_normalize_value, result.to_pylist())
        return sorted(
            rows,
            key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        cells = zip(actual.column_names, actual_row, expected_row)
        differences = {
            name: (left, right)
            for name, left, right in cells
            if not _values_match(left, right)
        }
        assert (
            not differences
        ), f"in the row that starts {actual_row[:2]}: {differences}"


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run named queries concurrently, since small queries spend most of their time in planning."""
    queries = named_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
