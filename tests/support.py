"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trialmill.queries.index import discover_queries, build_statement
from trialmill.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing columns are null, except the default timestamps."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    default_timestamps = {"recorded_at": START, "received_at": START}
    return pa.Table.from_pylist([{**default_timestamps, **row} for row in rows], schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(
    folder: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet file to a study table in ``folder``."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order_by: str | list[str] = "row_idx") -> list:
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_reference_sql(folder: Path | str, query_name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return (
        connect_duckdb(folder)
        .sql(build_statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def _sort_key(row: dict, columns: list[str]) -> list[str]:
    values = (row[name] for name in columns)
    return [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in values
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that DataFrames or row lists match, ignoring row order and with a tolerance for doubles."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
        float_columns = {
            k
            for row in actual + expected
            for k, v in row.items()
            if isinstance(v, float)
        }
        sort_columns = [name for name in actual[0] if name not in float_columns]
        actual = sorted(actual, key=lambda row: _sort_key(row, sort_columns))
        expected = sorted(expected, key=lambda row: _sort_key(row, sort_columns))
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_queries(
    spark: SparkSession, folder: Path, query_names: str
) -> Callable[..., list]:
    """Run the named queries concurrently and return a function that filters and projects their results.

    ``select_rows(name, "a b", c=1)`` returns sorted ``(a, b)`` tuples for rows where ``c`` is 1, with
    doubles rounded to six decimal places.
    """

    def run_query(name: str) -> list[dict]:
        return collect_rows(discover_queries()[name](spark, str(folder)))

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names.split()}

    def select_rows(name: str, columns: str, /, **filters) -> list:
        matches = [
            tuple(
                round(row[c], 6) if isinstance(row[c], float) else row[c]
                for c in columns.split()
            )
            for row in futures[name].result()
            if filters.items() <= row.items()
        ]
        return sorted(
            matches, key=lambda values: [(value is None, value) for value in values]
        )

    return select_rows
