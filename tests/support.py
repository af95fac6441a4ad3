"""Test helpers for running DuckDB reference queries and comparing results."""

import importlib
import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from quarterlake.sources.inputs import SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def get_reference_sql(job):
    """Return a job's reference query from its sibling ``duckdb_sql`` module, or None if it has none."""
    sql_module = importlib.import_module(
        job.__module__.rpartition(".")[0] + ".duckdb_sql"
    )
    return getattr(sql_module, f"{job.__name__.upper()}_SQL", None)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_order)


def in_order(rows):
    """Sort expected tuples in the same order as :func:`collect_sorted_rows`."""
    return sorted(rows, key=_order)


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def local(uri):
    """Convert a ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance of 1e-9 (relative) or 1e-7 (absolute) for doubles."""
    actual, expected = in_order(actual), in_order(expected)
    mismatches = [pair for pair in zip(actual, expected) if not all(map(_equal, *pair))]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first (got, wanted): {mismatches[:2]}"
    assert len(actual) == len(expected)


def _normalize_schema(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def _to_tuples(table):
    def normalize_value(value):
        return value.timestamp().hex() if isinstance(value, datetime) else value

    return [
        tuple(map(normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _order(row):
    non_float_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return non_float_key, [round(value, 5) for value in row if isinstance(value, float)]


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
