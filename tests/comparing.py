"""Helpers for comparing a job's result with its SQL definition."""

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from sealbook.definitions import build_definition_query
from sealbook.schemas import SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def expected_table(data_dir, job_name):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_definition_query(job_name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def sorted_rows(table):
    """Return an Arrow table's rows as tuples, sorted by non-float values and then by floats."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return sorted(zip(*columns), key=sort_key)


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def assert_matches_definition(result_df, data_dir, job_name):
    assert_same_table(result_df.toArrow(), expected_table(data_dir, job_name))


def collect_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first)


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def count_scanned_rows(df):
    """Count the rows output by a DataFrame's Parquet scans. Adaptive query execution must be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
