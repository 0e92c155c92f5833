"""Helpers for building inputs and comparing results."""

from collections import Counter
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerwarden import jobs
from layerwarden.operators.skew import HOT_KEY_ROWS_SETTING

# Treat any key with more than three rows as hot, and disable AQE partition coalescing
# so that hot keys are actually split across partitions.
FORCE_HOT_KEYS_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
DST_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}


def create_df(spark, schema, rows):
    """Create a small DataFrame via Arrow to avoid starting Python workers in tests."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def march_datetime(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def index_by_key(rows, *key_cols):
    """Collect a DataFrame into a dict indexed by the key columns, asserting that keys are unique."""
    collected = rows.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in collected
    }
    assert len(rows_by_key) == len(collected)
    return rows_by_key


@cache
def _database(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_statement(data_dir, statement):
    """Run a SQL statement in DuckDB over the Parquet tables in `data_dir` and return dict rows."""
    result = _database(str(data_dir)).sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def load_sql_statements():
    """Load the jobs' SQL files by name. A file named after a job produces that job's result."""
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(jobs.__path__[0]).glob("*/*.sql")
    }


def run_named_sql(data_dir, name):
    """Run one of the library's SQL statements by name and return its rows."""
    return run_statement(data_dir, load_sql_statements()[name])


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches a list of dicts, ignoring row order and float rounding."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
        )

    if expected:
        assert actual.columns == list(expected[0])
    expected_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(tuple(row.values()) for row in expected)
    ]
    assert sort_rows(map(tuple, actual.collect())) == expected_rows
