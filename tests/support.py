"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `DataFrame.explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` as a view named after the file.

    The queries are unoptimized, so DuckDB is set to spill to disk to leave memory for Spark.
    """
    with (
        TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": spill_dir}
        ) as connection,
    ):
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to naive UTC."""
    return sort_rows(map(_normalize_value, to_records(table)))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples into the order returned by `rows`."""
    return sorted(tuples, key=lambda row: (_sort_key(row, False), _sort_key(row, True)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatch = next(
        (pair for pair in zip(actual, expected) if not _is_close(*pair)), None
    )
    assert mismatch is None, f"got {mismatch[0]}\nexpected {mismatch[1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    types = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert df.dtypes == types, f"got {df.dtypes}\nexpected {types}"
    assert_same_rows(rows(df), rows(expected))


def _normalize_value(value):
    if isinstance(value, dict):
        parsed = (
            json.loads(item) if name == "geojson" else item
            for name, item in value.items()
        )
        return tuple(map(_normalize_value, parsed))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value, include_floats: bool):
    if value is None:
        return (1,)
    if isinstance(value, tuple):
        return (0, tuple(_sort_key(item, include_floats) for item in value))
    return (0, 0.0 if isinstance(value, float) and not include_floats else value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right
