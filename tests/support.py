"""Comparing Spark results with reference SQL run in DuckDB over the same lake."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from pathlib import Path

import duckdb

LAKE_TABLES = ["enrollment_rows", "extract_lines", "geo_sheet", "stage_sheet"]


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = _connect(base_dir)
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def normalize(value):
    """Make Spark and DuckDB values comparable: UTC-naive times, tuples, rounded floats."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row: tuple):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a!r} != {e!r}"


# Unordered results with more rows than this are compared inside DuckDB.
LARGE_RESULT_ROWS = 20_000


def _connect(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_large_result_matches_sql(df, base_dir: str, sql: str) -> None:
    """Multiset equality of a large result and the SQL, as EXCEPT ALL both ways in DuckDB."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(f"{folder}/actual")
    con = _connect(base_dir)
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{folder}/actual/*.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    columns = ", ".join(f'"{c}"' for c in df.columns)
    missing = con.execute(f"SELECT count(*) FROM (SELECT {columns} FROM expected EXCEPT ALL SELECT {columns} FROM actual)").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM (SELECT {columns} FROM actual EXCEPT ALL SELECT {columns} FROM expected)").fetchone()[0]
    assert (missing, extra) == (0, 0), f"{missing} expected rows missing, {extra} unexpected rows"


def assert_matches_sql(df, base_dir: str, sql: str, ordered: bool = False) -> list[tuple] | None:
    if not ordered and df.count() > LARGE_RESULT_ROWS:
        assert_large_result_matches_sql(df, base_dir, sql)
        return None
    actual = spark_rows(df)
    assert_same_rows(actual, duckdb_rows(base_dir, sql), ordered)
    return actual
