"""Compare a Spark DataFrame with a DuckDB query over the same source tables, as multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import timezone
from decimal import Decimal

import duckdb


def normalize(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    """Assert equal column names and equal rows (order ignored); return the row count."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = Counter(tuple(normalize(v) for v in r) for r in df.collect())
    want = Counter(tuple(normalize(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
