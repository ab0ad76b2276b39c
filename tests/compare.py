"""Compare a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "api_requests", "bench_runs", "object_versions", "landed_lines", "checkpoint_files",
    "object_blobs", "range_requests", "manifest_entries",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is not None and type(value).__name__ == "Timestamp":
        value = value.to_pydatetime()
    if type(value).__name__ in ("int64", "int32", "float64", "bool_"):
        value = value.item()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return ("null", "")
        return ("num", float(f"{f:.9g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(f"{float(value):.9g}")) if abs(value) > 2**53 else ("num", float(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if value is None:
        return ("null", "")
    return (type(value).__name__, value)


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected_rows)
    if got != want:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:3]
        extra = list((g - w).elements())[:3]
        raise AssertionError(f"{len(got)} rows, expected {len(want)}; missing {missing} extra {extra}")
