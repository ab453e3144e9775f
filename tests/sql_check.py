"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("flow_records", "flow_packed", "fs_roots", "fs_entries", "file_blobs",
          "archives", "copy_requests")


def duckdb_rows(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the input tables as views; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, float) and v == int(v) and abs(v) < 2**53:
        return int(v)
    return v


def rows(records) -> list:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = rows([tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()])
    exp_cols, exp_rows = duckdb_rows(tables_dir, sql)
    assert exp_cols == list(columns), (exp_cols, columns)
    exp = rows(exp_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
