"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, places: int = 6, ordered: bool = False) -> None:
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = [tuple(_norm(v, places) for v in r) for r in s_rows]
    b = [tuple(_norm(v, places) for v in r) for r in d_rows]
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:5]
    only_d = list((cb - ca).elements())[:5]
    assert ca == cb, f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
