"""Helpers comparing Spark results with an independent DuckDB answer."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = [tuple(_norm(dict(zip(names, r))[c]) for c in columns) for r in rel.fetchall()]
    return sorted(out, key=_key)


def assert_same(df, con, sql, columns=None):
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
