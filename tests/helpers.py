"""Comparison helpers: results are unordered multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("green_trips", "geo_cache", "geocoder_replies", "saved_lookup", "events")


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v if not isinstance(v, float)
                                               else round(v, 6)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)


def assert_matches_sql(spark_df, data_dir, sql):
    con = duck_connect(data_dir)
    cols, want = rows_of_duck(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert_same_rows(rows_of_spark(spark_df), want)
