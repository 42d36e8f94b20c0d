"""Comparing a Spark result with a DuckDB result as multisets or as ordered lists."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 6)
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(part(x) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, ordered=False):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
