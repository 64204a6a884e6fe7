"""Multiset comparison of a Spark result with a DuckDB result.

Doubles are compared with a relative tolerance: the two engines add in different
orders, and a value lying exactly on a decimal rounding boundary (17.1846875)
would otherwise round to different sides.
"""

import datetime as dt
import math

import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _sort_key(t):
    out = []
    for x in t:
        if isinstance(x, float):
            x = round(x, 4)
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _same_row(g, w):
    return len(g) == len(w) and all(_same_value(a, b) for a, b in zip(g, w))


def assert_same_rows(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = sorted(rows_of_spark(spark_df, columns), key=_sort_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
