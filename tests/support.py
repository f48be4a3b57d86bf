"""Helpers to compare query results with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from lakemirror.sources.tables import TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A hashable, engine-independent form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return ("map", tuple(sorted((canon(k), canon(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def duck_struct(v):
    """DuckDB gives structs as dicts; Spark as tuples. Turn non-map dicts into tuples."""
    if isinstance(v, dict) and not _is_map(v):
        return tuple(duck_struct(x) for x in v.values())
    if isinstance(v, list):
        return [duck_struct(x) for x in v]
    return v


def _is_map(v):
    return False


def spark_rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    out = []
    for r in rel.fetchall():
        vals = []
        for v, t in zip(r, types):
            if t.startswith("MAP"):
                vals.append(canon(v))
            else:
                vals.append(canon(duck_struct(v)))
        out.append(tuple(vals))
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    return sorted(out, key=repr)


def diff_report(a, b, limit=5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nsql-only {sum((cb - ca).values())}: {only_b}"
