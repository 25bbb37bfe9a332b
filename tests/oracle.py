"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return "0"
        return f"{v:.7g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], \
        (rel.columns, df.columns)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    if ordered:
        exp_n = [tuple(_norm(v) for v in r) for r in expected]
        got_n = [tuple(_norm(v) for v in r) for r in got]
    else:
        exp_n, got_n = normalized(expected), normalized(got)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    mismatches = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not mismatches, mismatches[:5]
