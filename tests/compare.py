"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("hits", "account_days", "web_articles", "tablet_articles")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return ("<null>",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("<nan>",)
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(_norm(row[i], 6) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((0, "") if isinstance(x, tuple) and x == ("<null>",) else (1, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        if x != y:
            diffs = [(i, p, q) for i, (p, q) in enumerate(zip(x, y)) if p != q
                     and not (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1, abs(q)))]
            assert not diffs, f"{label}: first differing row\n spark {x}\n sql   {y}\n columns {diffs}"
