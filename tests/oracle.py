"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else
                               [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in v]
                               if isinstance(v, list) else v) for v in row))
    return sorted(out, key=_key)


def duck_rows(root: str, sql: str) -> list[tuple]:
    rows = duck(root).sql(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duck  {w}"
