"""Row-set comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import unicodedata

import duckdb

TABLES = (
    "areas", "stores", "products", "weather", "facilities", "members", "member_changes",
    "receipts", "receipt_lines", "feedback",
)


def _nfkc(text):
    return unicodedata.normalize("NFKC", text)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.create_function("nfkc", _nfkc, ["VARCHAR"], "VARCHAR")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, cols):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, root: str, sql: str, max_report: int = 10):
    cols, expected = duckdb_rows(root, sql)
    actual = [r.asDict() for r in spark_df.select(*cols).collect()]
    got = normalized(actual, cols)
    want = normalized(expected, cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:max_report]
        only_want = [r for r in want if r not in gs][:max_report]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(want)}\n"
            f"only in spark: {only_got}\nonly in reference: {only_want}"
        )
