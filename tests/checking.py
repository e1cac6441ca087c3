"""Comparison helpers: bags of rows, and DuckDB SQL run over a folder of extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["codes", "persons", "members", "resignations", "accounts", "movements", "transfers",
          "fresh_deposits", "fresh_deposits_consolidated", "loans", "loan_schedule",
          "instalment_payments"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("D", str(v.normalize()))
    if isinstance(v, float):
        return ("F", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("T", v.replace(tzinfo=None).isoformat())
    return v


def rows_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, folder: str, sql: str):
    """The DataFrame and the SQL return the same columns and the same bag of rows."""
    cols, rows = duck_rows(folder, sql)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_bag(got) == rows_bag(rows)
