"""Comparing a DataFrame with rows from DuckDB, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sms_corpus", "phone_inbox", "sms_uploads", "cluster_labels", "ledger_docs",
          "sync_cursors", "summary_requests")


def normalize(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(normalize(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:3]
        extra = [r for r in got if r not in expected_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; missing {missing} extra {extra}")
